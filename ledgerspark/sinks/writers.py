"""Writers: report folders, bundles with manifests, outboxes and table versions.

Nothing here deletes data.  Tables that change over time (notes, mappings,
accounts, the tour catalogue, the journal register) are kept as numbered
versions under one table folder: a change writes the next version whole and
readers take the highest committed one.  A version counts as committed once
its ``_SUCCESS`` marker exists, so a job killed half-way leaves no visible
version behind.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)$")


# Text stays as it is: outer spaces are not trimmed.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_report(df: DataFrame, path: str) -> str:
    """One report as a CSV folder with a header row."""
    df.write.options(**CSV_OPTIONS).csv(path)
    return path


def write_bundle(datasets: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write each dataset under ``out_dir/<name>`` and a manifest of row counts.

    Rows are counted while they are written: no dataset is computed or read
    twice, and line breaks within texts don't matter.
    Returns the manifest DataFrame (dataset, rows).
    """
    spark = next(iter(datasets.values())).sparkSession

    def write(item):
        name, df = item
        counted = Observation()
        writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.save(os.path.join(out_dir, name))
        return name, counted.get["rows"]

    manifest = spark.createDataFrame(run_concurrently(write, list(datasets.items())), "dataset string, rows bigint")
    manifest.coalesce(1).write.option("header", True).csv(os.path.join(out_dir, "_manifest"))
    return spark.read.schema("dataset string, rows bigint").option("header", True).csv(
        os.path.join(out_dir, "_manifest"))


def run_concurrently(fn, items, max_workers: int | None = None):
    """Run independent Spark actions from a small thread pool.

    Each item's action is its own Spark job; submitting them together lets
    small jobs share the cluster's cores instead of running one after another.
    Any failure is raised after all have finished.
    """
    from concurrent.futures import ThreadPoolExecutor
    if max_workers is None:
        max_workers = int(os.environ.get("LEDGERSPARK_CONCURRENT_JOBS", "8"))
    if len(items) <= 1 or max_workers <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        futures = [pool.submit(fn, i) for i in items]
    return [f.result() for f in futures]


def write_outbox(requests: DataFrame, out_dir: str, column: str = "request") -> str:
    """Write one JSON request document per row as text lines; nothing is sent."""
    requests.select(F.col(column).alias("value")).write.text(out_dir)
    return out_dir


# ---------------------------------------------------------- versioned tables

def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def _all_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    return sorted(int(m.group(1)) for s in fs.listStatus(p)
                  if (m := _VERSION.match(s.getPath().getName())))


def version_path(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, f"v={version:08d}")


def read_latest(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """The highest committed version of a table, or None when there is none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(table_dir, versions[-1]))


def next_version_dir(spark: SparkSession, table_dir: str) -> str:
    """Folder of the version that comes after all written ones."""
    versions = _all_versions(spark, table_dir)
    return version_path(table_dir, (versions[-1] + 1) if versions else 1)


def write_version(df: DataFrame, table_dir: str, partition_by: str | None = None) -> str:
    """Write ``df`` whole as the next version of the table; returns its path."""
    path = next_version_dir(df.sparkSession, table_dir)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def replace_partitions(changed: DataFrame, table_dir: str, partition_col: str,
                       replaced: DataFrame | None = None) -> str:
    """Next version = the changed partitions whole, plus untouched partitions carried over.

    ``replaced`` lists the partitions to replace, those that end up empty
    included; by default they are the ones with changed rows.
    """
    spark = changed.sparkSession
    current = read_latest(spark, table_dir, changed.schema)
    nxt = changed
    if current is not None:
        touched = (changed if replaced is None else replaced).select(partition_col).distinct()
        kept = current.select(*changed.columns).join(touched, partition_col, "left_anti")
        nxt = changed.unionByName(kept)
    return write_version(nxt, table_dir, partition_by=partition_col)
