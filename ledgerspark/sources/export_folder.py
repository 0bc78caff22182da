"""A folder of CSV exports whose files order their columns differently.

The first lines of every file tell where it holds which column.  All files are
then read in one scan, and each row's cells are put in order by the map of its
file.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, ddl_fields
from ..sinks.writers import run_concurrently
from . import schemas
from .readers import conform


@dataclass
class Header:
    """One file's columns, in its order, and the first cell of the title line above them, if there is one."""
    file: str
    columns: list[str]
    title: str | None


def _first_lines(spark: SparkSession, file: str) -> list[str]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return [line.lstrip("﻿") for line in (lines.readLine(), lines.readLine()) if line is not None]
    finally:
        lines.close()


def read_headers(spark: SparkSession, folder: str, known: list[str]) -> list[Header]:
    """The header of every file: that of its first two lines which names more of the known columns."""
    def one(file: str) -> Header:
        rows = [next(csv.reader([line]), []) for line in _first_lines(spark, file)]
        cells = [[c.strip() for c in row] for row in rows] or [[]]
        second = len(cells) > 1 and len(set(cells[1]) & set(known)) > len(set(cells[0]) & set(known))
        return Header(file, cells[second], next(iter(cells[0]), "") if second else None)

    return run_concurrently(one, spark.read.text(folder).inputFiles())


def read_export_folder(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows in the declared schema of ``table``, rejected files with the required columns they lack).

    Columns are found by their trimmed names; unknown ones are ignored, and
    missing ones read as null unless the table requires them.  Text keeps its
    outer spaces, commas, quotes and line breaks, so a file is read by one task.
    An empty cell is null.
    """
    ddl = schemas.TABLE_SCHEMAS[table]
    known = [field.split()[0] for field in ddl_fields(ddl)]
    headers = read_headers(spark, folder, known)
    lacking = {h.file: [c for c in schemas.REQUIRED.get(table, ()) if c not in h.columns] for h in headers}
    rejected = spark.createDataFrame([(file, c) for file, c in lacking.items() if c], "file string, missing array<string>")
    good = [h for h in headers if not lacking[h.file]]
    if not good:
        return spark.createDataFrame([], ddl), rejected

    # Rows name a local file with one slash, listings with three.
    places = [(re.sub("^file:/+", "file:/", h.file), [h.columns.index(c) if c in h.columns else None for c in known], h.columns, h.title) for h in good]
    maps = spark.createDataFrame(places, "file string, places array<int>, header array<string>, title string")
    width = max(len(h.columns) for h in good)
    raw = (spark.read.schema(", ".join(f"c{n} string" for n in range(width))).option("multiLine", True).option("escape", '"')
           .csv(folder))
    cells = raw.select(F.array(*[f"c{n}" for n in range(width)]).alias("cells"), F.col("_metadata.file_path").alias("file"))
    placed = cells.join(broadcast_small(maps), "file")
    named = F.transform(F.slice("cells", 1, F.size("header")), lambda c: F.coalesce(F.trim(c), F.lit("")))
    filled = F.filter("cells", lambda c: c.isNotNull())
    is_title = F.coalesce((F.size(filled) == 1) & (F.trim(filled[0]) == F.col("title")), F.lit(False))
    data = placed.filter((named != F.col("header")) & ~is_title)
    return conform(data.select(*[F.get("cells", F.get("places", F.lit(n))).alias(c) for n, c in enumerate(known)]), ddl), rejected
