"""The invoice job over booking events arriving as a stream.

Events are read with Structured Streaming from a folder of Parquet files
(``readStream``), turned into invoices by the same stateless per-event
transformation as the batch job, and written per micro-batch with
``foreachBatch``.  The stream's checkpoint records which files each batch
read, so a stopped query resumes where it left off.

Exactly-once output without deleting anything: each batch writes its three
outputs (summaries, requests, errors) under a fresh attempt folder, then a
commit marker naming that attempt.  A batch replayed after a crash sees its
marker and writes nothing; an attempt that crashed before its marker is simply
never read.  :func:`read_committed` reads the committed attempts only.

:func:`follow_deliveries` keeps keyed state instead: the first delivery of each
event.  The state lives in the stream's checkpoint, and :func:`first_deliveries`
reads it as a table, so neither old versions nor old batches pile up.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.planning import typed
from ..operators import invoices as inv
from ..sinks import writers
from ..sources import schemas

COMMITS = "batch_id bigint, attempt string"
# Format and schema of each output that a batch writes.
OUTPUTS = {"summary": ("parquet", inv.INVOICE_BATCH), "requests": ("text", "value string"),
           "errors": ("json", "event_id string, received_at timestamp, error string")}


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _is_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    fs, p = _fs(spark, os.path.join(out_dir, "_commits", f"{batch_id}-*", "_SUCCESS"))
    return bool(fs.globStatus(p))


def process_batch(batch: DataFrame, batch_id: int, catalog: DataFrame, out_dir: str) -> None:
    """Write one micro-batch's invoices, unless that batch is already committed."""
    spark = batch.sparkSession
    if _is_committed(spark, out_dir, batch_id):
        return
    attempt = uuid.uuid4().hex
    enriched = inv.enrich_events(batch).persist()
    try:
        root = os.path.join(out_dir, "{kind}", f"batch_id={batch_id}", f"attempt={attempt}")
        inv.invoice_summary(enriched).write.parquet(root.format(kind="summary"))
        requests = inv.invoice_requests(enriched, inv.catalog_matches(enriched, catalog))
        writers.write_outbox(requests, root.format(kind="requests"))
        (enriched.filter(F.col("action") == "error").select("event_id", "received_at", "error")
         .write.json(root.format(kind="errors")))
    finally:
        enriched.unpersist()
    _commit(spark, out_dir, batch_id, attempt)


def _commit(spark: SparkSession, out_dir: str, batch_id: int, attempt: str) -> None:
    spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.parquet(
        os.path.join(out_dir, "_commits", f"{batch_id}-{attempt}"))


def read_events(spark: SparkSession, events_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed booking events as a stream, from a folder or from a single file."""
    reader = spark.readStream.schema(schemas.BOOKING_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, events_path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A single landed file: watch its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", p.getName())
        events_path = p.getParent().toString()
    return reader.parquet(events_path)


def _start(writer, checkpoint_dir: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def run_invoice_stream(spark: SparkSession, events_path: str, catalog: DataFrame, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    events = read_events(spark, events_path, max_files_per_trigger)
    return _start(events.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, catalog, out_dir)), checkpoint_dir, available_now)


def read_committed(spark: SparkSession, out_dir: str, kind: str = "summary") -> DataFrame:
    """One output of every committed batch so far."""
    file_format, schema = OUTPUTS[kind]
    fs, p = _fs(spark, os.path.join(out_dir, "_commits", "*", "_SUCCESS"))
    if not fs.globStatus(p):
        return spark.createDataFrame([], schema)
    # A batch that two runs committed at the same moment counts once.
    commits = spark.read.schema(COMMITS).parquet(os.path.join(out_dir, "_commits", "*")).groupBy("batch_id").agg(
        F.min("attempt").alias("attempt"))
    rows = spark.read.schema(f"{schema}, {COMMITS}").format(file_format).load(os.path.join(out_dir, kind))
    return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def follow_deliveries(spark: SparkSession, events_path: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream that keeps the first delivery of every event, with its invoice, as keyed state.

    The first delivery is the least row by reception time.  A minimum depends
    neither on the order nor on the size of the batches, and a redelivery
    leaves it as it is.  The stream writes no files besides its checkpoint.
    """
    versions = inv.invoice_versions(inv.enrich_events(read_events(spark, events_path, max_files_per_trigger)))
    return _start(inv.first_deliveries(versions).writeStream.outputMode("update").format("noop"),
                  checkpoint_dir, available_now)


def first_deliveries(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The state of :func:`follow_deliveries` after its last finished batch: one row per event."""
    fs, p = _fs(spark, os.path.join(checkpoint_dir, "commits", "[0-9]*"))
    if not fs.globStatus(p):
        return spark.createDataFrame([], inv.INVOICE_VERSIONS)
    state = spark.read.format("statestore").load(checkpoint_dir)
    first = state.schema["value"].dataType.names[0]
    return typed(state.select("key.event_id", F.col("value")[first].alias("first")).select("event_id", "first.*"),
                 inv.INVOICE_VERSIONS)
