"""Bounded training samples of a labelled document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LABEL_TEXTS = 20


def training_texts(labelled: DataFrame, label_column: str, most_bytes: int, id_column: str = "doc_id",
                   text_column: str = "text", size_column: str | None = None) -> list[tuple[str, object]]:
    """(text, label) of about ``most_bytes`` of text, chosen by a hash of the ID and in its order.

    All rows are taken if they hold less.  The bound keeps the sample fit for
    training in one process, whatever the size of the table.  ``size_column``
    holds the texts' bytes; taken before a join, it spares moving the texts.
    """
    size = F.coalesce(F.col(size_column) if size_column else F.octet_length(text_column), F.lit(0))
    held = labelled.agg(F.sum(size)).first()[0] or 0
    draw = _draw(id_column)
    chosen = labelled if held <= most_bytes else labelled.where((draw < most_bytes / held) & (size <= most_bytes // 16))
    return _collected(chosen.select(draw.alias("draw"), F.coalesce(text_column, F.lit("")).alias("text"),
                                    F.col(label_column).alias("label")))


def texts_of_every_label(labelled: DataFrame, label_column: str, most_bytes: int, id_column: str = "doc_id",
                         text_column: str = "text") -> list[tuple[str, object]]:
    """Like ``training_texts``, but no label is missing, however rare it is among the rows.

    Half of the bytes are drawn evenly over all rows and a quarter is shared
    out equally to the labels.  The last quarter pays for about ``LABEL_TEXTS``
    texts of each label, or all that it has; long texts are cut so that it
    suffices.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0))
    labels = labelled.groupBy(F.col(label_column).alias("label")).agg(
        F.sum(size).alias("held"), F.count(F.lit(1)).alias("texts")).collect()
    held = sum(r["held"] for r in labels)
    rows = labelled.select(_draw(id_column).alias("draw"), F.coalesce(text_column, F.lit("")).alias("text"),
                           F.col(label_column).alias("label"))
    if held <= most_bytes:
        return _collected(rows)
    rates = [(r["label"], most_bytes / 2 / held + most_bytes / 4 / len(labels) / max(1, r["held"]) + LABEL_TEXTS / r["texts"])
             for r in labels]
    rates = labelled.sparkSession.createDataFrame(
        rates, f"rated {labelled.schema[label_column].dataType.simpleString()}, rate double")
    # A character has four bytes at most.
    longest = max(1, most_bytes // (4 * 4 * LABEL_TEXTS * len(labels)))
    drawn = rows.join(F.broadcast(rates), F.col("label").eqNullSafe(F.col("rated"))).where("draw < rate")
    return _collected(drawn.select("draw", F.substring("text", 1, longest).alias("text"), "label"))


def _draw(id_column: str) -> Column:
    """A number from 0 to 1 that depends on the ID alone."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit("training")), 11) / F.lit(float(1 << 53))


def _collected(rows: DataFrame) -> list[tuple[str, object]]:
    rows = rows.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    return list(zip(rows.column("text").to_pylist(), rows.column("label").to_pylist()))
