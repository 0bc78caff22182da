"""Mixing sources to target weights by repeating documents.

The words of each source are summed once; every source gets a share of the
mix by its weight, but never more than ``max_repeats`` times its own size, and
what a full source can't take goes to the others by weight.  A source's
repetition rate is its target over its size.  Each document is emitted
``floor(rate)`` times, plus one more copy with a probability equal to the
rate's fraction, drawn from a hash of its ID and a seed, so reruns agree.

A source of few or very uneven documents can miss its target by chance.  The
sizes that ``SEEDS`` different seeds would take are summed in the same pass,
and each source uses the seed that comes closest.

Defined results: a null text has size 0; a null source is a source of its own,
ordered last; a source without words has target 0 and rate 0; rows that repeat
an ID share its draw.  The table of sources has one row per source and is
ranked as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import broadcast_small, materialize

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    """Whole repetitions, plus a hash-seeded draw for the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    whole = F.floor(rate)
    return whole + F.when(draw < rate - whole, 1).otherwise(0)


def targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            max_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to a table (source, source_size): weights repeat over the sources in code-point order.

    Sources are filled in the order in which they reach their limit: one is
    full if its limit is below what its weight would give it of the rest.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sources.select("source", "source_size", F.element_at(listed, rank % len(weights) + 1).alias("weight"),
                            (F.col("source_size") * F.lit(float(max_repeats))).alias("most"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    up_to = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranked.select(
        "*", (F.sum("source_size").over(everything) * share).alias("budget"),
        (F.sum("most").over(up_to) - F.col("most")).alias("taken_before"),
        (F.sum("weight").over(everything) - F.sum("weight").over(up_to) + F.col("weight")).alias("weight_left"))
    level = (F.col("budget") - F.col("taken_before")) / F.col("weight_left")
    filled = filled.withColumn("open_level", F.when(F.col("most") / F.col("weight") > level, level))
    # The first source that isn't full sets the level of all after it, whose own levels are lower.
    final = F.max("open_level").over(everything)
    target = F.coalesce(F.least(F.col("most"), final * F.col("weight")), F.col("most"))
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             max_repeats: float = 2.0) -> DataFrame:
    """One row per source of (id, source, size): source_size, target, rate and the seed of its draws."""
    sources = materialize(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                  weights, share, max_repeats))
    rated = sources.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                               .otherwise(0.0))
    joined = _with_plan(sized, rated)
    tried = joined.groupBy("source").agg(*[
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("id"), F.lit(s))).alias(f"taken_{s}")
        for s in range(SEEDS)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("miss"),
                                             F.lit(s).alias("seed")) for s in range(SEEDS)]))
    picked = rated.alias("r").join(tried.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    return materialize(picked.select("r.source", "source_size", "target", "rate", nearest["seed"].alias("seed")))


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document with its source's row; a plan of checked size is broadcast."""
    plan = broadcast_small(plan.withColumnRenamed("source", "plan_source"))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                       word_count(F.col(text_column)).alias("size"))


def mix_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              source_column: str = "source", **options) -> DataFrame:
    """One row per document: size, source_size, target, copies, and the words the mix takes (``taken``)."""
    sized = materialize(_sized(docs, id_column, text_column, source_column))
    copies = _copies(F.col("rate"), F.col("id"), F.col("seed"))
    return _with_plan(sized, plan_mix(sized, **options)).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.col("size") * copies).cast("bigint").alias("taken"), copies.cast("int").alias("copies"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source", **options) -> DataFrame:
    """The mix itself: each document as many times as its source's rate says, in the columns of ``docs``."""
    plan = plan_mix(materialize(_sized(docs, id_column, text_column, source_column)), **options)
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.col(source_column).alias("source"))
    copies = _copies(F.col("rate"), F.col("id"), F.col("seed")).cast("int")
    repeated = _with_plan(packed, plan).select("doc", copies.alias("copies")).where("copies > 0")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
