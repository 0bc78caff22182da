"""Plan helpers: size-checked broadcast and typed output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side we hint for broadcast.  Above it
# the join is left to the planner (sort-merge, or AQE's runtime choice).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def _as_int(value) -> int:
    """A JVM size (py4j may hand it over as an int or as a BigInt object)."""
    return value if isinstance(value, int) else int(value.toString())


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of the optimised plan, without running a job."""
    try:
        return _as_int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return None


def leaf_bytes(df: DataFrame) -> int | None:
    """Summed size estimates of the tables a plan reads (its leaves)."""
    try:
        it = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
        total = 0
        while it.hasNext():
            total += _as_int(it.next().stats().sizeInBytes())
        return total
    except Exception:
        return None


def broadcast_small(df: DataFrame, limit: int | None = None, from_dimensions: bool = False) -> DataFrame:
    """Hint ``df`` for broadcast only when its size is known to be under the limit.

    The size is Catalyst's estimate of ``df``.  With ``from_dimensions`` it is
    the size of the tables ``df`` reads: a table built from small dimensions
    by filters, projections, aggregations and joins on their unique keys is
    never larger than those dimensions, while Catalyst's estimate of such a
    join multiplies its inputs.  Otherwise the join is left to the planner and
    to adaptive execution, which sees real sizes.
    """
    spark = df.sparkSession
    if limit is None:
        limit = int(spark.conf.get("ledgerspark.broadcast.maxBytes", str(BROADCAST_LIMIT_BYTES)))
    size = leaf_bytes(df) if from_dimensions else estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def materialize_all(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`materialize` several independent DataFrames, as concurrent Spark jobs."""
    from ..sinks.writers import run_concurrently
    names = list(frames)
    done = run_concurrently(lambda n: materialize(frames[n]), names)
    return dict(zip(names, done))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a Parquet table in the shared checkpoint folder.

    Used for intermediate results that several outputs of one job read (a
    journal's pre-aggregated measures, per-booking aggregates, keyed
    bookings): later stages read the written table instead of rescanning and
    re-parsing the exports, a lost executor recomputes nothing before this
    point, and the table's real size guides later join choices.  One job
    writes it; ``DataFrame.checkpoint`` would compute the plan twice.
    """
    import os
    import uuid

    from ..session import shared_dir
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "materialized", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns of a DDL list, in that order."""
    cols = []
    for part in ddl_fields(ddl):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def ddl_fields(ddl: str) -> list[str]:
    """Split a DDL column list at its top-level commas."""
    out, depth, cur = [], 0, []
    for ch in ddl:
        depth += ch in "<("
        depth -= ch in ">)"
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        out.append("".join(cur))
    return out
