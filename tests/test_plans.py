"""Plan properties: no Python in the hot path, filters at the scan, broadcast dimensions."""

from __future__ import annotations

import re

import pytest

from ledgerspark.plans import reconciliation, sales
from ledgerspark.sources.readers import read_bookings, read_payments, read_sales
from ledgerspark.sources.schemas import BOOKING_EXPORT, TXN_EXPORT

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reconciliation.amount_differences, reconciliation.payment_differences,
                                 sales.tour_summary, sales.revenue_audit, sales.journal_balance,
                                 ])
def test_no_python_udfs(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(sales.tour_summary(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(item)]" in plan
    assert "refund_net" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fee_schedule_is_broadcast(spark, tables_dir):
    plan = _plan(sales.prorate_fees(spark, tables_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("read, schema", [(read_sales, TXN_EXPORT), (read_payments, TXN_EXPORT),
                                          (read_bookings, BOOKING_EXPORT)])
def test_reading_exports_compiles(spark, tmp_path, capsys, read, schema):
    """The JVM leaves methods of over 8,000 bytes to its interpreter."""
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "rows"))
    read(spark.read.parquet(str(tmp_path / "rows"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
