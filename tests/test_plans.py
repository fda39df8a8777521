"""The physical plans: no Python on the rows, pruned scans, broadcast dimensions."""

import pytest

from compare import data_dir
from encore.operators import summaries
from encore.plans import features, jobs
from encore.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("sf0.001"))


def test_feature_rows_use_no_python_and_broadcast_dimensions(tables):
    plan = _plan(features.assembled_rows(tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_ticket_scan_reads_only_needed_columns(tables):
    plan = _plan(summaries.ticket_summary(tables["tickets"]))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "marketing_source" not in scan
    # Rows are combined per account before the shuffle (partial aggregation).
    lines = plan.splitlines()
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("HashAggregate" in line for line in lines[first_exchange + 1 :])



def test_summary_jobs_read_their_columns_from_the_source(spark):
    plan = _plan(jobs.ticket_summary(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "sf0.001/tickets.parquet" in scan and "marketing_source" not in scan


def test_distinct_counts_copy_no_rows(tables):
    assert "Expand" not in _plan(summaries.ticket_history(tables["tickets"], tables["concerts"]))
