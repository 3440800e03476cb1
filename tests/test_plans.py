"""Physical plans of the batch jobs: no Cartesian products, no Python row evaluation,
and windows without a partition key only over bounded inputs."""

from __future__ import annotations

import inspect
import re

import pytest

from salesloom import jobs
from salesloom.plans import model, quality
from salesloom.plans.clean import clean_month_sales
from salesloom.sources.tables import read_raw_sources, read_table, read_warehouse
from salesloom.streaming.orders import encode_order_messages

# Jobs whose plans read the stored tables; writers and model-training jobs are covered elsewhere.
SKIP = {"load_warehouse_month", "load_warehouse_year", "update_customer_history", "load_data_mart", "run_monthly_batch", "load_incremental_month",
        "quarantine_report_table", "encrypt_emails",
        "export_sales_csv", "export_sales_json", "write_clustered_tables", "segment_customers",
        "predict_top_rated", "forecast_department_quantity"}
# A running total over one row per calendar day.
BOUNDED_GLOBAL_WINDOWS = {"daily_running_revenue"}

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in SKIP)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> int:
    """Number of top-level [...] groups: a partitioned Window node prints three, an unpartitioned two."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            depth += 1
            if depth == 1:
                groups += 1
        elif ch == "]":
            depth -= 1
    return groups



def _july(spark, folder):
    return clean_month_sales(read_raw_sources(spark, folder), 2023, 7)


# What is written by jobs that return the stored rows.
WRITTEN = {
    "written_quality_report": lambda spark, folder: quality.quality_report(read_warehouse(spark, folder)),
    "written_lookups": lambda spark, folder: model.build_lookup_dims(_july(spark, folder)),
    "written_messages": lambda spark, folder: encode_order_messages(
        read_table(spark, folder, "staging_sales"), read_table(spark, folder, "countries")),
}


@pytest.mark.parametrize("name", [*JOBS, *WRITTEN])
def test_plan_shape(spark, sf0001, name):
    plan = _plan((WRITTEN.get(name) or getattr(jobs, name))(spark, sf0001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    for window in re.findall(r"Window (\[.*)", plan):
        unpartitioned = _bracket_groups(window) < 3
        # The dense-id offsets run over one row per partition of the numbered table.
        over_partition_counts = "_kp_pid" in window
        assert not unpartitioned or over_partition_counts or name in BOUNDED_GLOBAL_WINDOWS, window[:200]


def test_window_detection_sees_a_global_window(spark, sf0001):
    plan = _plan(jobs.daily_running_revenue(spark, sf0001))
    assert any(_bracket_groups(w) < 3 for w in re.findall(r"Window (\[.*)", plan))
    plan = _plan(WRITTEN["written_lookups"](spark, sf0001))
    assert all(_bracket_groups(w) == 3 for w in re.findall(r"Window (\[.*)", plan))
