"""Physical plan shapes: broadcast lookups, pruned scans, no Python in the hot path."""

from __future__ import annotations

import re
from tripflow.plans import reports
from tripflow.plans.inputs import load_inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> list[list[str]]:
    """The column list of every Parquet scan in the plan (names without expression ids)."""
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    return [[re.sub(r"#\d+L?$", "", c) for c in scan.split(",")] for scan in scans]


def test_silver_broadcasts_every_lookup_and_prunes_the_trip_scan(spark, small_dir):
    silver = load_inputs(spark, small_dir).silver()
    plan = plan_of(silver)
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    trip_scan = [s for s in scanned_columns(plan) if "trip_id" in s][0]
    assert "store_and_fwd_flag" not in trip_scan and "_rescued_data" not in trip_scan


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    plan = plan_of(reports.zone_pair_matrix(spark, small_dir))
    (scan,) = scanned_columns(plan)
    assert len(scan) == 5
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedupe_deals_records_out_before_it_remembers_any(spark, small_dir):
    plan = plan_of(reports.dedupe_trip_records(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(trip_id")
