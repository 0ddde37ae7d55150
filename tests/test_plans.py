"""Physical plans: no Python in the hot path, pruned scans, partial aggregation before shuffles."""

from __future__ import annotations

import os

import pytest

from sportmeter.plans import jobs
from sportmeter.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["activity_index_daily", "activity_index", "delivery_report",
                                  "device_distinct_approx", "feature_area_assignment", "facility_demand_allocation"])
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_message_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.total_accesses_by_region(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,broker_ts:timestamp,value:string>" in plan
    assert "topic" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_upsert_aggregates_partially_before_the_shuffle(spark, data_root):
    inputs = Inputs(spark, os.path.join(data_root, "sf0.001"))
    for docs in (inputs.activity_summaries(), inputs.access_documents()):
        plan = _plan(docs)
        assert "partial_max_by" in plan and "partial_min_by" in plan


def test_summaries_do_not_shuffle_reading_arrays(spark, data_root):
    plan = _plan(Inputs(spark, os.path.join(data_root, "sf0.001")).activity_summaries())
    shuffled = plan.split("Exchange hashpartitioning")[1]
    assert "activity" not in shuffled.split("partial_max_by")[1].split("\n")[0]
