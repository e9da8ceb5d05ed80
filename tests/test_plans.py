"""Physical plans: pushdown, checked broadcasts, map-side top-1, no Python in the upsert."""

import datetime as dt

from tests.support import tables_dir
from tidemark.plans.snapshot import full_snapshot
from tidemark.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_full_build_filters_by_broadcast_and_limits_per_key_before_the_shuffle(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    plan = plan_of(full_snapshot(t.registers(), t.subscriptions(), dt.date(2024, 6, 28)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
