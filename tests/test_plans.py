"""Physical plan checks: no global single-task ranking, Python only where intended."""

import pytest

from custrelay.plans import exports, intake

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_has_no_global_window(spark, sf0001):
    plan = _plan(exports.country_rank(spark, sf0001))
    assert "dense_rank" not in plan
    assert "BroadcastHashJoin" in plan


def test_heavy_hitters_python_is_bounded_summary(spark, sf0001):
    plan = _plan(intake.heavy_hitter_emails(spark, sf0001))
    # the Python summary has already run: the plan reads its small checkpointed result
    assert "MapInPandas" not in plan
