"""Physical-plan properties: no quadratic joins, map-side limits, pruned scans, JVM-only relational work."""

import pytest

from pitchlake.plans import  trends
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_squads_are_counted_per_rating_before_they_are_ranked(spark):
    plan = plan_of(trends.nation_squad_strength(spark, sf_dir("0.01")))
    ranked, counted = plan.index("Window [sum("), plan.index("partial_count(1)")
    assert ranked < counted  # plans list the last step first
