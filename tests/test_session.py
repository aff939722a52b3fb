"""Stored inputs and session settings of the feature preparation."""

from __future__ import annotations

import pytest
from tests.conftest import odd_dir

from pitchlake.operators import features
from pitchlake.plans import preparation as prep
from pitchlake.session import METHOD_LIMIT, small_methods


def test_small_methods_restores_the_setting(spark):
    before = spark.conf.get(METHOD_LIMIT)
    with pytest.raises(ValueError), small_methods(spark):
        assert spark.conf.get(METHOD_LIMIT) == "8000"
        raise ValueError
    assert spark.conf.get(METHOD_LIMIT) == before


def test_texts_are_parsed_once_for_all_passes(spark):
    spec, model, table = prep.fitted_feature_table(spark, odd_dir())
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "substring_index" not in plan and "RLIKE" not in plan
    unparsed = prep.feature_inputs(spark, odd_dir(), spec)
    columns = [*prep.KEYS, "outcome", features.FEATURES]
    got, want = (sorted(map(str, t.select(*columns).collect())) for t in (table, model.transform(unparsed)))
    assert got == want


def test_long_form_takes_every_column_once(spark):
    wide = spark.createDataFrame([(1, 20, 3, 4.5, 6)], "player_id long, year int, a int, b double, c int")
    got = prep.long_form(wide, ["a", "b", "c"], at_once=2).collect()
    assert sorted(map(tuple, got)) == [(1, 20, "a", 3.0), (1, 20, "b", 4.5), (1, 20, "c", 6.0)]
