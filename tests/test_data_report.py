"""The data report against exact statistics of the current rows."""

import pytest

from pitchlake.operators import profiling
from pitchlake.operators.dedup import current_rows
from pitchlake.plans import profiles
from tests.conftest import odd_dir, sf_dir


@pytest.mark.parametrize("folder", [sf_dir, odd_dir])
def test_report_of_current_rows(spark, folder):
    got = {r.column_name: r for r in profiles.data_report(spark, folder()).collect()}
    rows = current_rows(profiles.player_snapshots(spark, folder())).toPandas()
    assert set(got) == set(rows.columns) - {"year"}
    for name, r in got.items():
        values = rows[name].dropna()
        assert r.n_values == len(values), name
        assert abs(r.n_distinct - values.nunique()) <= 0.05 * values.nunique(), name
        if values.dtype.kind in "if":
            assert r.top_value is None
            if len(values) > 1:
                assert r.mean == pytest.approx(values.mean()) and r["std"] == pytest.approx(values.std())
            for q, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
                if len(values):
                    slack = 0.01 * len(values) + 1
                    assert (values < v).sum() - slack <= q * len(values) <= (values <= v).sum() + slack and (values == v).any(), name
        elif len(values) and isinstance(values.iloc[0], str):
            counts = values.value_counts()
            best = min(counts[counts == counts.max()].index, key=lambda x: x.encode())
            expected = (best, counts.max()) if counts.max() > 0.01 * len(values) else (None, None)
            assert (r.top_value, r.top_count) == expected, name


def test_report_of_no_rows(spark):
    got = profiling.data_report(spark.createDataFrame([], "a int, b string, c date")).collect()
    assert [tuple(r)[:4] for r in got] == [("a", 0, 0, None), ("b", 0, 0, None), ("c", 0, 0, None)]
