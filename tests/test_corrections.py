"""The log of corrected values: it leads from a key's first version to its latest."""

import datetime as dt
import math

from pitchlake.plans import corrections
from pitchlake.sources.tables import player_snapshots
from tests.conftest import odd_dir


def plain(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v.isoformat() if isinstance(v, dt.date) else v


def test_changes_lead_to_the_latest_version(spark):
    versions = {}
    for r in player_snapshots(spark, odd_dir()).collect():
        row = {c: plain(v) for c, v in r.asDict().items()}
        versions.setdefault((r.player_id, r.source_file), {})[r.loaded_at] = row
    want = set()
    for key, by_time in versions.items():
        times = sorted(by_time)
        for before, after in zip(times, times[1:]):
            old, new = by_time[before], by_time[after]
            want |= {(*key, after, c, old[c], new[c]) for c in new if c != "loaded_at" and old[c] != new[c]}
    got = corrections.correction_log(spark, odd_dir()).collect()
    shown = [(*r[:4], *(plain(a if a is not None else b) for a, b in ((r.old_number, r.old_text), (r.new_number, r.new_text)))) for r in got]
    assert want and len(got) == len(want) and set(shown) == want


def test_null_nan_and_copies(spark):
    made = "player_id long, source_file string, loaded_at timestamp, a double, b string, c date"
    t = [dt.datetime(2021, 1, d) for d in range(1, 4)]
    rows = [(1, "f", t[0], None, "x", None), (1, "f", t[1], math.nan, "x ", dt.date(2020, 2, 3)), (1, "f", t[1], math.nan, "x ", dt.date(2020, 2, 3)),
            (1, "f", t[2], math.nan, "x ", dt.date(2020, 2, 3)), (2, "f", t[0], 1.0, None, None)]
    got = {r.column_name: r for r in corrections.changed_values(spark.createDataFrame(rows, made)).collect()}
    assert set(got) == {"a", "b", "c"} and all(r.loaded_at == t[1] for r in got.values())
    assert got["a"].old_number is None and math.isnan(got["a"].new_number) and got["a"].new_text is None
    assert (got["b"].old_text, got["b"].new_text, got["c"].new_text) == ("x", "x ", "2020-02-03")
