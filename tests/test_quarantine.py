"""Rows set aside by the column rules."""

import pandas as pd
import pytest

from pitchlake.plans import quarantine
from tests.conftest import odd_dir, sf_dir


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_every_row_is_accepted_or_rejected_with_its_reasons(spark, tmp_path, where):
    d = sf_dir("0.001") if where == "sf" else odd_dir()
    out = str(tmp_path / "rows")
    got = quarantine.quarantine_invalid_rows(spark, d, out).toPandas()
    rows, specs = (pd.read_parquet(f"{d}/{t}.parquet") for t in ("player_snapshots", "column_specs"))
    arrow = spark.read.parquet(f"{d}/player_snapshots.parquet")
    n_null = {c: arrow.filter(arrow[c].isNull()).count() for c in specs[specs.required].column_name if c in rows}
    want = {f"required:{c}": n for c, n in n_null.items() if n}
    for c, limit in specs.dropna(subset="max_length")[["column_name", "max_length"]].itertuples(index=False):
        n = rows[c].map(lambda v: isinstance(v, str) and len(v) > limit).sum() if c in rows else 0
        if n:
            want[f"max_length:{c}"] = n
    found = got.explode("violations").groupby("violations").copies.sum()
    assert found.to_dict() == want
    stored = spark.read.parquet(out)
    accepted = stored.filter("status = 'accepted'")
    assert accepted.count() + got.copies.sum() == len(rows)
    assert set(rows.columns) <= set(accepted.columns)
    assert accepted.filter("size(violations) > 0").isEmpty()
