"""Monthly runs: their log, a stop in between, and repeated calls."""

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import refresh
from pitchlake.plans.quarantine import column_rules
from pitchlake.sources.current_table import CurrentTable

SCHEMA = """player_id long, source_file string, loaded_at timestamp, club_team_id double, club_name string, age int,
    nation_position string, club_contract_valid_until double"""
SPECS = [("club_name", 1, None, None, 5, False), ("age", 2, None, None, None, True)]


def made_rows(spark):
    """Made-up versions of players: copies, corrections within and after a month, and rows that break a rule."""
    def row(player, day, club="Club", age=30):
        return (player, "players_22.csv", day, 1.0, club, age, "ST", 2023.0)

    days = [
        row(1, "2021-12-31 23:59:59"), row(1, "2021-12-31 23:59:59"), row(2, "2021-12-01 00:00:00"), row(2, "2021-12-02 00:00:00"),
        row(3, "2021-12-05 00:00:00", age=None),
        row(1, "2022-01-01 00:00:00", club="Too long"), row(2, "2022-01-01 00:00:00", club="New"), row(3, "2022-01-31 23:59:59"),
        row(1, "2022-03-01 00:00:00", club="Too long"),
    ]
    strings = SCHEMA.replace("loaded_at timestamp", "loaded_at string")
    return spark.createDataFrame(days, strings).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


WANT = {  # landed, repeated, rejected, inserted, replaced, superseded, current
    "2021-12": (5, 1, 1, 2, 0, 1, 2),
    "2022-01": (3, 0, 1, 1, 1, 0, 3),
    "2022-03": (1, 0, 1, 0, 0, 0, 3),
}


def test_each_month_is_compared_with_the_table_once(spark, tmp_path, monkeypatch):
    compared, changes = [], CurrentTable.changes

    def recorded(table, updates, number=None, carry=()):
        compared.append(number)
        return changes(table, updates, number, carry)

    monkeypatch.setattr(CurrentTable, "changes", recorded)
    rows = made_rows(spark)
    runs = refresh.MonthlyRefresh(spark, str(tmp_path / "work"), column_rules(SPECS, rows.columns))
    runs.run_open_months(rows)
    assert {r.run_month: tuple(r[1:8]) for r in runs.log().collect()} == WANT
    assert compared == [2021 * 12 + 12, 2022 * 12 + 1, 2022 * 12 + 3]
