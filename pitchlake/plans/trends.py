"""Rating trends over the snapshot years.

* ``rating_progression``: each player-year's overall rating and its change
  since the same player's previous snapshot year.
* ``league_year_summary``: players, mean rating, mean age and mean market
  value per league and year.
* ``club_transfers``: players whose club changed between consecutive
  snapshots, with the club left and the club joined.
* ``rating_potential_gap``: how far young players' potential exceeds their
  current rating, per league and year.
* ``nation_squad_strength``: the mean rating of each nation's best 23
  players per year, ties at the cut kept.
* ``position_rating_profile``: per position and year, the players who play
  it and their mean rating at that position.
* ``loan_network``: per lending club and year, how many players it has out
  on loan at each borrowing club.
* ``wage_value_outliers``: players whose wage is unusually high or low for
  their market value, judged within their league and year.
* ``age_curve``: mean rating and potential per age and year, which shows where
  ratings peak.

All work on the current rows. The progression window is partitioned by
player, and a player has at most one current row per snapshot year, so no
window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.columns import parse_rating
from pitchlake.plans.roster import _with_current, current_players
from pitchlake.presets import POSITION_TOKENS, RATING_COLUMNS


def rating_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """(player_id, year, overall, previous_year, change) with change = overall minus the previous snapshot's."""
    cur = current_players(spark, data_dir).select("player_id", "year", "overall")
    w = Window.partitionBy("player_id").orderBy("year")
    return cur.select(
        "player_id", "year", "overall",
        F.lag("year").over(w).alias("previous_year"),
        (F.col("overall") - F.lag("overall").over(w)).alias("change"),
    )


RATING_PROGRESSION_SQL = _with_current("""
SELECT player_id, year, overall, lag(year) OVER w AS previous_year, overall - lag(overall) OVER w AS change
FROM cur WINDOW w AS (PARTITION BY player_id ORDER BY year)
""")


def league_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, mean overall, mean age and mean market value per (year, league); no league is its own group."""
    cur = current_players(spark, data_dir)
    return cur.groupBy("year", "league_name").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("overall").alias("mean_overall"),
        F.avg("age").alias("mean_age"),
        F.avg(F.when(~F.isnan("value_eur"), F.col("value_eur"))).alias("mean_value_eur"),
    )


LEAGUE_YEAR_SUMMARY_SQL = _with_current("""
SELECT year, league_name, COUNT(*) AS players, AVG(overall) AS mean_overall, AVG(age) AS mean_age,
       AVG(CASE WHEN NOT isnan(value_eur) THEN value_eur END) AS mean_value_eur
FROM cur GROUP BY year, league_name
""")


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-years whose club differs from the player's previous snapshot, with both clubs.

    Clubs compare by id with NULL-safe equality, so joining or leaving a club
    (a NULL id) is a change too.
    """
    cur = current_players(spark, data_dir).select("player_id", "year", "club_team_id", "club_name")
    w = Window.partitionBy("player_id").orderBy("year")
    moves = cur.select(
        "player_id", "year",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("club_team_id").over(w).alias("from_club_team_id"),
        F.lag("club_name").over(w).alias("from_club_name"),
        F.col("club_team_id").alias("to_club_team_id"),
        F.col("club_name").alias("to_club_name"),
    )
    return moves.filter(F.col("previous_year").isNotNull() & ~F.col("from_club_team_id").eqNullSafe(F.col("to_club_team_id")))


CLUB_TRANSFERS_SQL = _with_current("""
SELECT * FROM (
  SELECT player_id, year, lag(year) OVER w AS previous_year,
         lag(club_team_id) OVER w AS from_club_team_id, lag(club_name) OVER w AS from_club_name,
         club_team_id AS to_club_team_id, club_name AS to_club_name
  FROM cur WINDOW w AS (PARTITION BY player_id ORDER BY year)) AS m
WHERE previous_year IS NOT NULL AND from_club_team_id IS DISTINCT FROM to_club_team_id
""")


def rating_potential_gap(spark: SparkSession, data_dir: str, max_age_exclusive: int = 23) -> DataFrame:
    """Per (year, league), players under 23 and their potential minus overall: exact mean, approximate quartiles.

    The quartiles come from ``percentile_approx`` sketches (rank error at
    most n / 10,000), which combine map-side like any aggregate, so a league
    holding a large share of the rows never gathers its values in one task.
    """
    young = current_players(spark, data_dir).filter(F.col("age") < max_age_exclusive)
    gap = (F.col("potential") - F.col("overall")).alias("gap")
    q = F.percentile_approx("gap", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000)
    agg = young.select("year", "league_name", gap).groupBy("year", "league_name").agg(
        F.count(F.lit(1)).alias("players"), F.avg("gap").alias("mean_gap"), q.alias("_q")
    )
    return agg.select(
        "year", "league_name", "players", "mean_gap",
        F.col("_q")[0].alias("q1_gap"), F.col("_q")[1].alias("median_gap"), F.col("_q")[2].alias("q3_gap"),
    )


def nation_squad_strength(spark: SparkSession, data_dir: str, squad: int = 23) -> DataFrame:
    """Per (nationality, year), the mean overall of its ``squad`` best-rated players, ties at the cut kept.

    Players are counted per rating first. Ratings are small integers, so only a
    few dozen counts per nation and year are left to rank, however many players
    a nation has or tie at the cut.
    """
    cur = current_players(spark, data_dir)
    counts = cur.groupBy("nationality_id", "year", "overall").agg(
        F.count(F.lit(1)).alias("n"), F.min("nationality_name").alias("nationality_name")
    )
    w = Window.partitionBy("nationality_id", "year").orderBy(F.col("overall").desc())
    better = F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    best = counts.withColumn("_better", better).filter(F.col("_better") < squad)
    rated = F.sum(F.when(F.col("overall").isNotNull(), F.col("n")))
    return best.groupBy("nationality_id", "year").agg(
        F.min("nationality_name").alias("nationality_name"),
        F.sum("n").alias("squad_players"),
        (F.sum(F.col("overall") * F.col("n")) / rated).alias("mean_overall"),
    )


NATION_SQUAD_STRENGTH_SQL = _with_current("""
SELECT nationality_id, year, MIN(nationality_name) AS nationality_name, COUNT(*) AS squad_players,
       AVG(overall) AS mean_overall
FROM (SELECT *, rank() OVER (PARTITION BY nationality_id, year ORDER BY overall DESC) AS r FROM cur) AS t
WHERE r <= 23 GROUP BY nationality_id, year
""")


def position_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (position token, year): players listing the position and their mean parsed rating there.

    A row's tokens are exploded once; each token picks its own rating
    column (``ST`` reads ``st``) from a map of the parsed ratings, and one
    grouped aggregate combines the rest map-side. A position without a rating
    column of its own is counted too; its mean rating is null.
    """
    cur = current_players(spark, data_dir)
    ratings = F.create_map(*[x for c in RATING_COLUMNS for x in (F.lit(c.upper()), parse_rating(c))])
    tokens = F.array_distinct(F.split(F.col("player_positions"), ", "))
    rows = cur.filter(F.col("player_positions").isNotNull()).select(
        "year", F.explode(tokens).alias("position"), ratings.alias("_ratings")
    )
    return rows.groupBy("position", "year").agg(
        F.count(F.lit(1)).alias("players"), F.avg(F.try_element_at("_ratings", F.col("position"))).alias("mean_rating")
    )


def _sql_token_rating(t: str) -> str:
    part = f"regexp_split_to_array({t.lower()}, '[+-]')[1]"
    return f"WHEN '{t}' THEN CASE WHEN regexp_full_match({part}, '[0-9]+') THEN TRY_CAST({part} AS INTEGER) END"


POSITION_RATING_PROFILE_SQL = _with_current(f"""
, exploded AS (
  SELECT *, unnest(list_distinct(string_split(player_positions, ', '))) AS position
  FROM cur WHERE player_positions IS NOT NULL)
SELECT position, year, COUNT(*) AS players,
       AVG(CASE position {" ".join(_sql_token_rating(t) for t in POSITION_TOKENS)} END) AS mean_rating
FROM exploded
GROUP BY position, year
""")


def loan_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """(year, lending club name, borrowing club id and name, players) over current rows on loan."""
    cur = current_players(spark, data_dir).filter(F.col("club_loaned_from").isNotNull())
    return cur.groupBy("year", "club_loaned_from", "club_team_id", "club_name").agg(F.count(F.lit(1)).alias("players"))


LOAN_NETWORK_SQL = _with_current("""
SELECT year, club_loaned_from, club_team_id, club_name, COUNT(*) AS players
FROM cur WHERE club_loaned_from IS NOT NULL
GROUP BY year, club_loaned_from, club_team_id, club_name
""")


def wage_value_outliers(spark: SparkSession, data_dir: str, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Players whose wage / market value ratio lies outside their league-year's approximate [low, high] quantile band.

    The band per (year, league) comes from a ``percentile_approx`` sketch
    (rank error at most n / 10,000). The band table has one row per league and
    year, a fixed set, and is joined back null-safely on the league.
    """
    cur = current_players(spark, data_dir)
    valued = cur.filter((F.col("value_eur") > 0) & F.col("wage_eur").isNotNull() & ~F.isnan("wage_eur"))
    rows = valued.select("player_id", "year", "league_name", (F.col("wage_eur") / F.col("value_eur")).alias("ratio"))
    q = F.percentile_approx("ratio", F.array(F.lit(low), F.lit(high)), 10_000)
    bands = rows.groupBy("year", "league_name").agg(q.alias("_q")).select(
        F.col("year").alias("_year"), F.col("league_name").alias("_league"),
        F.col("_q")[0].alias("low_ratio"), F.col("_q")[1].alias("high_ratio"),
    )
    joined = rows.join(bands, (rows.year == bands._year) & rows.league_name.eqNullSafe(bands._league))
    outside = joined.filter((F.col("ratio") < F.col("low_ratio")) | (F.col("ratio") > F.col("high_ratio")))
    return outside.select("player_id", "year", "league_name", "ratio", "low_ratio", "high_ratio")


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, mean overall and mean potential per snapshot year and age."""
    return current_players(spark, data_dir).groupBy("year", "age").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.avg("overall").alias("mean_overall"),
        F.avg("potential").alias("mean_potential"),
    )


AGE_CURVE_SQL = _with_current("""
SELECT year, age, COUNT(*) AS n_players, AVG(overall) AS mean_overall, AVG(potential) AS mean_potential
FROM cur GROUP BY year, age
""")
