"""The best assignment of people to the places of a team, for many teams at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


FORBIDDEN = 1e9  # costs more than any sum of ratings


def best_places(values: np.ndarray) -> list[int] | None:
    """For each column of ``values`` the row that fills it, no row twice, with the highest sum; None if impossible.

    NaN marks a place that a row can't fill. The places are filled one after the other. Each takes the cheapest
    chain of moves that ends at someone free (an assignment by shortest augmenting paths).
    """
    people, places = values.shape
    if people < places:
        return None
    cost = np.where(np.isnan(values), FORBIDDEN, -values).T
    place_price, person_price = np.zeros(places), np.zeros(people)
    place_of = np.full(people, -1)
    for new in range(places):
        distance, before, done = np.full(people, np.inf), np.full(people, -1), np.zeros(people, dtype=bool)
        place, person, reached = new, -1, 0.0
        while place >= 0:
            length = reached + cost[place] - place_price[place] - person_price
            nearer = ~done & (length < distance)
            distance[nearer], before[nearer] = length[nearer], person
            person = int(np.where(done, np.inf, distance).argmin())
            reached, done[person], place = distance[person], True, int(place_of[person])
        moved = np.flatnonzero(done & (place_of >= 0))
        place_price[new] += reached
        place_price[place_of[moved]] += reached - distance[moved]
        person_price[moved] -= reached - distance[moved]
        while before[person] >= 0:
            place_of[person] = place_of[before[person]]
            person = before[person]
        place_of[person] = new
    chosen = [int(np.flatnonzero(place_of == place)[0]) for place in range(places)]
    return None if np.isnan(values[chosen, range(places)]).any() else chosen


def best_lineups(rows: DataFrame, team: Sequence[str], person: str, ratings: Mapping[str, Column]) -> DataFrame:
    """Per ``team`` one row per place of ``ratings``: who fills it, their rating there, and the team's ``total``.

    With p places, only the p best people of each place can be needed: if anyone else
    filled it, one of those p would be free and at least as good. Spark keeps just these before
    and after the shuffle, so a team of any size comes to at most p * p rows. Teams that can't
    fill every place have no rows. ``person`` must be unique in a team.
    """
    places = list(ratings)
    entries = F.array(*[F.struct(F.lit(p).alias("position"), r.cast("int").alias("rating")) for p, r in ratings.items()])
    able = rows.select(*team, person, F.inline(entries)).filter("rating IS NOT NULL")
    order = Window.partitionBy(*team, "position").orderBy(F.col("rating").desc(), person)
    able = able.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= len(places)).drop("_rank")
    kinds = {f.name: f.dataType.simpleString() for f in able.schema.fields}
    names = [*team, "position", person, "rating", "total"]
    schema = ", ".join(f"`{n}` {kinds.get(n, 'bigint')}" for n in names)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        wide = group.pivot(index=person, columns="position", values="rating").reindex(columns=places)
        chosen = best_places(wide.to_numpy(dtype=float))
        if chosen is None:
            return group.iloc[:0].assign(total=0)[names]
        picked = pd.DataFrame({"position": places, person: wide.index.to_numpy()[chosen]})
        picked = picked.merge(group, on=["position", person])
        return picked.assign(total=picked["rating"].sum())[names]

    return able.groupBy(*team).applyInPandas(choose, schema)
