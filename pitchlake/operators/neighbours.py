"""Nearest neighbours of every row within its group, without comparing all pairs.

Several random trees divide the rows into leaves of bounded size. Rows are
compared only within a leaf, and each row keeps the nearest it met in any tree.
A tree splits at the median along the line between two sampled rows, so its
leaves follow the data. With few rows there is a single leaf and the result is
exact.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 14  #: a tree's splits are broadcast, 2^14 at most
SAMPLE_PER_LEAF = 24
BLOCK = 1024


def grow_tree(sample: np.ndarray, levels: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds of the inner nodes; the children of node n are 2n + 1 and 2n + 2."""
    directions = np.zeros((2**levels - 1, sample.shape[1]))
    thresholds = np.zeros(len(directions))

    def split(node: int, rows: np.ndarray) -> None:
        if node >= len(directions) or len(rows) < 2:
            return
        a, b = rows[rng.choice(len(rows), 2, replace=False)]
        directions[node] = a - b
        along = rows @ directions[node]
        thresholds[node] = np.median(along)
        split(2 * node + 1, rows[along <= thresholds[node]])
        split(2 * node + 2, rows[along > thresholds[node]])

    split(0, sample)
    return directions, thresholds


def find_leaves(tree: tuple[np.ndarray, np.ndarray], levels: int, x: np.ndarray) -> np.ndarray:
    """The leaf of every row of ``x``, numbered from the left."""
    directions, thresholds = tree
    node = np.zeros(len(x), np.int64)
    for _ in range(levels):
        right = np.einsum("ij,ij->i", x, directions[node]) > thresholds[node]
        node = 2 * node + 1 + right
    return node - len(directions)


def _nearest_in_leaf(item: str, vector: str, count: int):
    """For one leaf: every row with its ``count`` nearest others, or all if there are fewer."""

    def run(leaf: pa.Table) -> pa.Table:
        n = leaf.num_rows
        k = min(count, n - 1)
        items = leaf.column(item).combine_chunks()
        x = leaf.column(vector).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        norms = (x * x).sum(axis=1)
        places, distances = [], []
        for at in range(0, n if k else 0, BLOCK):
            own = x[at : at + BLOCK]
            d = norms[None, :] - 2 * own @ x.T  # the row's own norm doesn't change the order
            d[np.arange(len(own)), np.arange(at, at + len(own))] = np.inf
            near = np.argpartition(d, k - 1, axis=1)[:, :k]
            places.append(near.ravel())
            distances.append(np.sqrt(((own[:, None, :] - x[near]) ** 2).sum(axis=2)).ravel())
        found = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(distances) if k else [], pa.float64()),
             items.take(pa.array(np.concatenate(places) if k else [], pa.int64()))],
            ["distance", "other"],
        )
        offsets = pa.array(np.arange(n + 1) * k, pa.int32())
        return pa.table({"group": leaf.column("group"), item: items, "near": pa.ListArray.from_arrays(offsets, found)})

    return run


def _leaf_parts(sizes: list, least: int, most: int) -> list[tuple]:
    """(group, tree, leaf, part, shares): neighbouring leaves joined until they hold ``least`` rows.

    A part of more than ``most`` rows, such as one full of equal rows, is dealt into shares.
    """
    by_tree = defaultdict(list)
    for r in sizes:
        by_tree[r.group, r.tree].append((r.leaf, r["count"]))
    out = []
    for (group, tree), leaves in by_tree.items():
        parts, held = [[]], 0
        for leaf, n in sorted(leaves):
            if held >= least:
                parts.append([])
                held = 0
            parts[-1].append((leaf, n))
            held += n
        if held < least and len(parts) > 1:
            parts[-2] += parts.pop()
        for part, members in enumerate(parts):
            shares = math.ceil(sum(n for _, n in members) / most)
            out += [(group, tree, leaf, part, shares) for leaf, _ in members]
    return out


def nearest_rows(
    rows: DataFrame, group: Column, item: str, vector: str, count: int = 10, leaf_rows: int = 2048, trees: int = 6, seed: int = 3407
) -> DataFrame:
    """(group, item, position, other, distance): the ``count`` rows of the same group nearest to each row.

    ``item`` identifies a row within its group; ``vector`` is an array of
    doubles without nulls. Distances are Euclidean and exact for the pairs
    listed; the pairs are the true nearest where a group has at most
    ``leaf_rows`` rows, and nearly so otherwise. A row alone in its group has
    no neighbours and is left out. ``rows`` is read several times: pass a
    stored table. Groups should be few, since the sizes of their leaves are
    compared on the driver.
    """
    spark = rows.sparkSession
    rows = rows.select(group.alias("group"), item, F.col(vector).alias("vector"))
    sizes = rows.groupBy("group").count().agg(F.max("count"), F.sum("count")).first()
    levels = min(MAX_LEVELS, max(0, math.ceil(math.log2(max(1, sizes[0] or 0) / leaf_rows))))
    grown = []
    if levels:
        share = min(1.0, SAMPLE_PER_LEAF * 2**levels / sizes[1])
        place = F.pmod(F.xxhash64(F.lit(seed), "group", item), F.lit(1 << 30)) / float(1 << 30)
        sample = np.array([r[0] for r in rows.filter(place < share).select("vector").collect()])
        rng = np.random.default_rng(seed)
        grown = [grow_tree(sample, levels, rng) for _ in range(trees)]
    splits = spark.sparkContext.broadcast(grown)

    @F.pandas_udf("array<int>")
    def leaves(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))
        return pd.Series(list(np.stack([find_leaves(t, levels, x) for t in splits.value], axis=1)))

    found = leaves("vector") if levels else F.array(F.lit(0))
    placed = rows.select("*", F.posexplode(found).alias("tree", "leaf"))
    leaf_sizes = placed.groupBy("group", "tree", "leaf").count().collect()
    kind = rows.schema["group"].dataType.simpleString()
    parts = spark.createDataFrame(
        _leaf_parts(leaf_sizes, 4 * (count + 1), 4 * leaf_rows), f"of {kind}, tree_ int, leaf_ int, part int, shares int"
    )
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("tree") == F.col("tree_")) & (F.col("leaf") == F.col("leaf_"))
    share_of = F.pmod(F.xxhash64(item, "tree"), F.col("shares")).alias("share")
    # Spark can't tell the size of arrays, so without the hint it may take the rows for the smaller side.
    dealt = placed.join(F.broadcast(parts), same).select("group", item, "vector", "tree", "part", share_of)
    item_type = rows.schema[item].dataType.simpleString()
    met = dealt.groupBy("group", "tree", "part", "share").applyInArrow(
        _nearest_in_leaf(item, "vector", count),
        f"group {kind}, {item} {item_type}, near array<struct<distance: double, other: {item_type}>>",
    )
    best = met.groupBy("group", item).agg(  # one list of each tree
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, count).alias("near")
    )
    return best.select("group", item, F.posexplode("near").alias("position", "near")).select(
        "group", item, (F.col("position") + 1).alias("position"), "near.other", "near.distance"
    )
