"""Merkle manifest of a table: one hash that vouches for every row, and a proof for each of them.

Every row becomes a leaf, the SHA-256 of its columns. Within a group, leaves in order of
their ids are hashed together in runs of ``arity``, and so are the results, until one
hash is left; the groups' hashes, in order of the group names, lead to the root in the same way.
On each level nodes meet the others of their run in a self-join on computed positions, and
the first of each run emits the parent. These joins never broadcast: that would hold each level in the
driver's memory. A row's proof is what its path to the root was
hashed with, so anyone can check a single row against the root.

Positions come from a range sort and the number of rows in each part, so a group may
hold any share of the rows.

Defined cases: a null column enters as "-", other values with their length in bytes; rows without a
group form a group of their own, the first; null ids sort first and equal ids by the rows' hashes; an empty
table has no proofs. An id that names several different rows can't be checked and counts as not verified.
Columns that are not named take no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGEST_BYTES = 32
PART_ROWS = 20_000  # of a level in one task; most levels are small
FEW_GROUPS = 50_000  # up to this number, what belongs to the groups is sent to all tasks


def leaf_hash(columns: Sequence[str]) -> Column:
    """Lowercase hex SHA-256 of the columns' lengths and values."""

    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, digest) with ``at``, the place within the tree, and ``size``, its number of leaves."""
    fixed = leaves.orderBy("tree", "id", "digest").checkpoint()
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    tagged = fixed.withColumns({"part": F.spark_partition_id(), "local": local})
    runs = tagged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("local").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return tagged.join(starts, ["tree", "part"]).select("tree", (F.col("local") + F.col("shift")).alias("at"), "size", "id", "digest")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with ``left`` and ``right``: the digests of the rest of their run, joined; both null in a finished tree."""
    slot = F.col("at") % arity
    joined = nodes.filter("size > 1")
    for step in range(1, arity):
        other = F.col("at").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("at") - slot + (slot + step) % arity
        there = nodes.filter("size > 1").select("tree", F.col("at").alias("_at"), F.col("digest").alias(f"_d{step}")).hint("merge")
        joined = joined.withColumn("_at", other).join(there, ["tree", "_at"], "left").drop("_at")
    none = F.lit(b"")

    def side(right: bool) -> Column:
        """In order of their slots: steps beyond the end of the run lead to its beginning."""
        parts = [F.when((slot + step < arity) == F.lit(right), F.col(f"_d{step}")) for step in range(1, arity)]
        return F.concat(*(F.coalesce(p, none) for p in parts))

    found = joined.withColumns({"left": side(False), "right": side(True)}).drop(*(f"_d{s}" for s in range(1, arity)))
    return found.unionByName(nodes.filter("size = 1"), allowMissingColumns=True)


def _grow(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame, int]:
    """The leaves with their path to the root of their tree, the roots, and the number of trees."""
    nodes = _numbered(leaves).checkpoint()
    trees, largest, rows = nodes.filter("at = 0").agg(F.count(F.lit(1)), F.max("size"), F.sum("size")).first()
    levels = []
    while largest and largest > 1:
        parts = 1 + (trees + rows // arity ** len(levels)) // PART_ROWS
        level = _with_siblings(nodes, arity).coalesce(parts).checkpoint()
        levels.append((level, parts))
        parent = F.unhex(F.sha2(F.concat(_hex(F.col("left")), _hex(F.col("digest")), _hex(F.col("right"))), 256))
        nodes = level.filter(F.col("at") % arity == 0).select(
            "tree", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("size") / arity).alias("size"),
            F.when(F.col("left").isNull(), F.col("digest")).otherwise(parent).alias("digest"),
        )
        largest = -(-largest // arity)
    roots = nodes.select("tree", "digest").checkpoint() if levels else nodes.select("tree", "digest")
    if not levels:
        return nodes.withColumn("path", F.array().cast("array<binary>")), roots, trees
    paths = None
    for level, parts in reversed(levels):
        own = F.when(F.col("left").isNull(), F.array().cast("array<binary>")).otherwise(F.array(F.concat("left", "right")))
        if paths is None:
            paths = level.withColumn("path", own)
        else:
            above = paths.select("tree", F.col("at").alias("_up"), F.col("path").alias("_path")).checkpoint().hint("merge")
            met = level.withColumn("_up", F.floor(F.col("at") / arity)).join(above, ["tree", "_up"]).coalesce(parts)
            paths = met.withColumn("path", F.concat(own, "_path"))
    return paths.select("tree", "at", "size", "id", "digest", "path"), roots, trees


def prove(rows: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang", arity: int = 2) -> DataFrame:
    """One row per row: its id, leaf, subroot and root as hex text, and its proof.

    ``path`` holds, level by level up to the group's root, the joined digests of the other
    members of the run, left to right, and ``at`` the place among the group's leaves, which tells where the own digest
    goes; ``group_path`` and ``group_at`` lead on from there to the root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.unhex(leaf_hash(columns)).alias("digest")).checkpoint()
    paths, subroots, trees = _grow(leaves, arity)
    tops, root, _ = _grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), arity)
    root = root.first()
    groups = tops.select(F.col("id").alias("tree"), F.col("at").alias("group_at"), F.col("path").alias("group_path"), _hex(F.col("digest")).alias("subroot"))
    return paths.join(F.broadcast(groups) if trees <= FEW_GROUPS else groups, "tree").select(
        F.col("id").alias(id_col), _hex(F.col("digest")).alias("leaf"), "subroot",
        F.lit(root and root.digest.hex()).alias("root"), "at", "path", "group_at", "group_path",
    )


def proof_hash() -> Column:
    """SHA-256 over all digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(F.concat("path", "group_path"), _hex), ""), 256)


def fold(leaf: Column, at: Column, path: Column, arity: int = 2) -> Column:
    """The hash that a leaf and the digests of its path lead to."""

    def step(state: Column, others: Column) -> Column:
        slot = state["at"] % arity
        cut = (slot * DIGEST_BYTES).cast("int")
        left, right = F.substring(others, F.lit(1), cut), F.substring(others, cut + 1, F.octet_length(others))
        return F.struct(
            F.sha2(F.concat(_hex(left), state["hash"], _hex(right)), 256).alias("hash"),
            ((state["at"] - slot) / arity).cast("bigint").alias("at"),
        )

    return F.aggregate(path, F.struct(leaf.alias("hash"), at.cast("bigint").alias("at")), step, lambda s: s["hash"])


def verify(rows: DataFrame, proofs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", arity: int = 2) -> DataFrame:
    """``proofs`` with ``folded_root``, what the row of ``rows`` with that id leads to, and whether it is the root."""
    now = rows.select(F.col(id_col).alias("_id"), leaf_hash(columns).alias("_leaf")).groupBy("_id").agg(F.min("_leaf").alias("_leaf"), F.max("_leaf").alias("_last"))
    single = F.when(F.col("_leaf") == F.col("_last"), F.col("_leaf"))
    found = proofs.join(now, F.col(id_col).eqNullSafe(F.col("_id")), "left")
    folded = fold(fold(single, F.col("at"), F.col("path"), arity), F.col("group_at"), F.col("group_path"), arity)
    return found.withColumn("folded_root", folded).drop("_id", "_leaf", "_last").withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
