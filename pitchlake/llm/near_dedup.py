"""Near duplicates by MinHash, with signatures from hashed darts.

A text is the set of its runs of five words; two texts are near duplicates when the
Jaccard similarity of their sets is at least 0.8, and so are texts that a chain of
such pairs connects. For a signature, darts are thrown at each element's region
(as wide as the element's weight): the places where they land depend only on the
element, so texts that share an element share its darts. Each dart belongs to one
coordinate, and the earliest dart of each coordinate is kept. Only as many darts are
thrown as are needed to fill all coordinates, which makes the work proportional to
the size of the text plus the length of the signature.

Texts that agree in all coordinates of a band meet in a bucket. In a bucket every
text is compared with two others: the one that meets most texts in all its buckets,
and one picked anew for each band. So the work grows with the bucket and not with its
square. Where after that a bucket still holds
texts of several groups, all pairs across groups are compared; in a large bucket that
happens in blocks, within tasks, and only similar pairs leave them. Comparisons are exact,
on the sets. Equal texts count once throughout.

Defined cases: texts of fewer than five words are one element; a text without words
(null, empty) is near no other; the group id is the smallest document id in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.components import connected_components
from pitchlake.llm.words import Words, mix, slices, split_words, text_bytes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
SMALL_BUCKET = 16
BLOCK = 1000
MATRIX_COLUMNS = 4096
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words and the text of each; a shorter text gives one."""
    n = np.diff(words.first)
    runs = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(n)), runs)
    start = np.repeat(words.first[:-1] - np.cumsum(runs) + runs, runs) + np.arange(len(doc))
    code = np.zeros(len(doc), dtype=np.uint64)
    last = words.first[1:][doc]
    padded = np.concatenate([words.code, np.zeros(SHINGLE, np.uint64)])
    for k in range(SHINGLE):
        code = mix(code * np.uint64(31) + np.where(start + k < last, padded[start + k], np.uint64(0)))
    return code, doc


def uniform(code: np.ndarray) -> np.ndarray:
    return ((code >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def dart_signatures(element: np.ndarray, doc: np.ndarray, docs: int, size: int, weight: np.ndarray | None = None) -> np.ndarray:
    """MinHash signatures [text, coordinate]; equal in a coordinate with the weighted Jaccard similarity.

    The darts at an element arrive one after another at exponential distances, spread over regions
    of width one; a region that a weight covers in part loses the darts beyond it.
    """
    region = np.zeros(len(element))
    if weight is None:
        weight = np.ones(len(element))
    else:
        times = np.ceil(weight).astype(int)
        which = np.repeat(np.arange(len(element)), times)
        region = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
        element, doc, weight = element[which], doc[which], weight[which] - region
    element = mix(element + region.astype(np.uint64) * STEP)
    best = np.full(docs * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    total = np.bincount(doc, np.minimum(weight, 1), docs)
    until = size * (np.log(size) + 3) / np.maximum(total, 1e-9)
    open_docs = total > 0
    while open_docs.any():
        best.reshape(docs, size)[open_docs] = np.iinfo(np.uint64).max
        at = np.flatnonzero(open_docs[doc])
        code, when = element[at], np.zeros(len(at))
        while len(at):
            code = mix(code + STEP)
            when = when - np.log(uniform(code))
            on = when <= until[doc[at]]
            at, code, when = at[on], code[on], when[on]
            dart = mix(code ^ np.uint64(0x5851F42D4C957F2D))
            hit = slice(None) if (weight[at] >= 1).all() else uniform(mix(dart)) <= weight[at]
            place = doc[at[hit]] * size + (dart[hit] % np.uint64(size)).astype(np.int64)
            # non-negative floats sort like their bits: time first, then the dart itself
            key = (when[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart[hit] >> np.uint64(32))
            np.minimum.at(best, place, key)
        open_docs &= (best.reshape(docs, size) == np.iinfo(np.uint64).max).any(axis=1)
        until = np.where(open_docs, until * 2, until)
    return best.reshape(docs, size)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text its id, a key for its words, the hash of each band, and its sorted set of elements."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                n = part.num_rows
                words = split_words(*text_bytes(part.column(1)))
                element, doc = shingles(words)
                signature = dart_signatures(element, doc, n, BANDS * ROWS)
                band = np.zeros((n, BANDS), dtype=np.uint64)
                for k in range(ROWS):
                    band = mix(band + signature[:, k::ROWS] + STEP)
                bounds = np.searchsorted(doc, np.arange(n + 1))
                small = (element >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sets = [np.unique(small[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys = [int.from_bytes(hashlib.blake2b(words.code[a:b].tobytes(), digest_size=8).digest(), "little", signed=True) if b > a else None for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(keys, pa.int64()), pa.array(list(band.view(np.int64)), pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int32()))],
                    names=["id", "key", "bands", "elements"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, key bigint, bands array<bigint>, elements array<int>")


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sets are at least ``least`` similar."""
    left = sets.select(F.col("key").alias("a"), F.col("elements").alias("_x"))
    right = sets.select(F.col("key").alias("b"), F.col("elements").alias("_y"))
    both = F.size(F.array_intersect("_x", "_y"))
    fit = F.least(F.size("_x"), F.size("_y")) >= least * F.greatest(F.size("_x"), F.size("_y"))
    return pairs.join(left, "a").join(right, "b").filter(fit).filter(both >= least * (F.size("_x") + F.size("_y") - both)).select("a", "b")


def block_links(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Similar pairs (a, b) with different labels within each large bucket of ``members``.

    The texts of a bucket are split into blocks of bounded size and any two blocks meet in a task, which
    counts common elements of all their pairs as a matrix product; only similar pairs leave it.
    """

    def compare(table: pa.Table) -> pa.Table:
        key, label = (table.column(c).to_numpy() for c in ("key", "label"))
        lists = table.column("elements").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        owner = np.repeat(np.arange(len(key)), size)
        _, element, texts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        on = texts[element] > 1
        owner, element = owner[on], (np.cumsum(texts > 1) - 1)[element[on]]
        both = np.zeros((len(key), len(key)), dtype=np.float32)
        for at in range(0, int(element.max(initial=-1)) + 1, MATRIX_COLUMNS):
            part = (element >= at) & (element < at + MATRIX_COLUMNS)
            holds = np.zeros((len(key), MATRIX_COLUMNS), dtype=np.float32)
            holds[owner[part], element[part] - at] = 1
            both += holds @ holds.T
        x, y = np.nonzero(both >= least * (size[:, None] + size[None, :] - both) - 1e-3)
        on = label[x] < label[y]
        x, y = key[x[on]], key[y[on]]
        return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.join(sets, "key").withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    places = ["band", "bucket", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j")]
    return dealt.groupBy(*places).applyInArrow(compare, "a bigint, b bigint").distinct()


def find_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """(id, key, group_id, group_size, kept) for every row; exactly one row of a group is kept."""
    rows = sketch(docs, id_col, text_col).checkpoint()
    buckets = rows.filter("key is not null").select("key", F.posexplode("bands").alias("band", "bucket")).distinct()
    several = buckets.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = buckets.join(several, ["band", "bucket"]).checkpoint()
    # what the others were copied from meets more of them than they meet each other
    met = shared.groupBy("key").agg(F.sum("n").alias("met"))
    hub, other = F.struct("met", "key"), F.struct(F.xxhash64("key", "band").alias("h"), "key")
    picked = shared.join(met, "key").groupBy("band", "bucket").agg(F.max(hub)["key"].alias("hub"), F.min(other)["key"].alias("other"))
    paired = shared.join(picked, ["band", "bucket"])

    def pair(x: str, y: str):
        return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")

    first = paired.select(*pair("key", "hub")).unionByName(paired.select(*pair("key", "other"))).filter("a != b").distinct().checkpoint()
    wanted = first.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = rows.select("key", "elements").join(wanted, "key", "left_semi").dropDuplicates(["key"]).checkpoint()
    links = similar(first, sets, least).checkpoint()
    labels = connected_components(links)

    members = shared.select("band", "bucket", "n", "key").join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    mixed = members.groupBy("band", "bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x != y").select("band", "bucket")
    members = members.join(mixed, ["band", "bucket"]).checkpoint()
    x, y = (members.filter(F.col("n") <= SMALL_BUCKET).select("band", "bucket", F.col("key").alias(k), F.col("label").alias(f"label_{k}")) for k in "xy")
    across = x.join(y, ["band", "bucket"]).filter("label_x < label_y").select(*pair("x", "y"))
    across = across.distinct().join(first, ["a", "b"], "left_anti")
    crowded = members.filter(F.col("n") > SMALL_BUCKET)
    more = similar(across, sets, least).unionByName(block_links(crowded, sets, least)).checkpoint()
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    label = F.coalesce("label", "key")
    groups = rows.select("id", "key").join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", label)
    summary = groups.filter("label is not null").groupBy("label").agg(F.min(F.struct(F.col("id").isNull().alias("n"), "id", "key")).alias("first"), F.count(F.lit(1)).alias("size"))
    known = groups.join(summary, "label", "left")
    return known.select(
        "id", "key",
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("first").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key")))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group; rows that repeat it in id and text stay with it.

    Ids may be null or stand for several texts, so a row is known by its id and a hash of its text.
    """
    names = docs.columns
    at = {c: f"c{i}" for i, c in enumerate(names)}
    docs = docs.toDF(*at.values())
    own = F.col(at[id_col])
    docs = docs.withColumn("row", F.struct(own.isNull().alias("no_id"), own.alias("id"), F.xxhash64(at[text_col]).alias("text")))
    found = find_groups(docs, "row", at[text_col], least)
    gone = found.filter(~F.col("kept")).select(F.col("id").alias("row")).distinct()
    return docs.join(gone, "row", "left_anti").drop("row").toDF(*names)
