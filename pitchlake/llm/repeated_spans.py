"""Repeated byte strings within and across texts, found on a difference cover.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere
else, in the same text or another. Sorting every suffix of a corpus for that would
move many times its size, so suffixes are sampled on a difference cover: residues
modulo 133 such that any two positions have a common shift, shorter than 133, to
sampled positions. Two equal strings of 200 bytes therefore have an equal string of
68 bytes at sampled positions. Sorting the names of these leaves the few places that
may lie in a repetition. There the remaining suffixes join in, and the names of their
whole prefixes of 200 bytes are sorted.

Names are hashes and travel packed: a slice of a few MB of texts sends one row to each
range of names, with each of its names once, however often it occurs there. So a
passage that a third of all texts hold is one name a slice. The first names have 32
bits besides their range, as wrong finds only cost time; the last ones have 56, by
which one place in some ten billion is taken for a repetition.

Equal texts of ``length`` bytes or more are repetitions of each other and go entirely.
They share a key, a 64-bit hash, and meet sorted by it, so one of them gives the names.

Defined cases: a null text is empty; texts shorter than ``length`` stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import BYTE_CODE, mix, powers, slices, text_bytes

LENGTH = 200
PERIOD = 133
#: Residues whose differences are all residues of PERIOD (a perfect difference set).
COVER = (1, 2, 4, 13, 21, 35, 39, 82, 89, 95, 105, 110)
SLICE_BYTES = 3 << 20
#: Bytes of text for each range of names; one task sorts the names of a range.
RANGE_BYTES = 16 << 20
#: Bytes of the names of sampled and of whole prefixes.
SHORT_NAME, NAME = 4, 7


class PrefixHashes:
    """Hashes of the bytes from any positions on, for one text or several in a row."""

    RAW = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    SECOND = mix(RAW + BYTE_CODE[0])

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data))
        self.sums = []
        for codes in (self.RAW, self.SECOND):
            total = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(codes[data] * up[: len(data)], out=total[1:])
            self.sums.append(total)

    def at(self, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = ((total[start + length] - total[start]) * self.down[start] for total in self.sums)
        return mix(a ^ (b >> np.uint64(32))), mix(b + mix(a))


def pack(places: np.ndarray) -> bytes:
    """Rising numbers as 32-bit steps, all lowest bytes first, which shuffles compress well."""
    steps = np.diff(places, prepend=0).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    return np.cumsum(steps, dtype=np.int64)


def _candidates(offsets: np.ndarray, length: int, short: int | None, runs: list[bytes] | None) -> np.ndarray:
    """Places in a slice whose prefix gets a name: sampled ones, or all within reach of the sampled ones in ``runs``."""
    lengths = np.diff(offsets)
    wanted = np.zeros(offsets[-1], dtype=bool)
    sampled = np.isin(np.arange(PERIOD), COVER)
    for row in np.flatnonzero(lengths >= length).tolist():
        a, b = int(offsets[row]), int(offsets[row + 1])
        if short:
            wanted[a : b - short + 1] = np.resize(sampled, b - a - short + 1)
            continue
        bounds = np.frombuffer(runs[row], "<i4").astype(np.int64)
        edge = np.zeros(b - a + 1, dtype=np.int32)
        np.add.at(edge, np.maximum(bounds[::2] - PERIOD + 1, 0), 1)
        np.add.at(edge, bounds[1::2], -1)
        wanted[a : b - length + 1] = np.cumsum(edge)[: b - a - length + 1] > 0
    return np.flatnonzero(wanted)


NAMED = pa.schema([("range", pa.int32()), ("slice", pa.int64()), ("names", pa.binary()), ("places", pa.binary())])
PLACED = pa.schema([("slice", pa.int64()), ("names", pa.binary()), ("places", pa.binary())])


def _name_prefixes(texts: DataFrame, length: int, short: int | None, ranges: int) -> DataFrame:
    """Per slice and range of names, the names of prefixes and their places.

    Two more rows of each slice have a negative range: the keys of its texts with their
    bounds, and the places of names that the slice itself repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            keys = batch.column("key").to_numpy()
            new = np.ones(len(keys), dtype=bool)
            new[1:] = keys[1:] != keys[:-1]
            if len(keys):
                new[0] = last != keys[0]
                last = keys[-1]
            for part in slices(batch.filter(pa.array(new)), "text", SLICE_BYTES):
                data, offsets = text_bytes(part.column("text"))
                places = _candidates(offsets, length, short, None if short else part.column("runs").to_pylist())
                if not len(places):
                    continue
                keys = part.column("key").to_numpy().astype(np.int64)
                own = int(mix(keys.view(np.uint64) + np.arange(len(keys), dtype=np.uint64)).sum().view(np.int64))
                x, y = PrefixHashes(data).at(places, short or length)
                order = np.argsort(x, kind="stable")
                ranked = x[order]
                again = np.zeros(len(x), dtype=bool)
                again[1:] = ranked[1:] == ranked[:-1]
                repeated = again.copy()
                repeated[:-1] |= again[1:]
                aside = -1 - own % ranges
                rows = [(aside, own, keys.tobytes(), pack(offsets)), (aside, own, None, pack(np.sort(places[order[repeated]])))]
                once = np.sort(order[~again])
                to = (y[once] % np.uint64(ranges)).astype(np.int64)
                by_range = np.argsort(to, kind="stable")
                once, to = once[by_range], to[by_range]
                names = x[once].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - (SHORT_NAME if short else NAME) :]
                for chosen in np.split(np.arange(len(to)), np.flatnonzero(np.diff(to)) + 1):
                    rows.append((int(to[chosen[0]]), own, names[chosen].tobytes(), pack(places[once[chosen]])))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), NAMED, strict=True)], schema=NAMED)

    return texts.mapInArrow(run, "range int, slice bigint, names binary, places binary")


def _repeated(texts: DataFrame, length: int, short: int | None, ranges: int) -> DataFrame:
    """Per key the runs of places whose prefix also starts elsewhere, as pairs of bounds."""
    width = SHORT_NAME if short else NAME

    def sort_names(table: pa.Table) -> pa.Table:
        if table.column("range")[0].as_py() < 0:
            return table.select(PLACED.names)
        sent = table.column("names").to_pylist()
        names = np.frombuffer(b"".join(sent), np.uint8).reshape(-1, width)
        names = np.pad(names, ((0, 0), (8 - width, 0))).view("<u8").ravel()
        order = np.argsort(names, kind="stable")
        equal = names[order[1:]] == names[order[:-1]]
        several = np.zeros(len(names), dtype=bool)
        several[order[1:][equal]] = True
        several[order[:-1][equal]] = True
        found, at = [], 0
        for own, part, places in zip(table.column("slice").to_pylist(), sent, table.column("places").to_pylist(), strict=True):
            to = at + len(part) // width
            if several[at:to].any():
                found.append((own, None, pack(unpack(places)[several[at:to]])))
            at = to
        return pa.Table.from_pylist([dict(zip(PLACED.names, row, strict=True)) for row in found], schema=PLACED)

    def to_texts(table: pa.Table) -> pa.Table:
        keys = offsets = None
        found = []
        for names, places in zip(table.column("names").to_pylist(), table.column("places").to_pylist(), strict=True):
            if names is None:
                found.append(unpack(places))
            else:
                keys, offsets = np.frombuffer(names, np.int64), unpack(places)
        marked = np.zeros(offsets[-1], dtype=bool)
        marked[np.concatenate(found)] = True
        out: dict[int, bytes] = {}
        for key, a, b in zip(keys.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if marked[a:b].any():
                out[key] = np.flatnonzero(np.diff(marked[a:b], prepend=False, append=False)).astype("<i4").tobytes()
        return pa.table({"key": pa.array(list(out), pa.int64()), "runs": pa.array(list(out.values()), pa.binary())})

    placed = _name_prefixes(texts, length, short, ranges).groupBy("range").applyInArrow(sort_names, "slice bigint, names binary, places binary")
    return placed.groupBy("slice").applyInArrow(to_texts, "key bigint, runs binary").groupBy("key").agg(F.max("runs").alias("runs"))


def cut_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per text its bytes, those removed, the number of removed spans, what is left and the SHA-256 of that."""
    if length <= PERIOD:
        raise ValueError(f"length must be more than {PERIOD}")
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    copies = texts.groupBy("key").agg((F.count(F.lit(1)) > 1).alias("copied"))
    # All three joins use one shuffle of the texts. Sorted, so that equal texts meet and a task that runs again cuts the same slices.
    near = _repeated(texts.join(copies.hint("merge"), "key").sortWithinPartitions("key"), length, length - PERIOD + 1, ranges)
    found = _repeated(texts.join(near.hint("merge"), "key").sortWithinPartitions("key"), length, None, ranges)
    marked = texts.join(copies.join(found, "key", "left").hint("merge"), "key").select("id", "text", "runs", "copied")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for content, runs, copied in zip(part.column(1).cast(pa.large_binary()).to_pylist(), part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                    bounds = np.frombuffer(runs or b"", "<i4").astype(np.int64)
                    if copied and len(content) >= length:
                        bounds = np.array([0, len(content) - length + 1])
                    edge = np.zeros(len(content) + 1, dtype=np.int64)
                    np.add.at(edge, bounds[::2], 1)
                    np.add.at(edge, bounds[1::2] + length - 1, -1)
                    gone = np.cumsum(edge)[: len(content)] > 0
                    left = np.frombuffer(content, np.uint8)[~gone].tobytes()
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                    rows.append((len(content), int(gone.sum()), spans, left, hashlib.sha256(left).hexdigest()))
                kinds = [pa.int64()] * 3 + [pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], names=names)

    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    kind = docs.schema[id_col].dataType.simpleString()
    return marked.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
