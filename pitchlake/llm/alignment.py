"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text
can be cut; the tokens between two such places are a group, and each token of a group is linked
to all tokens of the other kind in it. A pair of ids counts for every document of the corpus that
links it, which tells equivalents from chance neighbours.

Tokenizer A is a byte-level BPE (``tokenizers``), B a piece BPE with byte fallback (``sentencepiece``) that
puts a space before the text. Neither joins characters across the beginning of a run of white space, so
texts are cut there, and what a worker has worked out for one stretch it remembers, within a fixed number
of bytes.

Counts of pairs are summed in Spark. The most frequent pairs, a bounded number, are sent to all tasks;
documents look up their rarer ones in a join.

Defined cases: null and empty texts have no tokens, nor have texts that the tokens of one side do not spell
exactly; ids may be null or repeated, every row has its own result; other columns take no part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import slices

COMMON_PAIRS = 1_000_000
HELD_PAIRS = 4_000_000  # partial counts that a task holds before it hands them on
REMEMBERED_BYTES = 200 << 20
LONGEST_REMEMBERED = 64
PLAIN = re.compile(r"\s\s\s|  |\s\s\Z")
STRETCH = re.compile(r"(?<=\S)(?=[ \n])")
SIMPLE = re.compile(r"\n?[^\s\u2581\ud800]+")
SPACE = "\ud800"  # no text holds half a surrogate pair
WIDTH = 1 << 15  # more than the ids of B; a pair is a * WIDTH + b


def common_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places where tokens of both kinds end, and how many tokens of A and of B stand before each."""
    a_at = dict(zip(a_ends, range(1, len(a_ends) + 1), strict=True))
    b_at = dict(zip(b_ends, range(1, len(b_ends) + 1), strict=True))
    ends = sorted(a_at.keys() & b_at.keys())
    return np.array(ends, np.int64), *(np.fromiter(map(at.__getitem__, ends), np.int64, len(ends)) for at in (a_at, b_at))


def stretches(text: str) -> list[str]:
    """A space and the text, cut where a run of white space begins.

    The space that nearly all stretches begin with is left out; those with a line break first have none,
    and where a space stands before a line break in one stretch, ``SPACE`` does.
    """
    text = f" {text}"
    if PLAIN.search(text):
        return [x if x[0] == "\n" else SPACE + x[1:] if x[1:2] == "\n" else x[1:] for x in STRETCH.split(text)]
    return text.replace("\n", " \n").split(" ")[1:]


class Aligner:
    """Aligns stretches of text and remembers them.

    ``numbers`` has a row for each stretch: tokens of A, of B, groups, links, and whether B spells
    it exactly. The linked pairs of stretch i are ``pair`` from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        self.a_size = np.array([len(self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())])  # a character stands for a byte
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self.space = [self.b.piece_to_id("\u2581")]
        self.index: dict[str, int] = {}
        self.groups = pa.array([], pa.string())
        self.numbers = np.zeros((0, 5), np.int64)
        self.uses = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.pair = np.zeros(0, np.int64)
        self.short = 0  # how many stretches are worth keeping
        self.bytes = 0  # that the short ones take, roughly

    def _learn(self, keys: list[str]) -> None:
        """Plain stretches are encoded all in one text, which gives them the same tokens as on their own."""
        plain = [k for k in keys if SIMPLE.fullmatch(k)]
        text = "".join(k if k[0] == "\n" else f" {k}" for k in plain)
        if text:
            text = f" x{text}"
            ids_a, ids_b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
            if b"".join(map(self.b_bytes.__getitem__, ids_b)) == text.encode():
                sizes = [2, *(len(k.encode()) + (k[0] != "\n") for k in plain)]
                self._add(["", *plain], sizes, ids_a, ids_b, np.ones(len(sizes), bool), 1)
            else:
                self._learn_apart(plain)
        self._learn_apart([k for k in keys if not SIMPLE.fullmatch(k)])

    def _learn_apart(self, keys: list[str]) -> None:
        if not keys:
            return
        bare = [k.removeprefix(SPACE) for k in keys]
        whole = [k if k[:1] == "\n" else f" {p}" for k, p in zip(keys, bare, strict=True)]
        sizes, exact, ids_a, ids_b = [], [], [], []
        for key, text, a, b in zip(keys, whole, self.a.encode_batch(whole, add_special_tokens=False), self.b.encode(bare, num_threads=1), strict=True):
            if not key:
                b = self.space
            elif key[0] == "\n":
                b = b[1:]  # the space put before a text
            text = text.encode()
            exact.append(b"".join(map(self.b_bytes.__getitem__, b)) == text)
            sizes.append(len(text) if exact[-1] else 0)
            if exact[-1]:
                ids_a += a.ids
                ids_b += b
        self._add(keys, sizes, ids_a, ids_b, np.array(exact), 0)

    def _add(self, keys: list[str], sizes: list[int], ids_a: list[int], ids_b: list[int], exact: np.ndarray, skip: int) -> None:
        """Align stretches whose tokens follow each other, and remember all but the first ``skip``."""
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends, a_cut, b_cut = common_ends(np.cumsum(self.a_size[a]).tolist(), np.cumsum(self.b_size[b]).tolist())
        group = np.concatenate([[0], np.searchsorted(ends, np.cumsum(sizes), side="right")])  # of each stretch the first
        a_cut, b_cut = np.concatenate([[0], a_cut]), np.concatenate([[0], b_cut])
        n_a, n_b = np.diff(a_cut), np.diff(b_cut)
        links = np.concatenate([[0], np.cumsum(n_a * n_b)])
        of = np.repeat(np.arange(len(ends)), n_a * n_b)
        place = np.arange(links[-1]) - links[of]
        pair = a[a_cut[of] + place // n_b[of]] * WIDTH + b[b_cut[of] + place % n_b[of]]

        def joined(bounds: np.ndarray, parts: pa.Array, mark: str) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts), mark)

        names = [joined(cut, pa.array(ids).cast(pa.string()), ",") for cut, ids in ((a_cut, a), (b_cut, b))]
        groups = joined(group, pc.binary_join_element_wise(*names, "|"), ";")[skip:]
        first = links[group]
        numbers = np.column_stack([np.diff(a_cut[group]), np.diff(b_cut[group]), np.diff(group), np.diff(first), exact])[skip:]
        keys, at, first = keys[skip:], len(self.index), first[skip:]
        self.index.update(zip(keys, range(at, at + len(keys)), strict=True))
        self.groups = pa.concat_arrays([self.groups, groups])
        self.numbers = np.concatenate([self.numbers, numbers])
        self.uses = np.concatenate([self.uses, np.zeros(len(keys), np.int64)])
        self.first = np.concatenate([self.first, self.first[-1] + first[1:] - first[0]])
        self.pair = np.concatenate([self.pair, pair[first[0] :]])
        if at < self.short:
            self.bytes += sum(map(len, keys)) + groups.nbytes + 230 * len(keys) + 8 * int(first[-1] - first[0])

    def _forget(self) -> None:
        """Leave the long stretches, which were learned last; when the others take too much memory, leave the less used half."""
        if self.bytes > REMEMBERED_BYTES:
            kept = np.sort(np.argsort(-self.uses[: self.short], kind="stable")[: self.short // 2])
            self.bytes //= 2
        elif self.short < len(self.index):
            kept = np.arange(self.short)
        else:
            return
        places, n = self.pairs_of(kept)
        self.pair = self.pair[places]
        self.first = np.concatenate([[0], np.cumsum(n)])
        self.numbers, self.uses, self.short = self.numbers[kept], self.uses[kept] // 2, len(kept)
        keys = list(self.index)
        self.index = {keys[i]: at for at, i in enumerate(kept.tolist())}
        self.groups = self.groups.take(pa.array(kept))

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of all texts by number, and where each text's begin. Valid until the next call."""
        self._forget()
        split = [stretches(t) if t else [] for t in texts]
        new = set().union(*split).difference(self.index)
        if new:
            long = [k for k in new if len(k) > LONGEST_REMEMBERED]
            self.short = len(self.index) + len(new) - len(long)
            self._learn(list(new.difference(long)))
            self._learn_apart(long)
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        self.uses += np.bincount(at, minlength=len(self.uses))
        return at, np.cumsum([0, *map(len, split)])

    def pairs_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of some stretches one after another, as places in ``pair``, and how many each has."""
        n = self.first[at + 1] - self.first[at]
        ends = np.cumsum(n)
        return np.repeat(self.first[at] - ends + n, n) + np.arange(n.sum()), n


@lru_cache(maxsize=1)
def shared_aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for all tasks that a worker process runs."""
    return Aligner(path_a, path_b)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` that belong to each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _texts(batches: Iterator[pa.RecordBatch], column: int, aligner: Aligner):
    """For parts of the batches: the part, its texts, their stretches, the bounds, and which texts both tokenizers spell exactly."""
    for batch in batches:
        for part in slices(batch, column):
            texts = part.column(column).fill_null("").to_pylist()
            at, bounds = aligner.read(texts)
            exact = per_text(1 - aligner.numbers[at, 4], bounds) == 0
            yield part, texts, at, bounds, exact


def pair_counts(docs: DataFrame, path_a: str, path_b: str, text_col: str = "text") -> DataFrame:
    """(a, b, n): how many texts link each pair of ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(path_a, path_b)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array((pairs // WIDTH).astype(np.int32)), pa.array((pairs % WIDTH).astype(np.int32)), pa.array(counts)], names=["a", "b", "n"])

        for _, _, at, bounds, exact in _texts(batches, 0, aligner):
            text = np.repeat(np.arange(len(exact)), np.diff(bounds))
            each = np.unique((text * len(aligner.index) + at)[exact[text]])  # a stretch of a text once
            text, at = each // len(aligner.index), each % len(aligner.index)
            places, n = aligner.pairs_of(at)
            linked = np.unique(np.repeat(text, n) * WIDTH * WIDTH * 2 + aligner.pair[places]) % (WIDTH * WIDTH * 2)
            new, times = np.unique(linked, return_counts=True)
            pairs, back = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
            if len(pairs) > HELD_PAIRS:
                yield rows()
                pairs, counts = pairs[:0], counts[:0]
        yield rows()

    return docs.select(text_col).mapInArrow(run, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON_PAIRS) -> DataFrame:
    """One row per row: id, n_a, n_b, n_groups, n_links, n_best, count_sum and ``groups``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``count_sum`` adds up the corpus's counts of all links, and ``n_best``
    says how many of them are among the most frequent of their A id.
    """
    best = pair_counts(docs, path_a, path_b, text_col).checkpoint()
    most = best.groupBy("a").agg(F.max("n").alias("most"))
    counts = best.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).cast("int").alias("best")).checkpoint()
    few = counts.count() <= common
    known = counts if few else counts.orderBy(F.desc("n"), "a", "b").limit(common)
    known = known.toPandas()  # at most ``common`` rows
    order = np.argsort(known["a"].to_numpy(np.int64) * WIDTH + known["b"].to_numpy(np.int64))
    table = tuple(x[order] for x in (known["a"].to_numpy(np.int64) * WIDTH + known["b"].to_numpy(np.int64), known["n"].to_numpy(np.int64), known["best"].to_numpy(np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def looked_up(aligner: Aligner, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the pairs are in the table, their counts, and whether these are the best."""
        keys, n, best = shared.value
        pair = aligner.pair[places]
        if not len(keys):
            return np.zeros(len(pair), bool), np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)
        row = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        there = keys[row] == pair
        return there, n[row] * there, best[row] * there

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(path_a, path_b)
        for part, texts, at, bounds, exact in _texts(batches, 1, aligner):
            used, back = np.unique(at, return_inverse=True)
            places, n = aligner.pairs_of(used)
            _, count, best = looked_up(aligner, places)
            sums = per_text(np.column_stack([best, count]), np.concatenate([[0], np.cumsum(n)]))
            values = np.column_stack([aligner.numbers[at, :4], sums[back]])
            found = per_text(values, bounds) * exact[:, None]
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), aligner.groups.take(pa.array(at))), ";")
            groups = pc.if_else(pa.array(exact), groups, "")
            more = [] if few else [pa.array([hashlib.sha256(t.encode()).digest() for t in texts])]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.T), groups, *more], names=names)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of each text that are not in the table."""
        aligner = shared_aligner(path_a, path_b)
        for _, texts, at, bounds, exact in _texts(batches, 0, aligner):
            places, n = aligner.pairs_of(at)
            text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), n)
            wanted = ~looked_up(aligner, places)[0] & exact[text]
            keys, times = np.unique(text[wanted] * WIDTH * WIDTH * 2 + aligner.pair[places][wanted], return_counts=True)
            digests = [hashlib.sha256(texts[i].encode()).digest() for i in (keys // (WIDTH * WIDTH * 2)).tolist()]
            pair = keys % (WIDTH * WIDTH * 2)
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array((pair // WIDTH).astype(np.int32)), pa.array((pair % WIDTH).astype(np.int32)), pa.array(times)], names=["_sha", "a", "b", "times"])

    names = [id_col, *columns, "groups", *([] if few else ["_sha"])]
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in columns)}, groups string"
    found = docs.select(id_col, text_col).mapInArrow(run, schema + ("" if few else ", _sha binary"))
    if few:
        return found
    links = docs.select(text_col).mapInArrow(rare, "_sha binary, a int, b int, times bigint").distinct().join(counts, ["a", "b"])
    rest = links.groupBy("_sha").agg(F.sum(F.col("times") * F.col("best")).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
    more = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return found.join(rest, "_sha", "left").withColumns(more).drop("_sha", "_best", "_sum")
