"""Benchmark passages in training texts, found with a generalised suffix automaton.

The automaton holds every run of consecutive words of every benchmark item. The
words of a text are read through it one after another, and at each word it tells
the longest run ending there that some item holds too. A run of ``window`` words
or more marks all its words as hit; so does an item of fewer words that is met
whole.

Items come in blocks of at most ``block_words`` words, which bounds the size of
one automaton and of what is broadcast; texts stream past one block after the
other, and no text is shuffled. Most words of a text need no step: only stretches
whose neighbouring word pairs all occur in the benchmark are read.

Defined cases: a null text or item has no words and is never hit; equal item ids
count once; ids of hit items are returned sorted as strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import Words, slices, split_words, text_bytes

WINDOW = 10
BLOCK_WORDS = 200_000


class ItemAutomaton:
    """Suffix automaton over the words of many items, with the items of each window."""

    def __init__(self, ids: list[str], items: list[np.ndarray], window: int):
        self.window = window
        self.words = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
        coded = [np.searchsorted(self.words, x) for x in items]
        self.short = min((len(x) for x in coded if len(x)), default=window)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in coded:
            last = 0
            for word in item.tolist():
                last = self._extend(last, word)
        self.found: dict[int, set[str]] = {}  # items by the state of a window, or of a whole shorter item
        for name, item in zip(ids, coded, strict=True):
            state = size = 0
            for at, word in enumerate(item.tolist()):
                state, size = self.step(state, size, word)
                if at + 1 >= window or at + 1 == len(item):
                    self.found.setdefault(self._holding(state, min(size, window)), set()).add(name)
        pairs = [x[:-1] * len(self.words) + x[1:] for x in coded]
        self.pairs = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]))

    def _extend(self, last: int, word: int) -> int:
        there = self.next[last].get(word)
        if there is not None and self.length[there] == self.length[last] + 1:
            return there
        if there is not None:
            return self._clone(last, word, there)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.next[last][word]
            self.link[new] = there if self.length[there] == self.length[last] + 1 else self._clone(last, word, there)
        return new

    def _clone(self, last: int, word: int, there: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[there]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[there])
        self.link[there] = copy
        while last >= 0 and self.next[last].get(word) == there:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def step(self, state: int, size: int, word: int) -> tuple[int, int]:
        """The longest run that ends with ``word``, and its state."""
        while state and word not in self.next[state]:
            state = self.link[state]
            size = self.length[state]
        there = self.next[state].get(word)
        return (there, size + 1) if there is not None else (0, 0)

    def _holding(self, state: int, size: int) -> int:
        """The state whose runs include the last ``size`` words of this one."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def read(self, coded: np.ndarray, hit: np.ndarray, items: set[str]) -> None:
        """Mark in ``hit`` the words of a stretch that benchmark windows cover, and add the items."""
        state = size = 0
        for at, word in enumerate(coded.tolist()):
            state, size = self.step(state, size, word)
            if size >= self.window:
                hit[at + 1 - size : at + 1] = True
                items |= self.found.get(self._holding(state, self.window), set())
            if self.short < self.window:
                up = self._holding(state, min(size, self.window - 1)) if size else 0
                while up > 0:  # shorter items that end here
                    if self.length[up] < self.window and self.length[up] <= size and up in self.found:
                        hit[at + 1 - self.length[up] : at + 1] = True
                        items |= self.found[up]
                    up = self.link[up]

    def stretches(self, words: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """Word ranges that may hold a match, with their words coded."""
        if not len(self.words) or not len(words.code):
            return
        place = np.minimum(np.searchsorted(self.words, words.code), len(self.words) - 1)
        known = self.words[place] == words.code
        pair = place[:-1] * len(self.words) + place[1:]
        at = np.flatnonzero(known[:-1] & known[1:])
        joined = np.zeros(len(known) + 1, dtype=bool)  # a word and the one before it follow each other in an item
        if len(self.pairs):
            joined[at[self.pairs[np.minimum(np.searchsorted(self.pairs, pair[at]), len(self.pairs) - 1)] == pair[at]] + 1] = True
        joined[words.first[words.first < len(known)]] = False
        start = np.flatnonzero(known & ~joined[:-1])
        end = np.flatnonzero(known & ~joined[1:]) + 1
        enough = end - start >= min(self.short, self.window)
        for a, b in zip(start[enough].tolist(), end[enough].tolist(), strict=True):
            yield a, b, place[a:b]


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Item ids and word codes, read from Spark piece by piece in blocks of a bounded number of words."""
    ids: list[str] = []
    coded: list[np.ndarray] = []
    for row in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = split_words(*text_bytes(pa.array([row[1]], pa.string()))).code
        if coded and sum(map(len, coded)) + len(words) > block_words:
            yield ids, coded
            ids, coded = [], []
        ids.append(row[0] or "")
        coded.append(words)
    yield ids, coded


def match_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with n_words, the hit word ranges (``hit_words``), their bytes (``hit_bytes``) and the sorted ids of the items met.

    Ranges are a flat list of starts and ends.
    """
    out = {"n_words": "bigint", "hit_words": "array<bigint>", "hit_bytes": "array<bigint>", "hit_items": "array<string>"}
    docs = docs.drop(*out).withColumns({c: F.lit(None).cast(t) for c, t in out.items()})
    for ids, coded in item_blocks(items, item_id_col, item_text_col, block_words):
        docs = _past_block(docs, text_col, docs.sparkSession.sparkContext.broadcast((ids, coded)), window)
    return docs


def _past_block(docs: DataFrame, text_col: str, block, window: int) -> DataFrame:
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(*block.value, window)
        for batch in batches:
            for part in slices(batch, at):
                words = split_words(*text_bytes(part.column(at)))
                n = len(part.column(at))
                met: dict[int, tuple[np.ndarray, set[str]]] = {}
                for a, b, coded in automaton.stretches(words):
                    hit, items = np.zeros(b - a, dtype=bool), set()
                    automaton.read(coded, hit, items)
                    if items:
                        doc = int(np.searchsorted(words.first, a, side="right")) - 1
                        if doc not in met:
                            met[doc] = np.zeros(words.first[doc + 1] - words.first[doc], dtype=bool), set()
                        met[doc][0][a - words.first[doc] : b - words.first[doc]] |= hit
                        met[doc][1].update(items)
                before = [part.column(part.num_columns - k).to_pylist() for k in (3, 1)]
                starts = text_bytes(part.column(at))[1]
                ranges, places, names = [], [], []
                for doc in range(n):
                    old, known = before[0][doc] or [], before[1][doc] or []
                    if doc not in met:
                        flat = np.array(old, dtype=np.int64)
                    else:
                        hit = met[doc][0]
                        for a, b in zip(old[::2], old[1::2], strict=True):
                            hit[a:b] = True
                        flat = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                        known = sorted({*known, *met[doc][1]})
                    ranges.append(flat)
                    names.append(known)
                    first = words.first[doc]
                    bounds = np.empty(len(flat), dtype=np.int64)
                    bounds[::2] = words.start[first + flat[::2]] - starts[doc]
                    bounds[1::2] = words.end[first + flat[1::2] - 1] - starts[doc]
                    places.append(bounds)
                kind = pa.list_(pa.int64())
                columns = [pa.array(np.diff(words.first)), pa.array(ranges, kind), pa.array(places, kind), pa.array(names, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-4], *columns], names=part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", most_covered: float = 0.5, **options) -> DataFrame:
    """``docs`` without benchmark passages: hit spans are cut out, and rows of which more than ``most_covered`` is hit go."""
    names = docs.columns
    docs = docs.toDF(*(f"c{i}" for i in range(len(names))))
    text = f"c{names.index(text_col)}"
    found = match_items(docs, items, text, **options)
    kept_ranges = F.concat(F.array(F.lit(0).cast("bigint")), "hit_bytes", F.array(F.octet_length(text).cast("bigint")))
    pieces = F.transform(
        F.sequence(F.lit(0), F.size("hit_bytes"), F.lit(2)),
        lambda i: F.decode(F.substring(F.encode(text, "UTF-8"), (F.get("_kept", i) + 1).cast("int"), (F.get("_kept", i + 1) - F.get("_kept", i)).cast("int")), "UTF-8"),
    )
    kept = found.filter(hit_count() <= F.col("n_words") * most_covered).withColumn("_kept", kept_ranges)
    kept = kept.withColumn(text, F.when(F.size("hit_bytes") > 0, F.array_join(pieces, "")).otherwise(F.col(text)))
    return kept.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(names)))


def hit_count(ranges: str = "hit_words"):
    """Number of words in a flat list of ranges."""
    return F.aggregate(F.transform(ranges, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("bigint"), lambda a, b: a + b)


def digest_of(names: str = "hit_items"):
    """SHA-256 of the item ids, comma-joined."""
    return F.sha2(F.concat_ws(",", names), 256)

