"""Packing tokenised texts into sequences of a fixed length.

Every text becomes its token ids and a closing id. Only longer ones are cut. How
pieces share sequences depends on their lengths alone, so the plan is made from
the number of pieces of each length (at most ``capacity`` numbers, whatever the
size of the corpus): starting with the longest, a piece is combined with one,
two or three others whose lengths sum to exactly what it leaves free, found by
hashing the sums of the lengths still available, and as many such sequences are
made at once as their counts allow. What finds no exact complement is packed by
best fit. Pieces are then numbered within their length and look up their place.

Defined cases: a null or empty text is the closing id alone; equal rows are packed
once each; row order has no influence.
"""

from __future__ import annotations

import bisect
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitchlake.llm.words import slices

CAPACITY = 2048
CLOSING_ID = 0
CACHED_BYTES = 64 << 20  # of words that a worker remembers
ENTRY_BYTES = 200
MARKS = "¡«»¿‐-‧‰-⁞"  # besides those of ASCII
NUMBERING_SPLITS = 256


class WordEncoder:
    """Token ids of texts, remembering the ids of words.

    For byte-level tokenizers that lower-case, drop white space and never join letters with other
    characters. What stands between white space is looked up as a run of letters and the marks after
    it, or whole if it holds anything else. Combining marks are such, since the tokenizer may join them
    with the letter before; so are letters that it turns into a letter and a combining mark.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        letters = filter(str.isalpha, map(chr, range(1 << 16)))
        marked = "".join(c for c in letters if unicodedata.category(unicodedata.normalize("NFC", c).lower()[-1])[0] == "M")
        self.pattern = rf"^(?P<letters>[^\x00-@\[-`{{-\x7f{marked}{MARKS}]+)(?P<marks>[!-&(-/:-@\[-`{{-~{MARKS}]*)$"
        self._clear()

    def _clear(self) -> None:
        self.word_bytes = 0
        self.bytes = 0  # of their ids
        self.index: dict[str, int] = {"": 0}
        self.ids = np.zeros(0, np.uint32)
        self.length = np.zeros(1, np.int64)
        self.offset = np.zeros(1, np.int64)

    def _ids_of(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of words that are all plain letters, all letters, or neither."""
        if words[0].isalpha():
            ready = words
            if not words[0].isascii():
                text = self.tokenizer.normalizer.normalize_str(" ".join(words))
                ready = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if len(ready) == len(words):
                return ([t.id for t in self.tokenize(w)] for w in ready)
        return (e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def _learn(self, words: set[str]) -> None:
        kinds: dict[tuple[bool, bool], list[str]] = {}
        for word in words:
            letters = word.isalpha()
            kinds.setdefault((letters, letters and word.isascii()), []).append(word)
        ids, length = array("I"), array("q")
        for kind in kinds.values():
            for found in self._ids_of(kind):
                ids.extend(found)
                length.append(len(found))
            self.index.update(zip(kind, range(len(self.index), len(self.index) + len(kind)), strict=True))
        self.word_bytes += ENTRY_BYTES * len(words) + 4 * sum(map(len, words))
        self.bytes += 4 * len(ids)
        length = np.array(length, np.int64)
        self.offset = np.concatenate([self.offset, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The numbers of words, which are learned if they are new."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            words = [words[i] for i in new.tolist()]
            self._learn(set(words))
            at[new] = [self.index[w] for w in words]
        return at

    def encode(self, texts: pa.Array | list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if self.bytes + self.word_bytes > CACHED_BYTES:
            self._clear()
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        stretches = split.flatten().dictionary_encode()
        found = pc.extract_regex(stretches.dictionary, self.pattern)
        found = pc.if_else(pc.utf8_is_alpha(pc.struct_field(found, "letters")), found, None)
        words = pc.coalesce(pc.ascii_lower(pc.struct_field(found, "letters")), stretches.dictionary)
        marks = pc.struct_field(found, "marks").fill_null("").dictionary_encode()
        parts = np.column_stack([self._look_up(words), self._look_up(marks.dictionary)[marks.indices.to_numpy()]]).ravel()
        length = self.length[parts]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.offset[parts] - ends[:-1], length) + np.arange(ends[-1])]
        ids = pa.ListArray.from_arrays(pa.array(ends[::2], pa.int32()), pa.array(ids)).take(stretches.indices)
        bounds = ids.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        ids = ids.values.to_numpy()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[a:b]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: id, piece, start, length and ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker process left
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for row, ids in enumerate(encoder.encode(part.column(1))):
                    ids = np.append(ids, np.uint32(CLOSING_ID)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        cut = ids[start : start + capacity]
                        rows.append((row, piece, start, len(cut), zlib.crc32(cut.tobytes())))
                row, piece, *rest = np.array(rows, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)], names=names)

    names = [id_col, "piece", "start", "length", "ids_crc32"]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Plan:
    """Where the pieces of each length go: runs of equal sequences, in order of the pieces' numbers."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.left = {length: n for length, n in counts.items() if n}
        self.used = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []  #: length, first number, first sequence, offset
        self._exact(capacity)
        self._best_fit(capacity)

    def _emit(self, lengths: list[int], times: int) -> None:
        offset = 0
        for length in lengths:
            self.runs.append((length, self.used[length], self.sequences, offset))
            self.used[length] += times
            self.left[length] -= times
            offset += length
            if not self.left[length]:
                del self.left[length]
        self.sequences += times

    def _times(self, lengths: list[int]) -> int:
        """How many sequences of these lengths the counts allow."""
        return min(self.left.get(x, 0) // lengths.count(x) for x in set(lengths))

    def _complement(self, first: int, gap: int) -> list[int] | None:
        """One, two or three available lengths that sum to ``gap``, the largest first."""
        if self._times([first, gap]):
            return [gap]
        there = np.zeros(gap + 1, dtype=bool)  # index of available lengths
        there[[x for x in self.left if x <= gap]] = True
        for third in (0, *np.flatnonzero(there).tolist()):
            rest = gap - third
            pairs = np.flatnonzero(there[: rest + 1] & there[rest::-1])
            for a in pairs[2 * pairs >= rest][::-1].tolist():
                found = [x for x in (a, rest - a, third) if x]
                if self._times([first, *found]):
                    return found
        return None

    def _exact(self, capacity: int) -> None:
        for first in sorted(self.left, reverse=True):
            while self.left.get(first):
                gap = capacity - first
                rest = self._complement(first, gap) if gap else []
                if rest is None:
                    break
                self._emit([first, *rest], self._times([first, *rest]))

    def _best_fit(self, capacity: int) -> None:
        """The longest piece left opens a sequence; the longest that still fits joins it, and so on."""
        while self.left:
            lengths = sorted(self.left)
            taken, free, upto = [], capacity, len(lengths)
            while upto:
                upto = bisect.bisect_right(lengths, free, 0, upto)
                if upto and self.left[lengths[upto - 1]] > taken.count(lengths[upto - 1]):
                    taken.append(lengths[upto - 1])
                    free -= lengths[upto - 1]
                elif upto:
                    upto -= 1
            self._emit(taken, self._times(taken))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset. They are read twice, so they should be stored."""
    split = F.pmod(F.xxhash64(*pieces.columns), F.lit(NUMBERING_SPLITS)).cast("int")
    dealt = pieces.withColumn("_split", split)
    counts = dealt.groupBy("length", "_split").count()
    counts = counts.collect()  # at most capacity * NUMBERING_SPLITS numbers
    total: dict[int, int] = {}
    before = {}
    for length, part, n in sorted(counts):
        before[length * NUMBERING_SPLITS + part] = total.get(length, 0)
        total[length] = total.get(length, 0) + n
    plan = Plan(total, capacity)
    runs = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 4)
    shift = np.array(sorted(before.items()), dtype=np.int64).reshape(-1, 2)
    shared = pieces.sparkSession.sparkContext.broadcast((runs, shift))  # bounded by capacity, not by the corpus
    order = Window.partitionBy("length", "_split").orderBy(*pieces.columns)
    numbered = dealt.withColumn("_number", F.row_number().over(order).cast("bigint"))
    at = numbered.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, shift = shared.value
        big = 1 << 40
        keys = runs[:, 0] * big + runs[:, 1]
        for batch in batches:
            length, part, number = (batch.column(i).to_numpy().astype(np.int64) for i in (at, batch.num_columns - 2, batch.num_columns - 1))
            number = number - 1 + shift[np.searchsorted(shift[:, 0], length * NUMBERING_SPLITS + part), 1]
            run = np.searchsorted(keys, length * big + number, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(runs[run, 2] + number - runs[run, 1]), pa.array(runs[run, 3])], names=schema.names)

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(place, schema)
