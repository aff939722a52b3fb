"""Language identification with unigrams over all segmentations.

For each language the model has a probability for every piece of a fixed public
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, which a forward pass over its characters adds up; that of a text is the
product over its words. The piece probabilities are learned by expectation
maximisation from a bounded sample of each language's texts, the expected use of each
piece coming from forward and backward sums.

Words are runs of letters, lower-cased. What a worker has once worked out for a
word it remembers, as texts repeat most of their words.

Defined cases: a null text or one without letters is "und" with score 0.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.labelled import sample_of_each_label
from pitchlake.llm.words import slices

LANGUAGE_ROWS = 375
LONGEST_PIECE = 12
LONGEST_WORD = 48  # longer runs of letters are cut into parts of this size
CACHED_BYTES = 320 << 20
LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"


def vocabulary(path: str) -> dict[str, int]:
    """Lower-cased pieces of a SentencePiece model, with a mark before those that begin a word; 0 is any other character.

    What pieces begin with is listed too, as 0 where it is no piece itself, so that a search can stop early.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower().replace("▁", "^") for i in range(model.get_piece_size())}
    wanted = sorted(p for p in pieces if len(p) <= LONGEST_PIECE and LETTERS.fullmatch(p.removeprefix("^")))
    return with_beginnings({p: i for i, p in enumerate(wanted, 1)})


def with_beginnings(pieces: dict[str, int]) -> dict[str, int]:
    return {p[:n]: 0 for p in pieces for n in range(1, len(p))} | pieces


class Lattice(NamedTuple):
    """Every piece that stands somewhere in some words."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    size: np.ndarray  #: length of each word


def lattice(words: list[str], pieces: dict[str, int]) -> Lattice:
    """The pieces in ``words``; ``pieces`` must list their beginnings too (``with_beginnings``)."""
    edges: list[int] = []  # four numbers each
    size = []
    get = pieces.get
    for at, word in enumerate(words):
        word = f"^{word}"
        n = len(word)
        size.append(n)
        for i in range(n):
            edges += (at, i, i + 1, get(word[i], 0))
            for j in range(i + 2, min(n, i + LONGEST_PIECE) + 1):
                p = get(word[i:j])
                if p is None:
                    break
                if p:
                    edges += (at, i, j, p)
    return Lattice(*np.array(edges, dtype=np.int32).reshape(-1, 4).T, np.array(size, dtype=np.int64))


def forward(cut: Lattice, chance: np.ndarray) -> np.ndarray:
    """Probability of each word's first characters, summed over all segmentations: [word, characters, language]."""
    longest = int(cut.size.max(initial=0))
    total = np.zeros((len(cut.size), longest + 1, chance.shape[1]))
    total[:, 0] = 1
    order = np.argsort(cut.end, kind="stable")
    bounds = np.searchsorted(cut.end[order], np.arange(1, longest + 2))
    for end in range(1, longest + 1):
        e = order[bounds[end - 1] : bounds[end]]
        part = total[cut.word[e], cut.start[e]] * chance[cut.piece[e]]
        for k in range(chance.shape[1]):
            total[:, end, k] = np.bincount(cut.word[e], part[:, k], len(cut.size))
    return total


def backward(cut: Lattice, chance: np.ndarray) -> np.ndarray:
    """The same for each word's last characters."""
    longest = int(cut.size.max(initial=0))
    total = np.zeros((len(cut.size), longest + 1, chance.shape[1]))
    total[np.arange(len(cut.size)), cut.size] = 1
    order = np.argsort(cut.start, kind="stable")
    bounds = np.searchsorted(cut.start[order], np.arange(longest + 1))
    for start in range(longest - 1, -1, -1):
        e = order[bounds[start] : bounds[start + 1]]
        part = total[cut.word[e], cut.end[e]] * chance[cut.piece[e]]
        for k in range(chance.shape[1]):
            total[:, start, k] += np.bincount(cut.word[e], part[:, k], len(cut.size))
    return total


def learn_pieces(words: list[str], counts: np.ndarray, pieces: dict[str, int], rounds: int = 4) -> np.ndarray:
    """Piece probabilities [piece, language] from word counts [word, language]."""
    n_pieces = max(pieces.values(), default=0) + 1
    chance = np.full((n_pieces, counts.shape[1]), 1 / n_pieces)
    cuts = [(at, lattice(words[at : at + 20_000], pieces)) for at in range(0, len(words), 20_000)]
    for _ in range(rounds):
        used = np.full_like(chance, 0.01)
        for at, cut in cuts:
            before, after = forward(cut, chance), backward(cut, chance)
            whole = np.maximum(after[:, 0], 1e-300)
            share = before[cut.word, cut.start] * chance[cut.piece] * after[cut.word, cut.end] * (counts[at : at + 20_000] / whole)[cut.word]
            for k in range(counts.shape[1]):
                used[:, k] += np.bincount(cut.piece, share[:, k], len(chance))
        chance = used / used.sum(axis=0)
    return chance


class Model(NamedTuple):
    languages: list[str]
    pieces: dict[str, int]
    chance: np.ndarray


def parts_of(text: str) -> list[str]:
    """The lower-cased letter runs of a text."""
    words = LETTERS.findall(text.lower())
    if any(len(w) > LONGEST_WORD for w in words):
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def fit(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = LANGUAGE_ROWS) -> Model:
    """Learn from at most about ``most`` rows of ``docs`` of each language."""
    sample = sample_of_each_label(docs, docs.select(id_col, lang_col), id_col, text_col, lang_col, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.setdefault(lang, Counter()).update(parts_of(text or ""))
            rows = [(lang, word, n) for lang, c in counts.items() for word, n in c.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "word", "n"), r, strict=True)) for r in rows], schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))

    rows = sample.mapInArrow(run, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()  # words of the bounded sample
    languages = sorted(rows["lang"].unique())
    pieces = vocabulary(vocabulary_path)
    words, at = np.unique(rows["word"].to_numpy(dtype=str), return_inverse=True)
    counts = np.zeros((len(words), len(languages)))
    counts[at, np.searchsorted(languages, rows["lang"].to_numpy(dtype=str))] = rows["n"]
    return Model(languages, pieces, learn_pieces(words.tolist(), counts, pieces))


class Scorer:
    """Log probability of texts in each language, remembering words."""

    def __init__(self, model: Model):
        self.model = model
        self.chance = np.ascontiguousarray(model.chance)
        self._clear()

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.bytes = 0
        self.known = np.zeros((0, len(self.model.languages)))

    def _learn(self, stretches: list[str]) -> None:
        """Add what stands between spaces; its last column counts letters."""
        parts = [parts_of(x) for x in stretches]
        words = sorted({w for p in parts for w in p})
        at = {w: i for i, w in enumerate(words)}
        table = np.zeros((len(words), len(self.model.languages) + 1))
        for i in range(0, len(words), 20_000):
            cut = lattice(words[i : i + 20_000], self.model.pieces)
            whole = forward(cut, self.chance)[np.arange(len(cut.size)), cut.size]
            table[i : i + 20_000, :-1] = np.log(np.maximum(whole, 1e-300))
            table[i : i + 20_000, -1] = cut.size - 1
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        rows = table[[at[w] for p in parts for w in p]] if words else np.zeros((0, table.shape[1]))
        new = np.column_stack([np.bincount(owner, rows[:, k], len(parts)) for k in range(table.shape[1])])
        start = len(self.index)
        self.bytes += 4 * sum(map(len, stretches)) + (140 + 8 * table.shape[1]) * len(stretches)
        self.index.update(zip(stretches, range(start, start + len(stretches)), strict=True))
        self.known = np.concatenate([self.known, new]) if start else new

    def score(self, texts: list[str]) -> np.ndarray:
        """Per text the log probability in each language, and its number of letters."""
        if self.bytes > CACHED_BYTES:
            self._clear()
        split = [x.replace("\n", " ").split(" ") for x in texts]
        new = set().union(*split).difference(self.index)
        if new:
            self._learn(sorted(new))
        return np.array([self.known[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))].sum(axis=0) for words in split])


SCORERS: dict[str, Scorer] = {}  # of this worker process, by model; it keeps the latest


def shared_scorer(name: str, model: Model) -> Scorer:
    """One scorer for all tasks of a job that a worker process runs."""
    if name not in SCORERS:
        SCORERS.clear()
        SCORERS[name] = Scorer(model)
    return SCORERS[name]


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the most probable language and its probability for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the vocabulary
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared_scorer(name, shared.value)
        names = np.array([*scorer.model.languages, UNKNOWN])
        for batch in batches:
            for part in slices(batch, 1):
                found = scorer.score(part.column(1).fill_null("").to_pylist())
                logs, letters = found[:, :-1], found[:, -1]
                if not scorer.model.languages:
                    best, sure = np.full(len(logs), -1), np.zeros(len(logs))
                else:
                    best = np.where(letters > 0, logs.argmax(axis=1), -1)
                    sure = np.where(letters > 0, 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(sure)], names=[id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
