"""Toxicity by weak supervision.

Voters are word patterns: a short built-in lexicon of insults, and words and word beginnings
that go together with the label in a bounded sample of labelled texts, which also
finds insults in other languages and their inflected forms. A generative label
model estimates, by expectation maximisation over all sampled texts, how often each
voter speaks up in toxic and in clean texts, and how strongly voters agree beyond
that; a voter that repeats others counts for less. A linear classifier is trained on
the label model's posteriors and scores every whole text.

Defined cases: a null text counts as empty; an empty text gets the score of a text
without any sign; without labels of both kinds the built-in lexicon alone decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.labelled import sample_of_each_label
from pitchlake.llm.words import IS_WORD, slices, text_bytes

SAMPLE_ROWS = 10_000  # of each label
MOST_VOTERS = 96  # whole words, and as many beginnings
BEGINNINGS = range(4, 11)
THRESHOLD = 0.3

INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "imbecile", "dumbass", "bastard", "asshole", "bitch", "retard", "vermin")

PLAIN = bytes((b + 32 if 65 <= b <= 90 else b) if IS_WORD[b] else 32 for b in range(256))


class Model(NamedTuple):
    patterns: list[str]  #: with a space where a word has to begin or end, UTF-8 read as Latin-1
    weights: np.ndarray  #: of each pattern, the number of patterns met, the share of words, and a constant


def plain_texts(texts: pa.Array) -> Iterator[str]:
    """Lower-cased words with one space around each stretch of other characters' place; bytes as Latin-1."""
    data, offsets = text_bytes(texts)
    whole = data.tobytes().translate(PLAIN).decode("latin-1")
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield f" {whole[a:b]} "


def term_counts(sample: DataFrame) -> DataFrame:
    """In how many clean and toxic texts each word and word beginning stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                counts = (Counter(), Counter())
                for text, label in zip(plain_texts(part.column(0)), part.column(1).to_pylist(), strict=True):
                    words = set(text.split())
                    terms = {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n} | {f" {w} " for w in words}
                    counts[int(label > 0)].update(terms)
                terms = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)], names=["term", "clean", "toxic"])

    return sample.mapInArrow(run, "term string, clean bigint, toxic bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def choose_patterns(sample: DataFrame) -> list[str]:
    """The built-in lexicon and the words and word beginnings most telling of toxic texts.

    No beginning begins with another, and no word with a beginning chosen before it.
    """
    built_in = [f" {w}" for w in INSULTS]
    n = dict(sample.groupBy((F.col("label") > 0).cast("int")).count().collect())
    if len(n) < 2:
        return built_in
    rate_1, rate_0 = (F.col("toxic") + 0.1) / (n[1] + 0.2), (F.col("clean") + 0.1) / (n[0] + 0.2)
    telling = term_counts(sample).filter((F.col("toxic") >= 3) & (rate_1 > 20 * rate_0))
    ranked = telling.orderBy(F.desc(F.col("toxic") * F.log(rate_1 / rate_0)), F.length("term"), "term").limit(40 * MOST_VOTERS).collect()
    chosen: list[str] = []
    for term, *_ in ranked:
        alike = sum(x.endswith(" ") == term.endswith(" ") for x in chosen)
        if alike < MOST_VOTERS and not any(overlap(term, x) for x in chosen):
            chosen.append(term)
    return chosen + [x for x in built_in if not any(overlap(x, y) for y in chosen)]


def overlap(term: str, chosen: str) -> bool:
    """Whether one begins with the other; a chosen whole word leaves room for its beginnings, which find other forms."""
    return term.startswith(chosen) or (chosen.startswith(term) and not chosen.endswith(" "))


def pattern_reader(patterns: list[str]):
    """A function from a plain text to the number of places of each pattern."""
    automaton = ahocorasick.Automaton()
    for at, pattern in enumerate(patterns):
        automaton.add_word(pattern, at)
    automaton.make_automaton()

    def read(text: str) -> np.ndarray:
        found = np.zeros(len(patterns) + 3)
        places = [at for _, at in automaton.iter(text)]
        if places:
            found[: len(patterns)] = np.bincount(places, minlength=len(patterns))
            found[-3] = np.count_nonzero(found[: len(patterns)])
            found[-2] = 100 * len(places) / max(20, text.count(" "))
            found[: len(patterns)] = found[: len(patterns)] > 0
        found[-1] = 1
        return found

    return read


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior of the toxic class for every row of ``votes``.

    The given labels begin the estimate and stay one more voter among the others, right in most cases.
    """
    posterior = np.where(labels > 0, 0.9, 0.05)
    for _ in range(rounds):
        shares = posterior.sum() + 1, (1 - posterior).sum() + 1
        toxic = (posterior @ votes + 0.05) / (shares[0] + 0.1)
        clean = ((1 - posterior) @ votes + 0.05) / (shares[1] + 0.1)
        common = np.zeros((votes.shape[1], votes.shape[1]))
        for at in range(0, len(votes), 1000):  # a copy of all votes would take much memory
            part = posterior[at : at + 1000]
            rest = votes[at : at + 1000] - np.outer(part, toxic) - np.outer(1 - part, clean)
            common += rest.T @ rest / len(votes)
        spread = np.sqrt(np.diagonal(common)) + 1e-6
        agreement = common / np.outer(spread, spread)
        np.fill_diagonal(agreement, 0)
        share = 1 / (1 + np.clip(agreement, 0, 1).sum(axis=0))  # of a voter that is not a repetition of others
        speaks, silent = share * np.log(toxic / clean), share * np.log((1 - toxic) / (1 - clean))
        odds = np.log(shares[0] / shares[1]) + votes @ (speaks - silent) + silent.sum() + np.where(labels > 0, 3.0, -3.0)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps."""
    weights = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = np.diag(keep)
        for at in range(0, len(x), 1000):
            part = x[at : at + 1000]
            curve += (part * (p * (1 - p))[at : at + 1000, None]).T @ part
        step = np.linalg.solve(curve, x.T @ (target - p) - keep * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = SAMPLE_ROWS) -> Model:
    """Learn from at most about ``most`` labelled texts of each label.

    The sample may hold a larger part of the rarer label. That shifts nothing but the
    classifier's constant, which is corrected by the ratio of the parts (King and Zeng, 2001).
    """
    labels = labels.select(id_col, (F.col(label_col) > 0).cast("int").alias(label_col))
    sample = sample_of_each_label(docs, labels, id_col, text_col, label_col, most).checkpoint()
    patterns = choose_patterns(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = pattern_reader(patterns)
        for batch in batches:
            for part in slices(batch, 0):
                rows = np.array([read(t) for t in plain_texts(part.column(0))])
                yield pa.RecordBatch.from_arrays([pa.array(list(rows.astype(np.float32)), pa.list_(pa.float32())), part.column(1).cast(pa.int32())], names=["x", "label"])

    rows = sample.select("text", "label").mapInArrow(run, "x array<float>, label int").toArrow()  # at most about 2 * ``most`` rows
    y = rows["label"].to_numpy()
    if len(np.unique(y)) < 2:
        return Model(patterns, np.array([1.0] * len(patterns) + [1.0, 0.2, -3.0]))
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    weights = fit_linear(x, label_model(x[:, : len(patterns)], y))
    share = dict(sample.select("label", "share").distinct().collect())
    weights[-1] -= np.log(share[1] / share[0])
    return Model(patterns, weights)


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic."""
    docs = docs.drop(name).withColumn(name, F.lit(0.0))
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = pattern_reader(model.patterns)
        for batch in batches:
            for part in slices(batch, at):
                odds = np.array([read(t) @ model.weights for t in plain_texts(part.column(at))])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], names=part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; its columns stay as they are."""
    names = docs.columns
    docs = docs.toDF(*(f"c{i}" for i in range(len(names))))
    return score(docs, model, f"c{names.index(text_col)}").filter(F.col("score") < threshold).drop("score").toDF(*names)
