"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of statistics (lengths, shares of kinds of
characters, repetition), transformed towards a bell shape. For good and for poor
texts the mean and the covariance are estimated from all labelled rows, as sums that
Spark adds up; covariances are shrunk towards the common diagonal. A text's score
comes from the difference of the two log densities, each a Mahalanobis distance
through a Cholesky factor that is computed once.

Defined cases: a null text counts as empty; the statistics of an empty text are
those of zero words; without labels of both kinds every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import IS_WORD, mix, slices, split_words, text_bytes

SHRINKAGE = 0.05
KINDS = np.zeros((6, 256), dtype=bool)
KINDS[0, 65:91] = True  # capitals
KINDS[1, 97:123] = True  # small letters
KINDS[2, 48:58] = True  # digits
KINDS[3] = ~IS_WORD & (np.arange(256) > 32)  # marks
KINDS[4, [44, 46]] = True  # commas and full stops
KINDS[5, 10] = True  # line ends
KIND = (KINDS * (1 << np.arange(6))[:, None]).sum(axis=0).astype(np.uint8)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    size, n = np.diff(offsets).astype(float), np.diff(words.first).astype(float)
    kind = KIND[data]
    counts = []
    for k in range(6):
        total = np.concatenate([[0], np.cumsum((kind >> k) & 1, dtype=np.int64)])
        counts.append(np.diff(total[offsets]).astype(float))
    capitals, small, digits, marks, stops, lines = counts
    doc = np.repeat(np.arange(len(n)), np.diff(words.first))
    length = np.bincount(doc, words.end - words.start, len(n))
    square = np.bincount(doc, (words.end - words.start).astype(float) ** 2, len(n))
    some = np.maximum(n, 1)

    def repeated(codes: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Share of codes that occurred before in the same text."""
        distinct = np.unique(mix(codes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        total = np.bincount(of, minlength=len(n))
        return 1 - np.bincount(of[distinct], minlength=len(n)) / np.maximum(total, 1)

    three = words.code[:-2] * np.uint64(3) + words.code[1:-1] * np.uint64(5) + words.code[2:] * np.uint64(7) if len(doc) > 2 else np.zeros(0, np.uint64)
    same = doc[:-2] == doc[2:]
    twice = np.bincount(doc[1:][(words.code[1:] == words.code[:-1]) & (doc[1:] == doc[:-1])], minlength=len(n)) if len(doc) else np.zeros(len(n))
    mean = length / some
    share = lambda part, whole: np.log(part + 0.5) - np.log(np.maximum(whole - part, 0) + 0.5)
    return np.column_stack([
        np.log1p(n),
        np.log1p(mean),
        np.log1p(np.sqrt(np.maximum(square / some - mean**2, 0))),
        share(capitals, capitals + small),
        share(digits, size),
        share(marks, size),
        share(stops, marks),
        np.log1p(marks - stops) - np.log1p(n),
        share(lines, n),
        np.sqrt(repeated(words.code, doc)),
        np.sqrt(repeated(three[same], doc[:-2][same])) if len(doc) > 2 else np.zeros(len(n)),
        np.sqrt(twice / some),
    ])


FEATURES = 12


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and statistics of each text, as (id, x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(statistics(part.column(1))), pa.list_(pa.float64()))], names=[id_col, "x"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, x array<double>")


class Discriminant:
    """Class means and cached Cholesky factors of inverse covariances."""

    def __init__(self, described: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", shrinkage: float = SHRINKAGE):
        known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
        rows = described.join(known, id_col).select((F.col("_label") > 0).cast("int").alias("k"), F.concat(F.array(F.lit(1.0)), "x").alias("x"))
        cells = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i in range(FEATURES + 1) for j in range(i + 1)]
        self.parts = []
        sums = {}
        for k, *values in rows.groupBy("k").agg(*cells).collect():
            square = np.zeros((FEATURES + 1, FEATURES + 1))
            square[np.tril_indices(FEATURES + 1)] = values
            sums[k] = np.tril(square) + np.tril(square, -1).T
        if len(sums) < 2:
            return
        total = sums[0] + sums[1]
        spread = np.diag(total)[1:] / total[0, 0] - (total[0, 1:] / total[0, 0]) ** 2 + 1e-9
        for k in (0, 1):
            n, mean = sums[k][0, 0], sums[k][0, 1:] / sums[k][0, 0]
            covariance = sums[k][1:, 1:] / n - np.outer(mean, mean)
            weight = min(1.0, shrinkage + FEATURES / n)
            factor = np.linalg.cholesky((1 - weight) * covariance + weight * np.diag(spread))
            self.parts.append((mean, np.linalg.inv(factor), np.log(n / total[0, 0]) - np.log(np.diag(factor)).sum()))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class."""
        if not self.parts:
            return np.full(len(x), 0.5)
        poor, good = (constant - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, constant in self.parts)
        return 1 / (1 + np.exp(np.clip(poor - good, -50, 50)))


def score(described: DataFrame, model: Discriminant, id_col: str = "doc_id") -> DataFrame:
    """The id and score of each described text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy().reshape(-1, FEATURES)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=[id_col, "score"])

    return described.select(id_col, "x").mapInArrow(run, f"`{id_col}` {described.schema[id_col].dataType.simpleString()}, score double")
