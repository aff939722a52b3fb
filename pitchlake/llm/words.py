"""Words of many texts at once, as positions and 64-bit hashes.

A word is a maximal run of digits, letters a to z and non-ASCII characters,
after lower-casing A to Z. In UTF-8 that is a rule on single bytes, so a column
of texts is split with array operations on its Arrow buffer and no Python
string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = (2 << 20) - 1
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
BYTE_CODE = mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64) + np.uint64(1))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for 2**bits positions."""
    n = 1 << bits
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        p = np.ones(n, dtype=np.uint64)
        step = 1
        while step < n:
            p[step : 2 * step] = p[:step] * np.uint64(pow(base, step, 1 << 64))
            step *= 2
        out.append(p)
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(21, int(n).bit_length()))


def slices(batch: pa.RecordBatch, column: int | str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes of text each; a longer text is a part of its own."""
    if not batch.num_rows:
        return
    ends = text_bytes(batch.column(column))[1][1:]
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    code: np.ndarray  #: 64-bit hash of each word
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, and the number of words at the end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that :func:`text_bytes` returns."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = IS_WORD[data]
    edge = inside[1:] != inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # a text ends and the next begins inside a run
    start = np.flatnonzero(edge & inside[1:])
    end = np.flatnonzero(edge & inside[:-1])
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODE[data] * up[: len(data)], out=total[1:])
    return Words(mix((total[end] - total[start]) * down[start]), start, end, np.searchsorted(start, offsets))


def code_of(word: str) -> int:
    """The hash that :func:`split_words` gives a single word."""
    data, offsets = text_bytes(pa.array([word]))
    return int(split_words(data, offsets).code[0])
