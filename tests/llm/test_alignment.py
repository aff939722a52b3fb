"""Tokenizer alignment against the tokenizers themselves, on texts made up for the test."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from pitchlake.llm import alignment
from pitchlake.llm.queries import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
PARTS = ["the", "house", "house's", "don't", " ", " ", "  ", "\n", "\n\n", "\n\n\n", "\t", "\r\n", " ", "é", "é", "1234", "...", "<|endoftext|>", "<s>", "<0x41>", "日本語", "😀", "İ", "\x1c", "\x00", "x" * 70, "　", "_"]


def brute(texts):
    """Groups and links of whole texts, one by one."""
    tools = alignment.Aligner(tokenizer_path(A), tokenizer_path(B))
    out, docs_of = [], defaultdict(set)
    for row, text in enumerate(texts):
        text = text or ""
        a = tools.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = tools.b.encode(text) if text else []
        if b"".join(tools.b_bytes[i] for i in b) != (f" {text}".encode() if text else b""):
            a = b = []
        ends_a = list(accumulate(tools.a_size[i] for i in a))
        ends_b = list(accumulate(len(tools.b_bytes[i]) for i in b))
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        links = [(p, q) for g, h in groups for p in g for q in h]
        for link in links:
            docs_of[link].add(row)
        out.append((a, b, groups, links))
    best = defaultdict(int)
    for (a, _), rows in docs_of.items():
        best[a] = max(best[a], len(rows))
    return [
        (len(a), len(b), len(groups), len(links), sum(len(docs_of[x]) == best[x[0]] for x in links), sum(len(docs_of[x]) for x in links),
         ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups))
        for a, b, groups, links in out
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    return [None, "", " ", "  ", "\n", "a▁b", "a b", "a b", "the house and the garden", *made, "word " * 2_000, "字" * 3_000]


@pytest.mark.parametrize("common", [1_000_000, 40, 0])
def test_alignment_of_whole_texts(spark, texts, common):
    table = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, n_a double").repartition(3)
    found = alignment.align(table, tokenizer_path(A), tokenizer_path(B), common=common).collect()
    expected = brute(texts)
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:] == expected[r.doc_id], repr(texts[r.doc_id])[:200]


def test_memory_for_stretches_is_limited(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_BYTES", 50_000)
    tool = alignment.Aligner(tokenizer_path(A), tokenizer_path(B))
    for i in range(40):
        tool.read([" ".join(f"w{i}x{j}" for j in range(50)), "x" * 5_000 + str(i)])
        assert tool.bytes < 100_000 and len(tool.index) == len(tool.groups) == len(tool.numbers) == len(tool.first) - 1
    tool.read([])
    assert max(map(len, tool.index), default=0) <= alignment.LONGEST_REMEMBERED


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(none, tokenizer_path(A), tokenizer_path(B)).count() == 0
