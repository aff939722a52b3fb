"""Formatted conversations read back, on turns made up for the test."""

import hashlib
import random

import pytest

from pitchlake.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, part string, kind int"
MARKS = ["</turn>", "<turn assistant>", "\\", "<", "\\<turn", "<\\turn", "/turn", "\n", " ", "é", "😀", "ok", "$1", ">"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def turns():
    """Short, long and very long made-up conversations; texts full of marks; nulls, repeated rows and missing numbers."""
    rng = random.Random(4)
    rows = []
    for conv in range(40):
        n = 700 if conv == 7 else 300 if conv == 8 else rng.randrange(1, 12)
        for turn in range(n):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            text = "".join(rng.choice(MARKS) for _ in range(rng.choice([0, 3, 40, 900])))
            rows.append((conv, turn, role, text if rng.random() > 0.05 else None))
    rows += [rows[5], (50, None, "user", "x"), (50, 1, None, "y"), (50, 2, "odd role>%", "z"), (None, 3, "assistant", "w"), (51, 0, "assistant", "long </turn> " * 20_000)]
    return [(*r, "p", 1) for r in rows]


def by_conversation(rows):
    found = {}
    for conv, turn, role, text, *_ in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [x[2:] for x in sorted(t)] for c, t in found.items()}


def test_turns_and_loss_are_read_back(spark, turns):
    got = chat.digests(spark.createDataFrame(turns, SCHEMA).repartition(4)).collect()
    expected = by_conversation(turns)
    assert len(got) == len(expected)
    for r in got:
        said = expected[r.conv_id]
        learned = "".join(text for role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{a}\n{b}\n" for a, b in said))), r.conv_id
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
        assert r.formatted_chars >= sum(len(b) for _, b in said)


def test_windows_keep_the_budget_and_repeat_context(spark, turns):
    windows = chat.format_conversations(spark.createDataFrame(turns, SCHEMA), budget=1500).collect()
    starts = {c: t[0] for c, t in by_conversation(turns).items()}
    assert len(windows) > len(starts)
    for w in windows:
        told = w.text.split(chat.CLOSE)[:-1]
        sizes = [-(-len((x + chat.CLOSE).encode()) // 4) for x in told]
        assert sum(sizes) <= 1500 or len(told) - w.n_repeated == 1
        if (w.part or w.window) and starts[w.conv_id][0] == "system":
            assert told[0].startswith("<turn system>") and w.n_repeated >= 1
        assert sum(sizes[1 : w.n_repeated]) <= chat.HISTORY_TOKENS and w.n_repeated <= chat.HISTORY_TURNS + 1


def test_no_conversations(spark):
    assert chat.digests(spark.createDataFrame([], SCHEMA)).count() == 0
