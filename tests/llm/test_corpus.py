"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pitchlake.llm import decontaminate, exact_dedup, language_id, licenses, near_dedup, packing, quality, repeated_spans, toxicity, warc
from pitchlake.llm.queries import tokenizer_path
from tests.conftest import sf_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.1 else f"W{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, short, long, repeated, nearly repeated, and with passages in common."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    near = [base.split(" ") for _ in range(12)]
    for i, x in enumerate(near):
        x[10 * i] = "changed"
    out = [None, None, "", " ", "\t\n", "one", "One", "a b c d", "ßé ß", base, base, base.replace(" ", "\n", 3), *(" ".join(x) for x in near)]
    out += [f"{sentence(rng, 40)} {passage} {sentence(rng, 30)}" for _ in range(8)] + [sentence(rng, n) for n in (5, 9, 10, 11, 3000)] + [passage + passage]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, a repeated row, a null id, and columns named like results of the operators."""
    rows = [(i, t, "x", True, 1.0) for i, t in enumerate(texts)] + [(9, texts[9], "x", True, 1.0), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, kept boolean, score double").repartition(3)


def test_exact_copies(docs, monkeypatch):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t].append(i)
    for least in (0.002, 0.0):  # with 0 and no minimum every repeated text is dealt out over many ranges
        monkeypatch.setattr(exact_dedup, "HOT_SHARE", least)
        monkeypatch.setattr(exact_dedup, "max", lambda a, b: b if least == 0 else max(a, b), raising=False)
        found = exact_dedup.mark_duplicates(docs).collect()
        for r in found:
            t = re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")
            ids = [i for i in groups[t] if i is not None]
            assert (r.keep_id, r.group_size, r.text_sha256) == (min(ids, default=None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        assert sum(r.kept for r in found) == len(groups) and len(found) == len(rows)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_near_copies(spark, docs):
    sets = {r.doc_id: words(r.text) for r in docs.collect() if r.doc_id is not None}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, w in sets.items() if w}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.find_groups(docs.filter("doc_id is not null")).collect()
    assert {r.id: r.group_id for r in found} == {r.id: group.get(r.id, r.id) for r in found}
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_near_copies_with_repeated_and_missing_ids(spark):
    rng = random.Random(8)
    base, *others = (sentence(rng, 60) for _ in range(3))
    rows = [(1, base), (2, f"{base} a"), (2, others[0]), (None, f"{base} b"), (None, f"{base} c"), (None, base.replace(" ", ", ")), (None, others[1])]
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {(1, base), (2, others[0]), (None, others[1])} and len(left) == 3
    unnamed = near_dedup.drop_near_duplicates(spark.createDataFrame(rows[3:], "doc_id long, text string")).collect()
    assert len(unnamed) == 2 and (None, others[1]) in map(tuple, unnamed)


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    before = {(r.id, r.group_id) for r in near_dedup.find_groups(docs).collect()}
    monkeypatch.setattr(near_dedup, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    assert {(r.id, r.group_id) for r in near_dedup.find_groups(docs).collect()} == before


def test_dart_signatures_estimate_weighted_similarity():
    element = np.arange(60, dtype=np.uint64)
    one, two = np.linspace(0.5, 3, 60), np.linspace(3, 0.5, 60)
    a, b = near_dedup.dart_signatures(np.tile(element, 2), np.repeat([0, 1], 60), 2, 4000, np.concatenate([one, two]))
    assert abs((a == b).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.04


@pytest.mark.parametrize("block_words", [200_000, 30])
def test_benchmark_passages(spark, docs, texts, block_words):
    long = texts[-2].split(" ")
    items = [(1, " ".join(long[100:130])), (2, " ".join(long[120:140])), (10, "a B c"), (11, ""), (12, None), (3, texts[9])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.match_items(docs, table, block_words=block_words).collect()
    for r in found:
        w, hit, met = words(r.text), set(), set()
        for name, item in items:
            v = words(item)
            for k in range(max(1, len(v) - 9) if v else 0):
                part = v[k : k + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at : at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        met.add(str(name))
        spans = r.hit_words
        assert {x for a, b in zip(spans[::2], spans[1::2]) for x in range(a, b)} == hit and r.hit_items == sorted(met) and r.n_words == len(w)
    clean = decontaminate.remove_passages(docs, table)
    assert clean.columns == docs.columns
    assert not any(r.hit_items for r in decontaminate.match_items(clean, table).collect() if r.doc_id == len(texts) - 2)


@pytest.mark.parametrize("piece", [None, 3000])
def test_repeated_strings(docs, monkeypatch, piece):
    if piece:  # many slices and ranges
        monkeypatch.setattr(repeated_spans, "SLICE_BYTES", piece)
        monkeypatch.setattr(repeated_spans, "RANGE_BYTES", piece)
    rows = [(r.text or "").encode() for r in docs.collect()]
    starts = defaultdict(int)
    for b in rows:
        for k in range(len(b) - 199):
            starts[b[k : k + 200]] += 1
    expected = defaultdict(int)
    for b in rows:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if starts[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        expected[bytes(x for x, g in zip(b, gone) if not g), int(gone.sum())] += 1
    found = defaultdict(int)
    for r in repeated_spans.cut_repeated(docs).collect():
        found[bytes(r.kept), r.n_removed] += 1
    assert found == expected


def test_packing_keeps_every_token_in_place(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = packing.pack(packing.token_pieces(docs, tokenizer_path(), capacity=64).checkpoint(), capacity=64).collect()
    pieces = defaultdict(int)
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            pieces[r.doc_id, k // 64, k, zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())] += 1
    sequences = defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.piece, r.start, r.ids_crc32] -= 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert not any(pieces.values())
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 64


def test_combining_marks_join_the_letter_before():
    encoder = packing.WordEncoder(tokenizer_path())
    texts = ["un cafe\u0301 noir", "cafe\u0301, cafe\u0301\u0323! e\u0301te\u0301", "caf\u00e9...", "\u0301 a\u0308\u0301", "T.C. ANKARA BELED\u0130YES\u0130, \u0130STANBUL"]
    assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_words_are_encoded_like_whole_texts():
    rng = random.Random(11)
    signs = [*"aEzß\u0130\u0131é日ไ½5²Ⅷ😀'’,.-_!", "\u0301", " ", "\n", "\t", "\u00a0", "'s", "<|endoftext|>"[:3]]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    encoder = packing.WordEncoder(tokenizer_path())
    assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_letters_that_become_a_letter_and_a_mark():
    """The tokenizer joins such a mark with the signs that follow."""
    encoder = packing.WordEncoder(tokenizer_path())
    texts = ["\u0915\u0958! \u0958\u0915!", "\ufb2a\u2014 \u05e9\ufb2a...", "\u201cword\u201d word\u2026 word\u2019s \u00abword\u00bb", ""]
    assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_a_word_is_remembered_once():
    """Case and the signs behind a word make no new entry, which keeps workers small."""
    encoder = packing.WordEncoder(tokenizer_path())
    list(encoder.encode(["Harbour harbour, HARBOUR! harbour. (harbour)"]))
    known = encoder.bytes + encoder.word_bytes
    list(encoder.encode(["harbour! Harbour, HARBOUR."]))
    assert encoder.bytes + encoder.word_bytes == known


def test_memory_for_words_is_limited(monkeypatch):
    """Texts without spaces are new words each time."""
    monkeypatch.setattr(packing, "CACHED_BYTES", 100_000)
    encoder = packing.WordEncoder(tokenizer_path())
    for i in range(20):
        list(encoder.encode([chr(0x4E00 + i) * 9_000]))
        assert encoder.bytes < 200_000 and encoder.word_bytes < 200_000


def test_numerals_are_no_letters(spark):
    spoken = spark.createDataFrame([(0, "the house", "en"), (1, "\u00bd", None), (2, "5\u00b2 + \u2462 \u2167", None)], "doc_id long, text string, lang string")
    found = language_id.predict(spoken, language_id.fit(spoken, tokenizer_path("piece_bpe_32k.model"))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "en", 1: "und", 2: "und"}


def test_licence_statements():
    rules = licenses.signature_rules()
    cases = {
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "under the GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
        "the Apache License, Version 2.0": {"apache-2.0"},
        "SPDX-License-Identifier: MPL-2.0": {"mpl-2.0"},
        "creative commons attribution-sharealike 3.0": {"cc-by-sa"},
        "nothing of the kind": set(),
        "GNU General\nPublic License, version 2": {"gpl-2.0"},
        "# GNU Lesser\n# General Public License v3": {"lgpl-3.0"},
        "All rights\n * reserved.": {"proprietary"},
        "Creative  Commons Attribution 4.0": {"cc-by"},
        "released into the public\ndomain": {"public-domain"},
        "opendatacommons.org/licenses/by": {"odc-by"},
        "Internet Systems Consortium License": {"isc"},
        f"Open Data Commons {' ' * 5_000} Open Database License v1.0": {"odbl-1.0"},
    }
    assert {t: {r.label for *_, r in licenses.detect(t.lower().encode(), rules)} for t in cases} == cases
    assert len(rules) > 200 and not any(b" " in r.keyword for r in rules)


def test_archive_readers_follow_the_manifest(spark, tmp_path):
    path = f"{tmp_path}/archive"
    warc.write_archive(spark.createDataFrame([(1, "http://a.example/", "<p>made up</p>")], "page_id long, url string, html string"), path)
    (tmp_path / "archive" / "pages-99999-00000.warc.gz").write_bytes(b"left by a failed run, made up for the test")
    assert [r.page_id for r in warc.read_archive(spark, path).collect()] == [1]
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0
    assert [warc.arrow_uri(p) for p in ("s3a://b/x", "s3://b/x", "/x", "file:///x")] == ["s3://b/x", "s3://b/x", "/x", "file:///x"]


def test_archive_round_trip(spark, tmp_path):
    html = [("a", "<p>é</p>"), ("b", "<p>é</p>"), (None, None), ("c d\n", ""), ("e", "x" * 100_000), ("f", "<p>é</p>")]
    pages = [(i, *p) for i, p in enumerate(html)] + [(5, *html[5])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(table, f"{tmp_path}/archive", roll_bytes=300)
    rows = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    first = {}
    for i, _, h in pages:
        first.setdefault(h or "", i)
    assert len(rows) == len(pages)
    for r in rows:
        h = html[r.page_id][1] or ""
        assert r.payload_digest == base64.b32encode(hashlib.sha1(h.encode()).digest()).decode() and r.payload_bytes == len(h.encode())
        assert (r.refers_to is None and r.payload.decode() == h) if r.page_id == first[h] else r.refers_to == first[h]


def test_learned_operators_on_held_out_rows(spark):
    table, labels = (spark.read.parquet(f"{sf_dir('0.01')}/{t}.parquet") for t in ("documents", "labels"))
    table = table.repartition(8).checkpoint()
    learn, held = "doc_id % 3 > 0", "doc_id % 3 = 0"
    known = labels.filter(held)
    toxic = toxicity.score(table, toxicity.fit(table, labels.filter(learn))).join(known, "doc_id").selectExpr("avg(int(int(score >= 0.3) = toxic))").first()[0]
    described = quality.describe(table).checkpoint()
    good = quality.score(described, quality.Discriminant(described, labels.filter(learn))).join(known, "doc_id").selectExpr("avg(int(int(score >= 0.5) = quality))").first()[0]
    model = language_id.fit(table.filter(learn), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), most=50)
    lang = language_id.predict(table, model).join(table.filter(held), "doc_id").selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert toxic > 0.95 and good > 0.93 and lang > 0.97


def test_rare_languages_are_learned_in_large_tables(spark):
    common, rare = "the house and the garden", "talo ja puutarha"
    table = spark.range(5000).selectExpr("id as doc_id", f"if(id % 1000 = 7, '{rare}', '{common}') as text", "if(id % 1000 = 7, 'fi', 'en') as lang")
    model = language_id.fit(table, tokenizer_path("piece_bpe_32k.model"), most=20)
    assert language_id.predict(table, model).join(table, "doc_id").filter("lang_pred = lang").count() == 5000


def test_short_and_long_insults_are_learned(spark):
    """The insults are made up for the test; harmless words begin like them."""
    rng = random.Random(3)
    insults, harmless = ("zog", "quarrelsomezog"), ("zogging", "quarrelsomeness")
    rows = [(i, " ".join([*(f"w{rng.randrange(50)}" for _ in range(30)), (insults if i % 4 == 0 else harmless)[i // 4 % 2]]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.filter("doc_id < 300"), table)
    found = toxicity.score(table.filter("doc_id >= 300"), model).collect()
    assert all((r.score >= toxicity.THRESHOLD) == r.toxic for r in found)


def test_rare_toxic_texts_are_learned_from_many_labels(spark):
    """The insults are made up for the test. Few of very many labels are toxic, and the sample is small."""
    table = spark.range(6000).selectExpr("id as doc_id", "concat('plain words ', id % 37, if(id % 200 = 3, ' you zogger', ' and more')) as text", "int(id % 200 = 3) as toxic")
    model = toxicity.fit(table, table, most=50)
    assert toxicity.score(table.drop("toxic"), model).join(table, "doc_id").filter(f"int(score >= {toxicity.THRESHOLD}) != toxic").count() == 0


def test_learned_operators_take_odd_rows(spark, docs):
    labels = spark.createDataFrame([(9, 1, 0), (9, 0, 1), (None, 1, 1), (5, None, None)], "doc_id long, toxic int, quality int")
    n = docs.count()
    assert toxicity.score(docs, toxicity.fit(docs, labels)).filter("score between 0 and 1").count() == n
    described = quality.describe(docs)
    assert quality.score(described, quality.Discriminant(described, labels)).filter("score between 0 and 1").count() == n
    spoken = docs.selectExpr("doc_id", "text", "if(doc_id = 9, 'xx', null) as lang")
    found = language_id.predict(spoken, language_id.fit(spoken, tokenizer_path("piece_bpe_32k.model"))).collect()
    assert len(found) == n and {r.lang_pred for r in found} == {"xx", "und"}


def test_forward_sum_counts_every_segmentation():
    pieces = {"^": 1, "a": 2, "b": 3, "ab": 4, "^a": 5}
    chance = np.array([[0.01], [0.2], [0.3], [0.1], [0.15], [0.24]])
    cut = language_id.lattice(["ab"], pieces)
    total = language_id.forward(cut, chance)[0, 3, 0]
    assert total == pytest.approx(0.2 * 0.3 * 0.1 + 0.2 * 0.15 + 0.24 * 0.1)
    assert language_id.backward(cut, chance)[0, 0, 0] == pytest.approx(total)


@pytest.mark.parametrize("kind", ["text", "empty"])
def test_empty_tables(spark, docs, kind):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        exact_dedup.mark_duplicates(none), near_dedup.find_groups(none), decontaminate.match_items(none, items), repeated_spans.cut_repeated(none),
        packing.pack(packing.token_pieces(none, tokenizer_path()).checkpoint()), licenses.scan(none), quality.describe(none),
    ):
        assert found.count() == 0
    if kind == "text":
        assert decontaminate.match_items(docs, items).filter("size(hit_items) > 0").count() == 0
