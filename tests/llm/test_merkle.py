"""The manifest against a plain recursive version, on small made-up tables."""

import hashlib

import pytest

from pitchlake.llm import merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def grow(nodes, arity):
    """The root of some hashes, and for each of them the siblings on its way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, inside = [], []
        for k in range(0, len(nodes), arity):
            run = range(k, min(k + arity, len(nodes)))
            for me in run:
                for i in members[me]:
                    paths[i] += [nodes[j] for j in run if j != me]
            above.append(sha("".join(nodes[j] for j in run)))
            inside.append([i for j in run for i in members[j]])
        nodes, members = above, inside
    return nodes[0], paths


def expected(rows, arity):
    """(id, leaf, subroot, root, hash of the proof), sorted."""
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r), r["doc_id"]))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {g: grow([x[2] for x in sorted(groups[g])], arity) for g in names}
    root, tops = grow([trees[g][0] for g in names], arity)
    out = []
    for g, top in zip(names, tops):
        for x, path in zip(sorted(groups[g]), trees[g][1]):
            out.append((x[3], x[2], trees[g][0], root, sha("".join(path + top))))
    return sorted(out, key=str)


@pytest.mark.parametrize("arity", [2, 3])
@pytest.mark.parametrize("langs", [["en"], ["en", None, "é", "", "Z", "en", "en"]])
def test_proofs(spark, arity, langs):
    rows = [(i * 7 % 41, f"t{i}" * (i % 5), langs[i % len(langs)], None if i % 3 else "web", i if i % 4 else None, "other") for i in range(41)]
    rows += [rows[3], (None, None, None, None, None, None), (50, "long ü" * 50_000, "alone", "s", 1, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string").repartition(5)
    proofs = merkle.prove(table, COLUMNS, arity=arity).checkpoint()
    got = proofs.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash())
    assert sorted(map(tuple, got.collect()), key=str) == expected([r.asDict() for r in table.collect()], arity)
    changed = table.selectExpr("doc_id", "if(doc_id = 5, text || '!', text) as text", "lang", "source", "n_chars").filter("doc_id is null or doc_id != 8")
    for r in merkle.verify(changed, proofs, COLUMNS, arity=arity).collect():
        assert r.verified == (r.doc_id not in (5, 8)) and (r.folded_root is None) == (r.doc_id == 8)


def test_ids_that_name_different_rows_are_not_verified(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "doc_id long, text string").selectExpr("*", "'x' as lang", "'' as source", "1 as n_chars")
    found = merkle.verify(table, merkle.prove(table, COLUMNS), COLUMNS).collect()
    assert sorted((r.doc_id, r.verified) for r in found) == [(1, False), (1, False), (2, True)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert merkle.verify(none, merkle.prove(none, COLUMNS), COLUMNS).count() == 0
