"""The corpus jobs as a whole: what they learn from, and what the pipeline keeps."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchlake.llm import queries
from tests.conftest import sf_dir


@pytest.mark.parametrize("job, folds, fold, table, column", [
    (queries.toxicity_scores, 4, 2, "labels", "toxic"),
    (queries.quality_scores, 3, 1, "labels", "quality"),
    (queries.document_languages, 3, 1, "documents", "lang"),
])
def test_held_out_labels_are_not_learned(spark, tmp_path, job, folds, fold, table, column):
    """Labels that are wrong on purpose, but only in the fold held out, must change nothing."""
    source = sf_dir("0.001")
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == table:
            wrong = F.lit("made up") if column == "lang" else (1 - F.col(column)).cast(rows.schema[column].dataType)
            rows = rows.withColumn(column, F.when(queries.held_out(folds, fold), wrong).otherwise(F.col(column)))
        rows.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    before, after = ({r.doc_id: r for r in job(spark, d).collect()} for d in (source, str(tmp_path)))
    assert before.keys() == after.keys() and any(r.held_out for r in before.values())
    for doc_id, r in before.items():
        assert after[doc_id].score == pytest.approx(r.score, abs=1e-6)
        assert after[doc_id][2] == r[2] or column != "lang"


def test_pipeline_packs_one_text_of_each_group(spark, tmp_path):
    """Made-up clean texts, with exact and near copies, a benchmark passage, and null and empty texts."""
    made = random.Random(8)
    plain = [" ".join(made.choice(("river", "stone", "maple", "cloud", "field", "lamp", "quiet", "north")) + str(made.randrange(50)) for _ in range(80)) for _ in range(12)]
    near = plain[1].replace(plain[1].split()[40], "changed", 1)
    passage = " ".join(f"question{i}" for i in range(12))
    texts = [*plain, plain[0], near, f"{plain[2][:200]} {passage} {plain[3][:200]}", None, ""]
    kinds = {f.name: f.dataType for f in spark.read.parquet(f"{sf_dir('0.001')}/documents.parquet").schema.fields}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.select(*[(F.col(c) if c in docs.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = spark.read.parquet(f"{sf_dir('0.001')}/labels.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept >= {0, *range(2, 12), 14} and 12 not in kept and len(kept & {1, 13}) == 1 and len(kept & {15, 16}) == 1
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
