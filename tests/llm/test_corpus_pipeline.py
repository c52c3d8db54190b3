"""The whole pipeline on a small made-up corpus with planted duplicates."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    rows = list(enumerate(texts))
    rows += [(100 + i, t.upper()) for i, t in enumerate(texts[:10])]  # equal but for case
    rows += [(200, None), (201, ""), (None, texts[20]), (30, texts[30])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"),
        F.lit(1).alias("_row"), F.lit(2).alias("_possible"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    return str(tmp_path), texts


def test_stages_keep_columns_and_one_of_each_text(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    found = [(r.text or "").lower() for r in kept.collect()]
    assert sorted(found) == sorted({*texts, ""})


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_sequences_are_gapless(spark, corpus):
    folder, _ = corpus
    ends: dict[int, int] = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert ends and max(ends.values()) <= 2048
