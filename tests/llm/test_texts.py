"""Marking and dropping rows by keys that are never joined to all rows."""

from pyspark.sql import functions as F

from tablegraph.llm import texts


def test_no_key_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(40_000).withColumn("half", F.col("id") % 2)
    marked, keys = texts.mark_possible(rows, ["id"], spark.range(0, 40_000, 10))
    flag = F.col(marked.columns[-1])
    assert keys.count() == 4_000
    assert marked.where(~flag & (F.col("id") % 10 == 0)).count() == 0
    assert marked.where(flag).count() < 8_000


def test_full_bitmaps_miss_nothing(spark, monkeypatch):
    monkeypatch.setattr(texts, "MAX_BITMAPS", 1)
    marked, _ = texts.mark_possible(spark.range(300_000), ["id"], spark.range(200_000))
    assert marked.where(f"not {marked.columns[-1]} and id < 200000").count() == 0


def test_dropped_rows_go_and_clashing_columns_stay(spark):
    docs = spark.range(1_000).selectExpr(
        "id as doc_id", "1 as _row", "2 as _map", "3 as _bits", "4 as _possible", "5 as `a.b`")
    keyed = texts.keyed_rows(docs, F.col("doc_id"))
    dropped = keyed.where("doc_id % 3 = 0").select(F.col(keyed.columns[-1]).alias("doc_id"))
    kept = texts.without(keyed, dropped)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(1_000) if i % 3]
