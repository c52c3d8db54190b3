"""Source mixing: shares, the Poisson distribution and odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from tablegraph.llm import mixing


def test_cdf_is_poisson(spark):
    rates = [0.0, 0.3, 2.0, 900.0]
    rows = spark.createDataFrame([(r,) for r in rates], "r double") \
        .select("r", mixing._poisson_cdf(F.col("r")).alias("cdf")).collect()
    for r, cdf in rows:
        for k in range(0, len(cdf), 7):
            want = sum(math.exp(-r + j * math.log(r) - math.lgamma(j + 1)) for j in range(k + 1)) \
                if r else 1.0
            assert cdf[k] == pytest.approx(want, abs=1e-9)
        assert cdf[-1] == pytest.approx(1.0)


def test_shares_meet_weights_and_reruns_agree(spark):
    # Invented rows: one source holds most of them, one is null.
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
        F.expr("case when id % 10 < 7 then 'big' when id % 10 < 9 then 'small' end").alias("source"),
        F.lit(1).alias("rate"), F.lit(2).alias("size"))
    weights = {"big": 1, "small": 2, None: 1}
    mixed = mixing.mix_sources(docs, weights, size=2.0)
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n == {"big": pytest.approx(3000, rel=0.1), "small": pytest.approx(6000, rel=0.1),
                 None: pytest.approx(3000, rel=0.1)}
    assert mixed.columns == [*docs.columns, "copy_number"]
    again = mixing.mix_sources(docs, weights, size=2.0)
    assert mixed.exceptAll(again).count() == 0
    order = [r.doc_id for r in mixed.collect()]
    assert abs(sum(a < b for a, b in zip(order, order[1:])) / len(order) - 0.5) < 0.05


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a")],
                                 "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, size=20.0).count() > 3
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_tiny_source_and_clashing_names(spark):
    docs = spark.createDataFrame([(0, "", "tiny"), *[(i, "x" * 100_000, "large") for i in range(1, 60)]],
                                 "doc_id long, text string, source string").selectExpr(
        "*", "1 as _mix_draw", "2 as n", "3 as name", "4 as cdf", "5 as doc", "6 as place", "7 as draw")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy_number"]
    assert 50 < mixed.where("source = 'tiny'").count() < 150  # its share would take thousands
    assert mixed.select("_mix_draw", "n", "name", "cdf", "doc", "place", "draw").distinct().count() == 1
