"""Dropping toxic rows, with a made-up model in place of a learned one."""

from tablegraph.llm import toxicity


def test_toxic_rows_go_whatever_their_id(spark, monkeypatch):
    docs = spark.createDataFrame([(None, "x", 1), (2, None, 2), (2, "y", 3)],
                                 "doc_id long, text string, n int")
    monkeypatch.setattr(toxicity, "fit_toxicity",
                        lambda docs, labels: toxicity.ToxicityModel((), toxicity.np.zeros(0), 30.0))
    assert toxicity.drop_toxic(docs, None).count() == 0
    monkeypatch.setattr(toxicity, "fit_toxicity",
                        lambda docs, labels: toxicity.ToxicityModel((), toxicity.np.zeros(0), -30.0))
    kept = toxicity.drop_toxic(docs, None)
    assert kept.schema == docs.schema and sorted(r.n for r in kept.collect()) == [1, 2, 3]
