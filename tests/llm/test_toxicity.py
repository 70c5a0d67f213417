"""Toxicity: accuracy on held-out labels, and odd rows."""

from pyspark.sql import functions as F

from lakebatch.llm.toxicity import drop_toxic, fit_toxicity


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    rows = model.score(docs.join(labels.where(held_out), "doc_id")).select("toxic", "score").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == x] for x in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / len(toxic) / len(clean)
    assert wins > 0.95
    assert sum(s >= 0.5 for s in toxic) > 0.75 * len(toxic) and sum(s >= 0.5 for s in clean) < 0.01 * len(clean)
    # Invented rows: null, empty and very long texts, a repeated and a null id, a column named like the result.
    odd = spark.createDataFrame([(1, None, 7), (1, "", 7), (None, "fine words " * 50_000, 7), (2, "You stupid worthless IDIOT!", 7)],
                                "doc_id long, text string, score int")
    scored = model.score(odd, name="toxicity").collect()
    assert len(scored) == 4 and all(0 <= r.toxicity <= 1 for r in scored)
    left = drop_toxic(odd, model)
    assert left.columns == odd.columns and left.count() == 3


def test_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in fit_toxicity(docs, none).score(docs).collect()} == {0.0}
    assert fit_toxicity(docs, none).score(docs.limit(0)).count() == 0
