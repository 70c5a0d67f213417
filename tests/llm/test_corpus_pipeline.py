"""The whole chain from documents to packed sequences, on small made-up tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def made_up_tables(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    marks = [(r[0], 0, r[0] % 3 == 0) for r in rows if r[0] < 60]
    (spark.createDataFrame([(i, q, int(t)) for i, q, t in marks], "doc_id long, quality int, toxic int")
     .write.parquet(f"{folder}/labels.parquet"))


def test_chain_keeps_clean_texts_and_one_of_each_copy(spark, scratch):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    texts = [text(80) + (" you idiot, shut up you scum!" * 6 if i % 3 == 0 else "") for i in range(60)]
    passage = text(60)
    texts += [None, "", "  ", "short", texts[1], texts[1], texts[2] + " w1", f"{text(40)} {passage} {text(40)}", f"{text(30)} {passage} {text(70)}", text(9000)]
    rows = [(i, t, "en", None if i == 1 else f"s{i % 2}", None if t is None else len(t), "x") for i, t in enumerate(texts)]
    made_up_tables(spark, scratch, rows)
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    clean = {i for i in range(60) if i % 3}
    assert clean | {67, 68, 69} <= kept[0] and len(kept[0] & {i for i in range(60) if i % 3 == 0}) < 5
    assert clean | {67, 68, 69} <= kept[1] and not kept[1] & {64, 65, 66}
    cut = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/2").collect()}
    assert sum(passage in (cut[i] or "") for i in (67, 68)) == 1
    assert clean | {67, 68, 69} <= kept[-1]


def test_chain_over_an_empty_table(spark, scratch):
    made_up_tables(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
