"""How many rows Python workers are handed at once."""

import pyarrow as pa

from lakebatch.llm import near_duplicates as nd
from lakebatch.llm.memory import batches_of


def test_batches_are_small_inside_only(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"n": batch.num_rows}])

    rows = spark.range(0, 50, 1, 1)
    with batches_of(spark, 20):
        assert [r.n for r in rows.mapInArrow(sizes, "n long").collect()] == [20, 20, 10]
    assert [r.n for r in rows.mapInArrow(sizes, "n long").collect()] == [50]


def test_texts_are_hashed_in_small_batches(spark, monkeypatch):
    sign = nd._sign

    def checked(width, bundles):
        def run(batches):
            for batch in batches:
                assert batch.num_rows <= 1000
                yield from sign(width, bundles)(iter([batch]))
        return run

    monkeypatch.setattr(nd, "_sign", checked)
    docs = spark.range(0, 2500, 1, 1).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    assert nd.near_duplicates(docs).where("kept").count() == 2500
