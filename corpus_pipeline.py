"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; the
table ``labels`` under ``tables_dir`` marks toxic examples to learn from.
:func:`run` writes what each stage returns under ``spark.checkpoint.dir`` and
reads it back for the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.llm.mixing import repeat_for_mix
from lakebatch.llm.near_duplicates import drop_near_duplicates
from lakebatch.llm.queries import tokenizer_file
from lakebatch.llm.repeated_passages import cut_repeated_passages
from lakebatch.llm.sequence_packing import pack_documents
from lakebatch.llm.toxicity import drop_toxic, fit_toxicity
from lakebatch.sources import read_table, scratch_lake


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return cut_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return repeat_for_mix(docs, max_repeats=2.0)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one made."""
    folder = scratch_lake(spark, "corpus").root
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
