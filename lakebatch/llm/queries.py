"""Jobs ``(spark, tables_dir) -> DataFrame`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.llm.html_text import extract_text
from lakebatch.llm.mixing import mix_sources
from lakebatch.llm.near_duplicates import near_duplicates
from lakebatch.llm.phrases import collocations
from lakebatch.llm.quality import judge_quality
from lakebatch.llm.repeated_passages import repeated_passages
from lakebatch.llm.sequence_packing import pack_documents
from lakebatch.llm.shards import shard_documents
from lakebatch.llm.token_alignment import align_tokens
from lakebatch.llm.token_files import read_token_files, write_token_files
from lakebatch.llm.toxicity import fit_toxicity
from lakebatch.sources import read_table, scratch_lake


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate group of each document: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, threshold="0.85")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token id files and list what they hold."""
    folder = f"{scratch_lake(spark, 'token-ids').root}/ids"
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(files).drop("ids")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out for measuring."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return (model.score(docs.select("doc_id", "text"))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in all documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that no source is used more than twice."""
    return mix_sources(read_table(spark, tables_dir, "documents"), max_repeats=2.0)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return (extract_text(read_table(spark, tables_dir, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in each document."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.drop("pairs", "times")
