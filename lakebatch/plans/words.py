"""Free text: word split, counts, the sorted word-count file and text statistics.

Tokenisation is :func:`lakebatch.functions.words_of` (Java regex in the JVM).
Counts use hash aggregation with map-side combine, which also absorbs the
skew of very frequent words; the sorted output uses a range shuffle, so part
files read in name order are globally sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.functions import bigrams, words_of
from lakebatch.operators.tables import top_k
from lakebatch.plans import duckdb_rules as _r
from lakebatch.sources import read_table, scratch_lake
from lakebatch.sources.files import table_job, write_csv_lines
from lakebatch.sources.lake import Lake

WORD_COUNT_SCHEMA = "word string, count bigint"


def split_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One lower-case ``word`` row per word occurrence."""
    return lines.select(F.explode(words_of(column)).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences per word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sort_words(counts: DataFrame) -> DataFrame:
    """Global ascending binary (code point) order by word: ``i``, ``i've``, ``in``."""
    return counts.orderBy("word")


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    return sort_words(count_words(split_words(lines, column)))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    counts = count_words(split_words(lines))
    return top_k(counts, k, [F.col("count").desc(), F.col("word").asc()]).select(
        "rank", "word", "count")


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Adjacent word pairs within each line, counted over all lines."""
    pairs = lines.select(F.explode(bigrams(words_of("value"))).alias("b"))
    return (pairs.groupBy(F.col("b.first").alias("first"), F.col("b.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("count")))


def vocabulary_summary(lines: DataFrame) -> DataFrame:
    """Lines, empty lines, word occurrences, vocabulary size and hapax count.

    Each line emits its words plus one NULL marker row carrying the line's
    emptiness, so a single scan and two aggregations give every figure.
    """
    words = words_of("value")
    marker = F.struct(F.lit(None).cast("string").alias("word"),
                      (F.size(words) == F.lit(0)).cast("int").alias("empty"))
    rows = lines.select(F.explode(F.concat(
        F.array(marker),
        F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(0).alias("empty"))))).alias("r"))
    per_word = rows.groupBy(F.col("r.word").alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("r.empty").alias("empties"))
    is_word = F.col("word").isNotNull()
    return per_word.agg(
        F.coalesce(F.sum(F.when(~is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~is_word, F.col("empties"))), F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.when(is_word, F.lit(1))).alias("vocabulary"),
        F.count(F.when(is_word & (F.col("n") == F.lit(1)), F.lit(1))).alias("hapax"))


def word_length_histogram(lines: DataFrame) -> DataFrame:
    counts = count_words(split_words(lines))
    return (counts.groupBy(F.char_length("word").alias("length"))
            .agg(F.sum("count").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("distinct_words")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines occurring at least twice once spaces and tabs around them are removed."""
    norm = F.btrim(F.col("value"), F.lit(" \t"))
    return (lines.select(norm.alias("norm")).where(F.col("norm") != F.lit(""))
            .groupBy("norm").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= F.lit(2)))


def approx_top_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Frequent words with bounded-error counts from one pass over the text.

    Every word with more than ``support`` of all occurrences appears.  Spark's
    frequent-items sketch errs by at most ``3.5 / tracked`` of all occurrences;
    with ``tracked`` at least ``14 / support`` that is a quarter of ``support``.
    """
    tracked = math.ceil(14 / support)
    found = split_words(lines).agg(
        F.expr(f"approx_top_k(word, {math.ceil(2 / support)}, {tracked})").alias("top"), F.count("word").alias("n"))
    return (found.select("n", F.inline("top")).where(F.col("count") >= F.lit(support / 2) * F.col("n"))
            .select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("count")))


# -- jobs over the landed table --------------------------------------------------------

def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "text_lines")


def word_count_job(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Write headerless ``word,count`` CSV part files sorted by word; return what was written."""
    lake = lake or scratch_lake(spark, "word-count")
    path = f"{lake.dataset_path('mart', 'wordcount')}/counts"
    write_csv_lines(word_count(_lines(spark, tables_dir)), path)
    return spark.read.schema(WORD_COUNT_SCHEMA).csv(path)




split_words_job = table_job(split_words, "text_lines")
top_words_job = table_job(top_words, "text_lines")
bigram_counts_job = table_job(bigram_counts, "text_lines")
vocabulary_summary_job = table_job(vocabulary_summary, "text_lines")
word_length_histogram_job = table_job(word_length_histogram, "text_lines")
repeated_lines_job = table_job(repeated_lines, "text_lines")
approx_top_words_job = table_job(approx_top_words, "text_lines")


# -- reference SQL (DuckDB) over the landed table ----------------------------------------

_WORDS = f"""
WITH w AS (SELECT unnest({_r.words('value')}) AS word FROM text_lines)"""

SPLIT_WORDS_SQL = _WORDS + " SELECT word FROM w"

WORD_COUNT_SQL = _WORDS + " SELECT word, COUNT(*)::BIGINT AS count FROM w GROUP BY 1"

TOP_WORDS_SQL = _WORDS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, COUNT(*)::BIGINT AS count FROM w GROUP BY 1)
ORDER BY count DESC, word LIMIT 100"""

BIGRAM_COUNTS_SQL = f"""
WITH l AS (SELECT {_r.words('value')} AS ws FROM text_lines),
     p AS (SELECT ws[i] AS first, ws[i + 1] AS second FROM l, range(1, len(ws)) t(i))
SELECT first, second, COUNT(*)::BIGINT AS count FROM p GROUP BY ALL"""

VOCABULARY_SUMMARY_SQL = f"""
WITH l AS (SELECT {_r.words('value')} AS ws FROM text_lines),
     c AS (SELECT word, COUNT(*) AS n FROM (SELECT unnest(ws) AS word FROM l) GROUP BY 1)
SELECT (SELECT COUNT(*) FROM l)::BIGINT AS lines,
       (SELECT COUNT(*) FROM l WHERE len(ws) = 0)::BIGINT AS empty_lines,
       (SELECT COALESCE(SUM(n), 0) FROM c)::BIGINT AS tokens,
       (SELECT COUNT(*) FROM c)::BIGINT AS vocabulary,
       (SELECT COUNT(*) FROM c WHERE n = 1)::BIGINT AS hapax"""

WORD_LENGTH_HISTOGRAM_SQL = _WORDS + """
SELECT CAST(length(word) AS INTEGER) AS length, COUNT(*)::BIGINT AS occurrences,
       COUNT(DISTINCT word)::BIGINT AS distinct_words
FROM w GROUP BY 1"""

REPEATED_LINES_SQL = """
SELECT trim(value, ' 	') AS norm, COUNT(*)::BIGINT AS copies FROM text_lines
WHERE trim(value, ' 	') <> '' GROUP BY 1 HAVING COUNT(*) >= 2"""
