"""Mix sources by temperature: small sources are repeated, large ones are not drowned out.

A source with the share ``p`` of all words gets a weight in proportion to
``p ** a``.  The exponent ``a`` runs from 1 (shares as they are) to 0 (all
sources alike) and is bisected until the mix meets a target.  The weights then
become budgets of words, which are spent in blocks that each hold every source
in its weight, in an order that is permuted anew for every pass over a source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.llm.order import running_total

#: Exponents tried at once; each round of the search narrows it to one of their gaps.
_TRIES = 16


def _narrow(fits, rounds: int = 5) -> float:
    """The largest exponent from 0 to 1 that fits, given that smaller ones fit too; 0 if none does."""
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * i / _TRIES for i in range(1, _TRIES + 1)]
        good = [a for a, ok in zip(tried, fits(tried), strict=True) if ok]
        low, high = max(good, default=low), min([a for a in tried if a not in good], default=high)
    return low


def mixing_exponent(sizes: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent for a table of sources with their ``words``.

    ``entropy`` asks for the largest exponent whose weights reach that share of
    the entropy of equal weights.  ``max_repeats`` asks for the smallest one that
    uses no source more often than that, the largest source being used once.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    most, least, n = sizes.agg(F.max("words"), F.min("words"), F.count("*")).first()
    if n < 2 or most == least:
        return 1.0
    if max_repeats is not None:
        return 1.0 - _narrow(lambda tried: [(most / least) ** a <= max_repeats for a in tried])

    def enough(tried: list[float]) -> list[bool]:
        power = [F.pow(F.col("words") / most, F.lit(a)) for a in tried]
        row = sizes.agg(*(F.sum(p) for p in power), *(F.sum(p * F.log(p)) for p in power)).first()
        return [math.log(s) - t / s >= entropy * math.log(n) for s, t in zip(row[:len(tried)], row[len(tried):], strict=True)]

    return _narrow(enough)


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                block_words: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Every use of every document in the mixed stream.

    Returns ``doc_id``, ``source``, ``n_words``, ``pass`` (0 for the first use),
    ``block`` and ``slot`` (gapless from 0 in each block).  Each document is used
    at least once: the source with the most words sets the budget.  Others are
    passed over as often as their weight demands, the last time in part.

    A null source is a source of its own.  A text without words, or none, counts
    as one word.  Repeated rows and null ids are used like others.
    """
    words = F.greatest(F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)), F.lit(1))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       words.cast("long").alias("n_words"), F.crc32(F.col(text_col).cast("binary")).alias("text_crc32")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("n_words").alias("words")).checkpoint()
    exponent = mixing_exponent(sizes, entropy, max_repeats)
    most = sizes.agg(F.max("words")).first()[0]
    # How often each source is used, and how many of its words each block holds.
    budgets = sizes.select(
        F.col("source").alias("_source"), "words",
        F.pow(F.lit(float(most or 1)) / F.col("words"), F.lit(1.0 - exponent)).alias("uses")).checkpoint()
    mixed = budgets.agg(F.sum(F.col("words") * F.col("uses"))).first()[0] or 1.0
    blocks = max(round(mixed / block_words), 1)
    uses = (rows.join(budgets, rows["source"].eqNullSafe(budgets["_source"])).drop("_source")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("uses") - 1e-9).cast("int") - 1))))
    uses = uses.withColumn("source_key", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")))
    placed = running_total(uses, ["source_key", "pass"], F.xxhash64("doc_id", "text_crc32", "pass"),
                           ["doc_id", "text_crc32"], F.col("n_words"), "before")
    at = F.col("pass") * F.col("words") + F.col("before")
    stream = (placed.where(at < F.col("words") * F.col("uses"))
              .withColumn("block", F.least(F.floor(at * blocks / (F.col("words") * F.col("uses"))), F.lit(blocks - 1)).cast("long")))
    slot = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "block", "pass"), "doc_id", "text_crc32", "pass")) - 1
    return stream.select("doc_id", "source", "n_words", "text_crc32", "pass", "block", slot.cast("long").alias("slot"))


def repeat_for_mix(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix uses it, all columns kept."""
    used = mix_sources(docs, entropy, max_repeats, id_col=id_col, text_col=text_col, source_col=source_col)
    # Equal rows are used equally often, give or take the last pass: the most counts for each.
    more = (used.where(F.col("pass") > 0).groupBy(F.xxhash64("doc_id", "source", "text_crc32").alias("_row"))
            .agg((F.max("pass") + 1).alias("_uses")))
    row = F.xxhash64(F.col(id_col).cast("long"), F.col(source_col).cast("string"), F.crc32(F.col(text_col).cast("binary")))
    return (docs.withColumn("_key", row).join(more, F.col("_key") == F.col("_row"), "left")
            .withColumn("_use", F.explode(F.sequence(F.lit(1), F.coalesce("_uses", F.lit(1))))).select(*docs.columns))
