"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  Banding finds candidates: documents that agree on a table
key, a bundle of minimum hashes.  Independent tables would each need their own
minimum hashes.  Tensoring makes ``m * m`` table keys from two collections of
only ``m`` bundles: table ``(i, j)`` is keyed by bundle ``i`` of the first and
bundle ``j`` of the second.  A table can only hold a candidate pair if both of
its bundles are shared with another document, so documents that share none of
theirs, nearly all in most collections, never emit a table key.

Every candidate link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.llm.memory import batches_of
from lakebatch.llm.shingles import shingle_set, text_bytes
from lakebatch.operators.graph import connected_components
from lakebatch.sources import stored

#: Minimum hashes in each bundle.
BUNDLE = 3
#: Chance to miss a pair of documents whose similarity is just the threshold.
MISS = 5e-4
#: Shingles hashed at once, which bounds the memory that a very long text takes.
_BLOCK = 8192
#: Counters that tell common shingles from rare ones; fewer only make the search slower.
_COUNTERS = 262_139
#: Texts handed to Python at once.
_BATCH_TEXTS = 1000


def bundles_needed(threshold: float) -> int:
    """Bundles per collection so that a pair at the threshold is missed with chance ``MISS``."""
    return math.ceil(math.log(MISS / 2) / math.log1p(-(threshold**BUNDLE)))


def _minimum_hashes(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    best = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        part = shingles[None, i:i + _BLOCK] * seeds[:, None]
        np.minimum(best, (part ^ (part >> np.uint64(31))).min(axis=1), out=best)
    return best


def _sign(width: int, bundles: int):
    """Set size, set fingerprint and the ``2 * bundles`` bundle keys of each document."""
    rng = np.random.default_rng(1)
    seeds = rng.integers(1, 2**63, 2 * bundles * BUNDLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mix = rng.integers(1, 2**63, (2 * bundles, BUNDLE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for text in text_bytes(batch.column(1)):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                least = _minimum_hashes(shingles, seeds).reshape(mix.shape)
                keys.append((least * mix).sum(axis=1, dtype=np.uint64).view(np.int64))
            flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
            ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * 2 * bundles)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.ListArray.from_arrays(ends, flat)],
                ["id", "n_shingles", "print", "bundles"])

    return run


def _confirm(width: int, share: Fraction):
    """Pairs whose full shingle sets reach the share of common shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            keep = []
            # The join leaves the pairs of one dst together.
            for b, x, y in zip(batch.column(1).to_pylist(), text_bytes(batch.column(2)),
                               text_bytes(batch.column(3)), strict=True):
                if b != last:
                    last, right = b, shingle_set(y, width)
                left = shingle_set(x, width)
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(common * share.denominator >= (len(left) + len(right) - common) * share.numerator)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, width: int = 5, threshold: str = "0.8",
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle set size and duplicate group of each document.

    ``threshold`` is an exact decimal or fraction such as ``"0.85"``.  Returns
    one row for each row of ``docs``: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (true for the document that has that id).

    * A text with fewer words than ``width`` has its whole word sequence as its
      one shingle.  Without words, or with a null text, the set is empty and
      the document is linked with nothing.
    * Rows that repeat an id are one document, linked by the text of any row.
    * A null id can't be named: its row is linked with nothing, has a null
      ``component_id`` and is kept.

    Documents with equal sets are first folded into one representative.  In
    each bucket of a table the smallest representative is compared with all
    others, which settles families of close copies.  Members that are still in
    different groups are compared where they share a rare shingle, so that a
    large family of half-similar texts doesn't meet pair by pair.  No bucket is
    cut short.
    """
    share = Fraction(threshold)
    m = bundles_needed(float(share))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with batches_of(docs.sparkSession, _BATCH_TEXTS):
        signed = rows.mapInArrow(
            _sign(width, m), "id long, n_shingles long, print binary, bundles array<long>").checkpoint()

    sets = (signed.where("id IS NOT NULL AND n_shingles > 0").groupBy("print")
            .agg(F.min(F.struct("id", "n_shingles", "bundles")).alias("s")).select("print", "s.*"))
    same = (signed.where("id IS NOT NULL AND n_shingles > 0").join(sets.select("print", F.col("id").alias("dst")), "print")
            .where(F.col("id") != F.col("dst")).select(F.col("id").alias("src"), "dst"))

    halves = sets.select("id", "n_shingles", F.posexplode("bundles").alias("i", "half"))
    halves = halves.select("id", "n_shingles", F.xxhash64("i", "half").alias("half"), (F.col("i") < m).alias("first"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    members = (halves.join(shared, "half").groupBy("id", "n_shingles")
               .agg(F.collect_list(F.when(F.col("first"), F.col("half"))).alias("a"),
                    F.collect_list(F.when(~F.col("first"), F.col("half"))).alias("b"))
               .withColumn("a", F.explode("a")).withColumn("b", F.explode("b"))
               .select(F.xxhash64("a", "b").alias("key"), "id", "n_shingles"))
    hubs = (members.groupBy("key").agg(F.min(F.struct("id", "n_shingles")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("key", "hub"))
    # The members of each bucket besides its smallest, each with that one.
    open_ = members.join(hubs, "key").where("id != hub.id").checkpoint()

    texts = (rows.join(open_.select("id").union(open_.select("hub.id")).distinct(), "id")
             .dropDuplicates(["id"]).checkpoint())
    similar = (F.least("n_shingles", "hub.n_shingles") * share.denominator
               >= F.greatest("n_shingles", "hub.n_shingles") * share.numerator)
    pairs = open_.where(similar).select(F.col("hub.id").alias("src"), F.col("id").alias("dst")).distinct()
    links = stored(same.union(_linked(pairs, texts, width, share)), "links")
    groups = _groups(links)
    # What the comparison with the smallest left apart is compared by shared rare shingles.
    apart = _unsettled(open_.select("key", "id"), groups).select("id").distinct()
    open_ = _by_rare_shingles(texts.join(apart, "id").select("id", "text"), width, share).checkpoint()
    possible = (F.least("reach", "hub.reach") * (share.denominator + share.numerator)
                >= (F.col("n_shingles") + F.col("hub.n_shingles")) * share.numerator)
    compared = 1
    while True:
        # Texts with the fewest rare shingles, which link with most others, come first.
        left = stored(_unsettled(open_, groups).withColumn(
            "rank", F.row_number().over(Window.partitionBy("key").orderBy("rare", "id"))), "candidates")
        if left.isEmpty():
            break
        hubs = left.where(F.col("rank") <= compared).select(
            "key", F.struct("id", "n_shingles", "reach", "rank", "component").alias("hub"))
        pairs = (left.join(hubs, "key").where("rank > hub.rank AND component != hub.component").where(possible)
                 .select(F.col("hub.id").alias("src"), F.col("id").alias("dst")).distinct())
        links = stored(links.union(_linked(pairs, texts, width, share)), "links")
        groups = _groups(links)
        # Members that were compared with all others of their key have left it.
        open_ = left.where(F.col("rank") > compared).drop("rank", "component")
        compared *= 16
    return (signed.join(groups, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept")))


def _groups(links: DataFrame) -> DataFrame:
    nodes = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    return connected_components(nodes, links)


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` of keys that hold documents of several groups, with their ``component``."""
    now = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = now.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    return now.join(several.select("key"), "key")


def _by_rare_shingles(texts: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Each document under its rarest shingles, so many that similar documents meet under one.

    Sets with the given share in common can't differ in all of their
    ``n - ceil(share * n) + 1`` first shingles, in whatever order all sets are
    read.  Reading rare ones first keeps the groups small.  ``rare`` counts the
    shingles before this one.  If it is the first that two sets share, they share
    no more than ``reach``, the shingles from here on.  How rare a shingle is
    comes from counters of a fixed number, which may be shared by several.
    """
    counted = (texts.select("text").mapInArrow(_count_shingles(width), "slot int, n long")
               .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(_COUNTERS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                shingles = shingle_set(text, width)
                n = len(shingles)
                first = n - math.ceil(share * n) + 1
                rarest = shingles[np.argsort(counts[_slots(shingles)], kind="stable")[:first]]
                rare = np.arange(len(rarest))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rarest.view(np.int64)), pa.array(np.full(len(rarest), doc, np.int64)),
                     pa.array(np.full(len(rarest), n)), pa.array(rare), pa.array(n - rare)],
                    ["key", "id", "n_shingles", "rare", "reach"])

    return texts.mapInArrow(run, "key long, id long, n_shingles long, rare long, reach long")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(_COUNTERS)).astype(np.int64)


def _count_shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                np.add.at(counts, _slots(shingle_set(text, width)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["slot", "n"])

    return run


def _linked(pairs: DataFrame, texts: DataFrame, width: int, share: Fraction) -> DataFrame:
    left = texts.select(F.col("id").alias("src"), F.col("text").alias("x"))
    right = texts.select(F.col("id").alias("dst"), F.col("text").alias("y"))
    return (pairs.join(left, "src").join(right, "dst").select("src", "dst", "x", "y")
            .mapInArrow(_confirm(width, share), "src long, dst long"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: str = "0.8",
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each duplicate group, all columns kept.

    Rows that repeat an id are one document and stay or go together; rows with a
    null id stay.
    """
    gone = near_duplicates(docs, width, threshold, id_col, text_col).where("NOT kept").select(
        F.col(id_col).alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
