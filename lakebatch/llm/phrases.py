"""Phrases whose words stand together far more often than chance, by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, over and over.  The
first scan counts words only.  As soon as both parts of a longer phrase (all but
its last word, all but its first) have been seen ``min_count`` times, the phrase
is counted too, from the next shard on and for one full cycle, so lengths overlap
instead of waiting for each other.

Most phrases are rare, so their counts are moved once only, when their cycle ends.
Before that, those that a task met more than once are enough to find the phrases
that are frequent early.

Words and phrases are compared by 64-bit hashes.  What has been seen often enough
is a bitmap of fixed size that every scan gets.  Its false positives cost some
counting and change no count: a phrase is counted in a shard exactly if the bitmap
has its parts now and didn't have them when the shard was last scanned.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakebatch.llm.memory import batches_of, give_back, option, remember_in
from lakebatch.llm.shingles import text_bytes
from lakebatch.operators.tables import top_k_per_group
from lakebatch.sources import scratch_lake

#: Bits of the map of frequent phrases, a power of two; some ten for each keep false positives rare.
MAP_BITS = 1 << 26
#: Words remembered by one Python worker.
KNOWN_WORDS = 300_000
#: Word places in one block of a shard. Parquet keeps a hundred rows or more in a page, so these are short.
BLOCK_WORDS = 5_000
#: Blocks that a scan reads at once, and occurrences that it collects before it counts them.
BLOCKS_AT_ONCE = 20
COUNTED_AT_ONCE = 3_000_000
#: Counts travel in rows that hold many, one for each range of hashes that begin with the same so many bits.
RANGE_BITS = 10

_END = b"\xff"  # never part of UTF-8
_PREPARED = bytes(10 if c in b".,;:!?\x0a\x0b\x0c\x0d" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_UNSTEP, _UNMIX = (np.uint64(pow(int(x), -1, 1 << 64)) for x in (_STEP, _MIX))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def phrase_key(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of all but its last word and that of the word."""
    return _mixed(before * _STEP + last)


def key_before(key: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of all but the last word from those of the phrase and that word: undoes :func:`phrase_key`; 0 for a word."""
    x = (key ^ (key >> np.uint64(29)) ^ (key >> np.uint64(58))) * _UNMIX
    x = x ^ (x >> np.uint64(32))
    return np.where(key == last, np.uint64(0), (x - last) * _UNSTEP)


class _Words(dict):
    """Hash of each word of one language; ``new`` collects the words first met."""

    def __init__(self, lang: str):
        self.seed, self.new = xxhash.xxh3_64_intdigest(lang), []
        self[_END] = 0

    def of(self, text: bytes) -> np.ndarray:
        words = text.translate(_PREPARED).replace(b"\n", b" \xff ").split()
        if len(self) > KNOWN_WORDS:
            self.clear()
            self[_END] = 0
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

    def __missing__(self, word: bytes) -> int:
        value = self[word] = word_key(word, self.seed)
        self.new.append(word)
        return value


def word_key(word: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(word, seed) or 1


def _blocks(shards: int):
    """Rows that hold the hashes of many texts' words, 0 between pieces, and the words that are new to the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        known: dict[str, _Words] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        sizes: Counter = Counter()
        remember_in(known)

        def block(lang: str) -> pa.RecordBatch:
            ids, new = np.concatenate(waiting.pop(lang)), known[lang].new
            known[lang].new = []
            sizes[lang] = 0
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([lang]), pa.array([np.count_nonzero(ids)], pa.int64()),
                 pa.array([ids.tobytes()], pa.binary()), pa.array([[w.decode() for w in new]], pa.list_(pa.string()))],
                ["shard", "lang", "n_words", "ids", "words"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                if text:
                    if lang not in known:
                        known[lang] = _Words(lang)
                    ids = known[lang].of(text)
                    waiting.setdefault(lang, []).extend((ids, np.zeros(1, np.uint64)))
                    sizes[lang] += len(ids) + 1
                    if sizes[lang] >= BLOCK_WORDS:
                        yield block(lang)
        for lang in list(waiting):
            yield block(lang)
        # The next task starts anew; the scans that follow need the memory.
        known.clear()
        give_back()

    return run


def _joined(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all rows of a binary column."""
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


def _cut(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column with the numbers between each two bounds in a row."""
    offsets = (bounds * (numbers.nbytes // max(1, len(numbers)))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))])


class FrequentMap:
    """A bitmap of hashes seen often enough: never misses one, rarely has one too many."""

    #: Each hash has two places in the map. Both are among its first 34 bits, so that these are enough to find what is frequent.
    SHIFTS = np.uint64(38), np.uint64(30)

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(MAP_BITS // 8, np.uint8) if bits is None else bits

    def __reduce__(self):
        return FrequentMap._unpacked, (zlib.compress(self.bits, 1),)

    @staticmethod
    def _unpacked(data: bytes) -> FrequentMap:
        return FrequentMap(np.frombuffer(zlib.decompress(data), np.uint8))

    def with_phrases(self, keys: DataFrame) -> FrequentMap:
        """The map with the hashes in column ``key`` added; the driver gets no more than the map's own size."""
        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.concatenate([self.place(batch.column(0).to_numpy().view(np.uint64), shift) for shift in self.SHIFTS])
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).view(np.int64)),
                                                  pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["at", "bits"])

        rows = (keys.mapInArrow(places, "at long, bits long")
                .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
        words = self.bits.copy().view(np.int64)
        words[rows["at"].to_numpy()] |= rows["bits"].to_numpy()
        return FrequentMap(words.view(np.uint8))

    @staticmethod
    def place(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (keys >> shift) & np.uint64(MAP_BITS - 1)

    def has(self, keys: np.ndarray, asked: np.ndarray | None = None) -> np.ndarray:
        """Which hashes the map has, of those ``asked`` for or else of all."""
        found = np.ones(len(keys), bool) if asked is None else asked.copy()
        for shift in self.SHIFTS:
            left = np.flatnonzero(found)
            at = self.place(keys[left], shift).view(np.int64)
            found[left] = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return found


#: Age of what the map had when the shard was last scanned: it has been counted there.
_DONE = 255


def _ages(keys: np.ndarray, has: np.ndarray, had: np.ndarray, between: Sequence[FrequentMap]) -> np.ndarray:
    """How many scans ago the map first had each hash, from the maps since the shard was last scanned, newest first."""
    ages = np.where(had, _DONE, 0).astype(np.uint8)
    new = has & ~had
    for earlier in between:
        new = earlier.has(keys, new)
        ages += new
    return ages


def _occurrences(ids: np.ndarray, longest: int, with_words: bool, now: FrequentMap, old: FrequentMap | None,
                 between: Sequence[FrequentMap] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """What is to be counted in these blocks: number of words, hashes, hashes of the last word, and in how many scans before this one they were counted.

    That is words, and phrases whose parts ``now`` has but ``old`` had not.
    """
    if with_words:
        yield 1, (words := ids[ids != 0]), words, np.full(len(words), len(between), np.uint8)
    has = now.has(ids, ids != 0)
    had = old.has(ids, has) if old else np.zeros(len(ids), bool)
    ages = _ages(ids, has, had, between)
    at = np.flatnonzero(has[:-1] & has[1:])
    before, ages = ids[at], np.minimum(ages[at], ages[at + 1])
    for words in range(2, longest + 1):
        last = ids[at + words - 1]
        keys = phrase_key(before, last)
        done = ages == _DONE
        yield words, keys[~done], last[~done], ages[~done]
        if words < longest:
            has = now.has(keys)
            had = old.has(keys, has & done) if old else done
            ages = np.minimum(ages, _ages(keys, has, had, between))
            longer = np.flatnonzero((at[1:] == at[:-1] + 1) & has[1:] & has[:-1]) if len(at) else at
            at, before, ages = at[longer], keys[longer], np.minimum(ages[longer], ages[longer + 1])


#: Columns of counts: ``age`` is in how many scans before this one the phrases were counted, ``often`` tells those that
#: a task met more than once, and ``heads`` has the three bytes of each hash that follow its range.
_COUNTS = ["range", "longest", "age", "often", "heads", "keys", "last", "n"]
_COUNTS_SCHEMA = "range int, longest boolean, age int, often boolean, heads binary, keys binary, last binary, n binary"


def _counted(keys: np.ndarray, last: np.ndarray, ages: np.ndarray, longest: bool) -> Iterator[pa.RecordBatch]:
    """Counts of equal hashes by range, a sixteenth of them at a time: sorting takes several times their memory."""
    part = (keys >> np.uint64(60)).astype(np.uint8)
    for i in range(16):
        at = np.flatnonzero(part == i)
        all_keys, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
        first = at[first]
        # The longest phrases are looked at once, when all scans are done.
        kinds = np.zeros(len(first), np.int32) if longest else ages[first].astype(np.int32) * 2 + (counts > 1)
        for kind in np.unique(kinds):
            of = kinds == kind
            key = all_keys[of]
            ranges, start = np.unique((key >> np.uint64(64 - RANGE_BITS)).astype(np.int32), return_index=True)
            bounds = np.append(start, len(key))
            heads = (key >> np.uint64(30)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
            same = ([longest], pa.bool_()), ([int(kind) // 2], pa.int32()), ([bool(kind % 2)], pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(ranges), *(pa.array(x * len(ranges), t) for x, t in same),
                                              *(_cut(x, bounds) for x in (heads, key, last[first[of]], counts[of].astype(np.uint32)))], _COUNTS)


def _scan(longest: int, with_words: bool, now, old, between=()):
    """Counts of words and phrases in the blocks of a task; the longest phrases, which are no part of others, are apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list] = {False: [], True: []}

        def counted(least: int) -> Iterator[pa.RecordBatch]:
            for is_longest, found in waiting.items():
                if sum(len(keys) for keys, *_ in found) >= least:
                    keys, last, ages = (np.concatenate(x) for x in zip(*found, strict=True))
                    found.clear()
                    yield from _counted(keys, last, ages, is_longest)

        maps = now.value, old and old.value, [m.value for m in between]
        for batch in batches:
            for words, keys, *more in _occurrences(_joined(batch.column(0), np.uint64), longest, with_words, *maps):
                if len(keys):
                    waiting[words == longest].append((keys, *more))
            yield from counted(COUNTED_AT_ONCE)
        yield from counted(1)
        give_back()

    return run


def _added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key stands, and the sum of its counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return order[first], np.add.reduceat(n[order], first, dtype=np.int64) if len(keys) else np.empty(0, np.int64)


def _maybe_frequent(min_count: int):
    """The first 34 bits of the hashes in one range that occur ``min_count`` times, all that begin alike together."""
    def run(counts: pa.Table) -> pa.Table:
        heads = _joined(counts["heads"], np.uint8).reshape(-1, 3)
        heads = np.pad(heads, ((0, 0), (0, 1))).view("<u4").ravel()
        at, n = _added_up(heads, _joined(counts["n"], np.uint32))
        first = np.uint64(counts["range"][0].as_py()) << np.uint64(64 - RANGE_BITS)
        return pa.table({"key": (first | heads[at[n >= min_count]].astype(np.uint64) << np.uint64(30)).view(np.int64)})

    return run


def _only_found(found):
    """The counts of what the map has, in the same rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, last, n = (_joined(batch[c], kind) for c, kind in (("keys", np.uint64), ("last", np.uint64), ("n", np.uint32)))
            kept = found.value.has(keys)
            bounds = np.append(0, np.cumsum(kept))[np.cumsum([0, *(len(x.as_buffer()) // 8 for x in batch["keys"])])]
            yield pa.RecordBatch.from_arrays([batch["range"], *(_cut(x[kept], bounds) for x in (keys, last, n))], ["range", "keys", "last", "n"])

    return run


def _frequent(min_count: int):
    """A row for each word and phrase in one range that occurs ``min_count`` times."""
    def run(counts: pa.Table) -> pa.Table:
        keys, last = (_joined(counts[c], np.uint64) for c in ("keys", "last"))
        at, n = _added_up(keys, _joined(counts["n"], np.uint32))
        at, n = at[n >= min_count], n[n >= min_count]
        keys, last = keys[at], last[at]
        return pa.table({"key": keys.view(np.int64), "last": last.view(np.int64), "before": key_before(keys, last).view(np.int64), "n": n})

    return run


def _shuffles_removed(spark: SparkSession):
    """Queries run inside remove their shuffle files when they end."""
    return option(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def _short_reads(spark: SparkSession):
    """Queries run inside read few rows at a time, as each holds thousands of numbers."""
    return option(spark, "spark.sql.parquet.columnarReaderBatchSize", str(BLOCKS_AT_ONCE))


def _count_phrases(blocks: DataFrame, folder: str, longest: int, min_count: int, shards: int) -> tuple[DataFrame, FrequentMap]:
    """Words and phrases that occur ``min_count`` times, with their counts, and the map of all but the longest.

    A row has the hash of the phrase in ``key``, that of its last word in ``last`` and
    that of what stands before it in ``before``; for a word, ``last`` is ``key`` and ``before`` is 0.
    A phrase is counted in as many scans as there are shards, one after the other,
    so only these say whether it has just become frequent.
    """
    spark = blocks.sparkSession
    maps, shared, written = [FrequentMap()], [], []

    def maybe_frequent(counts: DataFrame) -> DataFrame:
        return counts.select("range", "heads", "n").groupBy("range").applyInArrow(_maybe_frequent(min_count), "key long")

    def undecided(scan: int) -> DataFrame:
        """All counts of the phrases that every shard has now been scanned for; of newer ones, those that may be frequent already."""
        frames = []
        for i in range(max(0, scan - shards + 1), scan + 1):
            age = i - (scan - shards + 1)
            frames.append(spark.read.schema(_COUNTS_SCHEMA).parquet(written[i]).where(f"NOT longest AND (age = {age} OR often AND age < {age})"))
        return reduce(DataFrame.unionAll, frames)

    while len(maps) <= shards or (maps[-1].bits != maps[-1 - shards].bits).any():
        scan = len(maps) - 1
        shared.append(spark.sparkContext.broadcast(maps[-1]))
        old = shared[scan - shards] if scan >= shards else None
        between = shared[max(0, scan - shards + 1):scan][::-1]
        written.append(f"{folder}/counts-{scan}")
        with batches_of(spark, BLOCKS_AT_ONCE):
            (blocks.where(F.col("shard") == scan % shards).select("ids")
             .mapInArrow(_scan(longest, scan < shards, shared[scan], old, between), _COUNTS_SCHEMA)
             .write.option("compression", "zstd").parquet(written[-1]))
        maps.append(maps[-1].with_phrases(maybe_frequent(undecided(scan))))
        if scan >= shards:
            old.destroy()
            maps[scan - shards] = None
    found = maps[-1].with_phrases(maybe_frequent(spark.read.parquet(*written).where("longest")))
    with batches_of(spark, BLOCKS_AT_ONCE):
        (spark.read.parquet(*written).select("range", "keys", "last", "n")
         .mapInArrow(_only_found(spark.sparkContext.broadcast(found)), "range int, keys binary, last binary, n binary")
         .groupBy("range").applyInArrow(_frequent(min_count), "key long, last long, before long, n long").write.parquet(f"{folder}/frequent"))
    return spark.read.parquet(f"{folder}/frequent"), maps[-1]


def _spelled(frequent):
    """Hash, language and text of the words in the map, each once for all rows that a task reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[int] = set()
        for batch in batches:
            for lang, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seed = xxhash.xxh3_64_intdigest(lang)
                keys = np.array([word_key(w.encode(), seed) for w in words], np.uint64)
                new = {k: words[i] for i in np.flatnonzero(frequent.value.has(keys)) if (k := int(keys[i])) not in told}
                if len(told) > KNOWN_WORDS:
                    told.clear()
                told.update(new)
                yield pa.RecordBatch.from_arrays([pa.array(np.array(list(new), np.uint64).view(np.int64)), pa.array([lang] * len(new), pa.string()),
                                                  pa.array(list(new.values()), pa.string())], ["key", "lang", "word"])

    return run


def _frequent_words(blocks: DataFrame, frequent: FrequentMap) -> DataFrame:
    """Texts of the words in the map, by language."""
    context = blocks.sparkSession.sparkContext
    # Every task tells most of the words: no more tasks than run at once.
    return (blocks.select("lang", "words").coalesce(context.defaultParallelism)
            .mapInArrow(_spelled(context.broadcast(frequent)), "key long, lang string, word string").distinct())


def _cuts(words: pd.Series) -> pd.Series:
    """Every way to cut a phrase in two, with the hashes of both parts."""
    out = []
    for keys in words:
        keys = np.asarray(keys, np.int64).view(np.uint64).reshape(-1, 1)
        parts = {}
        for i in range(len(keys)):
            part = keys[i]
            for j in range(i + 1, len(keys) + 1):
                parts[i, j] = int(part.view(np.int64)[0])
                part = phrase_key(part, keys[j]) if j < len(keys) else part
        out.append([{"cut": c, "left": parts[0, c], "right": parts[c, len(keys)]} for c in range(1, len(keys))])
    return pd.Series(out)


def _ranked(phrases: DataFrame, counts: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language, without those that only occur inside a longer one."""
    cut = F.pandas_udf(_cuts, "array<struct<cut int, left long, right long>>")
    parts = [counts.select(F.col("key").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")]
    cuts = (phrases.join(totals, "lang").select("key", "a", "n", "length", F.explode(cut("words")).alias("c"))
            .select("key", "a", "n", "length", "c.*").join(parts[0], "left").join(parts[1], "right"))
    # The products can pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(38, 0)) * n * 1000 DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    weakest = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias("w"))
    # As often as a phrase with one more word: by that count, a still longer phrase follows from this one.
    inside = F.array_compact(F.array(F.when((F.col("cut") == F.col("length") - 1) & (F.col("l") == F.col("a")), F.col("left")),
                                     F.when((F.col("cut") == 1) & (F.col("r") == F.col("a")), F.col("right"))))
    covered = cuts.where("length > 2").select(F.explode(inside).alias("key")).distinct()
    scored = (phrases.join(weakest, "key").join(covered, "key", "left_anti")
              .select("lang", "phrase", "a", "w.l", "w.r", "w.n", F.col("w.score").cast("long").alias("score")))
    best = top_k_per_group(scored, top, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()])
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, shards: int = 3,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at spaces and tabs; A-Z count as lower case.  A phrase has 2 to
    ``longest`` words of one piece and occurs ``a`` times, ``min_count`` at least;
    overlapping occurrences count.  Cut in two, with ``l`` and ``r`` occurrences
    of the parts among ``n`` words of the language, it scores
    ``1000 * a * n / (l * r)``, rounded down; the cut with the lowest score counts,
    of several the first.  A phrase that never occurs outside one longer phrase is
    left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``.  Equal scores go by ``a``, then by phrase.  A null language is
    ``und``; null and empty texts have no words.  Repeated rows all count.

    ``shards`` is how many parts the texts are scanned in: with more of them,
    longer phrases are taken up earlier, in more and shorter scans.
    """
    spark = docs.sparkSession
    folder = scratch_lake(spark, "phrases").root
    (docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
     .mapInArrow(_blocks(shards), "shard int, lang string, n_words long, ids binary, words array<string>")
     .write.option("compression", "zstd").parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # Every scan shuffles the counts of several: those files go when a query has ended, not when the driver collects garbage.
    with _shuffles_removed(spark), _short_reads(spark):
        counts, frequent = _count_phrases(blocks, folder, longest, min_count, shards)
    words = counts.where("before = 0").select("key", "n").join(_frequent_words(blocks, frequent), "key")
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    # A phrase is spelled from the phrase before its last word, one length after the other.
    last = words.select(F.col("key").alias("last"), "word")
    known = words.select("key", "lang", F.col("word").alias("phrase"), F.array("key").alias("words"))
    for n in range(2, longest + 1):
        known = (counts.where("before <> 0").join(known.withColumnRenamed("key", "before"), "before").join(last, "last")
                 .select("key", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("words", F.array("last")).alias("words"), F.col("n").alias("a")))
        known.write.mode("append").parquet(f"{folder}/phrases/length={n}")
        known = spark.read.parquet(f"{folder}/phrases/length={n}")
    return _ranked(spark.read.parquet(f"{folder}/phrases"), counts, blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), top)
