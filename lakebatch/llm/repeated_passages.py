"""Passages that repeat within a collection, by hashes of all their windows.

A passage repeats if a window of ``min_words`` words does.  To compare every
window of a collection would take a row for each word, so the text itself
selects places to look at first: the minimum of a hash over ``WINDOW`` places.
Copies of a window select the same place, so only windows whose selected place
has a hash that occurs twice can repeat, and these are compared as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.shingles import text_bytes, word_hashes
from lakebatch.sources import stored

#: Places among which one is selected.
WINDOW = 15
#: Words to work on at once, so that their arrays stay in the processor's cache.
_AT_ONCE = 20_000

_ODD = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_ODD, pow(_ODD, -1, 2**64))):
            factors = np.full(2 * n, base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS


def _windows(texts: list[np.ndarray], min_words: int) -> tuple[np.ndarray, ...]:
    """For the windows of all texts: text, place, hash, hash at the selected place, ``run`` and ``more``.

    Where fewer than ``WINDOW`` words repeat over and over, the same few windows
    come again and again.  Only the first of each is returned; ``run`` counts
    all windows of such a run and ``more`` those left out.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    words = np.concatenate([*texts, np.zeros(min_words, np.uint64)])
    up, down = _powers(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])
    keys, hashes = ((sums[n:] - sums[:-n]) * down[:len(words) - n + 1] for n in (min_words - WINDOW + 1, min_words))
    order = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    order ^= order >> np.uint64(32)
    n = len(hashes)
    least, chosen = order[:n].copy(), keys[:n].copy()
    for i in range(1, WINDOW):
        less = order[i:i + n] < least
        np.copyto(least, order[i:i + n], where=less)
        np.copyto(chosen, keys[i:i + n], where=less)
    period = np.zeros(n, np.int64)
    for i in range(WINDOW - 1, 0, -1):
        again = keys[i:] == keys[:-i]
        if again.any():
            period[again[:n] & again[WINDOW - 1 - i:][:n]] = i
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) - starts[text]
    used = place <= sizes[text] - min_words
    text, place, period = text[used], place[used], np.where(used, period[:len(used)], 0)
    run, more = np.zeros((2, len(used)), np.int64)
    if period.any():
        left_out = np.zeros(len(used), bool)
        for a, b in np.flatnonzero(np.diff(np.concatenate([[0], period > 0, [0]]))).reshape(-1, 2):
            run[a:b], more[a:b] = b - a, max(b - a - period[a], 0)
            left_out[a + period[a]:b] = True
        seen = ~left_out[used]
        text, place, used = text[seen], place[seen], used & ~left_out
    return text, place, hashes[:len(used)][used], chosen[:len(used)][used], run[used], more[used]


def _read(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The :func:`_windows` of some rows at a time, with ``doc`` for the text."""
    docs, texts, first, n = batch.column(0).to_numpy(), [], 0, 0
    for i, text in enumerate(text_bytes(batch.column(1)), 1):
        texts.append(word_hashes(text, lower=False))
        n += len(texts[-1])
        if n >= _AT_ONCE or i == len(docs):
            text, *found = _windows(texts, min_words)
            yield docs[first:i][text], *found
            texts, first, n = [], i, 0


def _selected(min_words: int):
    """Hash at each place that a text selects."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, place, _, key, _, _ in _read(batch, min_words):
                new = (place == 0) | (key != np.roll(key, 1))
                yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)), pa.array(doc[new])], ["key", "doc"])

    return run


def _candidates(min_words: int):
    """Windows whose selected place has one of the hashes ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.unique(batch.column(2).flatten().to_numpy())
            for doc, place, window, key, runs, more in _read(batch, min_words):
                key = key.view(np.int64)
                found = keys[np.searchsorted(keys[:-1], key)] == key
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[found]) for x in (window.view(np.int64), doc, place, runs, more)], ["window", "doc", "at", "run", "more"])

    return run


def _joined(spans: pa.ListArray) -> list[list[dict]]:
    """The spans of each row, those that overlap or touch as one."""
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    first, past, kept = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.flatten().flatten())
    base = (2 * row + kept) << 32
    order = np.argsort(base + first)
    start, end = (base + first)[order], np.maximum.accumulate((base + past)[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])) if len(start) else order
    out: list[list[dict]] = [[] for _ in range(len(spans))]
    for a, b in zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist() if len(new) else [], strict=True):
        out[a >> 33].append({"first_word": a & 0xFFFFFFFF, "past_word": b & 0xFFFFFFFF, "kept": bool(a >> 32 & 1)})
    return out


def _merge(spans: list[dict]) -> list[tuple[int, int, bool]]:
    """Disjoint spans of a document: copies of earlier text, and what else of it repeats."""
    out: list[tuple[int, int, bool]] = []
    for kept in (False, True):
        free: list[list[int]] = []
        for a, b in sorted((s["first_word"], s["past_word"]) for s in spans if s["kept"] == kept):
            if free and a <= free[-1][1]:
                free[-1][1] = max(free[-1][1], b)
            else:
                free.append([a, b])
        if kept:
            for x, y, _ in list(out):
                free = [p for a, b in free for p in ([a, min(b, x)], [max(a, y), b]) if p[0] < p[1]]
        out += [(a, b, kept) for a, b in free]
    return sorted(out)


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of words, at least ``min_words`` long, that occur more than once.

    Returns ``doc_id``, ``first_word``, ``past_word`` (words counted from 0) and
    ``kept``: false for what also stands in an earlier place, by document id and
    word, and true for the earliest.  A kept span can be shorter than
    ``min_words`` where it borders on a copy.

    Where fewer than ``WINDOW`` words repeat over and over, the longest such run
    goes before the earliest, and a run is no repeat of itself.  Texts without so
    many words, null texts and rows with a null id have no spans.  Rows that
    repeat an id are one document.
    """
    if min_words < 2 * WINDOW:
        raise ValueError(f"min_words must be at least {2 * WINDOW}")
    rows = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
            .where("doc IS NOT NULL AND text IS NOT NULL"))
    selected = stored(rows.mapInArrow(_selected(min_words), "key long, doc long"), "selected")
    shared = selected.groupBy("key").count().where("count > 1").select("key")
    keys = selected.join(shared, "key").groupBy("doc").agg(F.collect_set("key").alias("keys"))
    windows = (stored(rows.join(keys, "doc").select("doc", "text", "keys")
                      .mapInArrow(_candidates(min_words), "window long, doc long, at long, run long, more long"), "windows")
               .select("window", "more", F.struct((-F.col("run")).alias("run"), "doc", "at").alias("place")))
    first = windows.groupBy("window").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    spans = (windows.join(first, "window")
             .select("place.doc", F.col("place.at").alias("first_word"),
                     (F.col("place.at") + F.lit(min_words) + F.col("more")).alias("past_word"),
                     (F.col("place") == F.col("first")).alias("kept"))
             .groupBy("doc").agg(F.collect_list(F.struct("first_word", "past_word", "kept")).alias("spans")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *span) for doc, spans in zip(batch.column(0).to_pylist(), _joined(batch.column(1)), strict=True) for span in _merge(spans)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "first_word", "past_word", "kept"])

    return spans.mapInArrow(merge, "doc_id long, first_word long, past_word long, kept boolean")


def cut_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all but one occurrence of each repeated passage cut out of the texts.

    All columns stay; rows whose whole text repeated elsewhere go.
    """
    copies = (repeated_passages(docs, min_words, id_col, text_col).where("NOT kept").groupBy("doc_id")
              .agg(F.collect_list(F.struct("first_word", "past_word")).alias("_copies"))
              .withColumnRenamed("doc_id", "_copied"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        out = texts.copy()
        for i, found in enumerate(spans):
            if found is not None and texts.iloc[i] is not None:
                data, end, left = texts.iloc[i].encode(), 0, []
                words = [m.span() for m in _WORD.finditer(data)]
                for span in sorted((s["first_word"], s["past_word"]) for s in found):
                    if span[0] < len(words):
                        left.append(data[end:words[span[0]][0]])
                        end = words[min(span[1], len(words)) - 1][1]
                left = b"".join([*left, data[end:]]).decode()
                out.iloc[i] = left if left.strip() else None
        return out

    joined = docs.join(copies, docs[id_col] == copies["_copied"], "left")
    text = F.when(F.col("_copies").isNull(), F.col(text_col)).otherwise(cut(F.col(text_col), F.col("_copies")))
    return (joined.withColumn(text_col, text).where(F.col("_copies").isNull() | F.col(text_col).isNotNull())
            .select(*docs.columns))
