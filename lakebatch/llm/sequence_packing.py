"""Pack tokenized documents into fixed-length training sequences by bin completion.

What a packing costs depends only on how many pieces there are of each length,
and there are at most ``capacity`` lengths.  That small table, not the
documents, is what the search works on: it fills a sequence around the longest
piece left, and repeats each filling as often as the counts allow.  Spark then
deals the pieces of each length out to the places that the fillings have for it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.order import running_total
from lakebatch.llm.tokens import TextEncoder

#: Steps of the search for a better packing than the first; the best found counts.
SEARCH_STEPS = 5_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit-decreasing packing as ``(lengths in one sequence, how many such)``.

    Sequences with the same room left are filled alike, as a group.
    """
    capacity = len(counts) - 1
    room: dict[int, Counter] = {capacity: Counter()}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for space in range(length, capacity):
            for filling, n in list(room.get(space, {}).items()):
                if not left:
                    break
                each = min(space // length, left)
                used = min(n, left // each)
                room[space][filling] -= used
                if room[space][filling] == 0:
                    del room[space][filling]
                room.setdefault(space - each * length, Counter())[filling + (length,) * each] += used
                left -= used * each
            if not left:
                break
        each = capacity // length
        for size, n in ((each, left // each), (left % each, 1)):
            if size and n:
                room.setdefault(capacity - size * length, Counter())[(length,) * size] += n
    return [(filling, n) for group in room.values() for filling, n in group.items()]


def completions(counts: np.ndarray, space: int, waste: int) -> Iterator[tuple[int, ...]]:
    """Undominated sets of lengths that fill ``space`` up to at most ``waste``, the least waste first.

    A filling is dominated if lengths in it could be replaced by one available
    length of the same sum.  Space for more than three pieces is first filled
    with the longest ones.
    """
    left = counts.copy()
    taken: list[int] = []
    some = np.flatnonzero(left)
    while len(some) and space > 3 * some[-1]:
        n = min(int(left[some[-1]]), (space - 2 * int(some[-1])) // int(some[-1]))
        taken += [int(some[-1])] * n
        space -= n * int(some[-1])
        left[some[-1]] -= n
        some = np.flatnonzero(left)
    for target in range(space, max(space - waste, 0) - 1, -1):
        if target == 0:
            yield tuple(taken)
            return
        if target < len(left) and left[target]:
            yield (*taken, target)
            continue
        fits = some[some <= target]
        a = fits[(fits * 2 >= target)][::-1]
        b = target - a
        pairs = a[(b > 0) & (left[b] > (a == b))]
        for x in pairs:
            yield (*taken, int(x), target - int(x))
        if len(pairs):
            continue
        for x in fits[::-1]:
            rest = target - int(x)
            b = some[(some <= min(x, rest)) & (some * 2 >= rest)]
            c = rest - b
            need = 1 + (b == x) + (c == b) + 0
            ok = (c > 0) & (left[b] > (b == x)) & (left[c] >= need * (c == b) + (c != b))
            for y in b[ok][::-1]:
                yield (*taken, int(x), int(y), rest - int(y))


def pack_lengths(counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Fillings that hold ``counts[n]`` pieces of each length ``n``, in few sequences.

    Best-fit decreasing gives the first solution.  A depth-first search then
    completes the sequence of the longest piece left, in every undominated way
    if need be, and gives up a branch once its waste rules out a better total.
    It ends when no fewer sequences are possible, or after ``steps``.
    """
    capacity = len(counts) - 1
    total = int((counts * np.arange(capacity + 1)).sum())
    best = best_fit(counts)
    most, least = sum(n for _, n in best), -(-total // capacity)
    # Each entry: counts left, sequences so far, waste so far, the way here, ways on.
    path: list = []

    def ways(left: np.ndarray, waste: int):
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        spare = (most - 1) * capacity - total - waste
        return (((longest, *x)) for x in completions(rest, capacity - longest, min(spare, capacity))) if spare >= 0 else iter(())

    if total and most > least:
        path.append((counts, 0, 0, None, ways(counts, 0)))
    while path and most > least and steps > 0:
        steps -= 1
        left, used, waste, _, on = path[-1]
        filling = next(on, None)
        if filling is None:
            path.pop()
            continue
        each = Counter(filling)
        empty = capacity - sum(filling)
        n = min(int(left[x]) // k for x, k in each.items())
        spare = (most - 1) * capacity - total - waste
        if empty:
            n = min(n, spare // empty)
        if n < 1:
            continue
        left = left.copy()
        for x, k in each.items():
            left[x] -= n * k
        used, waste = used + n, waste + n * empty
        if left.any():
            path.append((left, used, waste, (filling, n), ways(left, waste)))
        elif used < most:
            best, most = [step for *_, step, _ in path if step] + [(filling, n)], used
    return best


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The pieces of at most ``capacity`` token ids of each document, ``end_id`` appended."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder.load(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                rows += [(i, k, k * capacity, len(part) // 4, zlib.crc32(part)) for k, at in
                         enumerate(range(0, len(ids), 4 * capacity)) if (part := ids[at:at + 4 * capacity])]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(run, PIECES)


def _places(fillings: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Runs of places for equal lengths: first ``length, rank`` as one key, places in each sequence, first sequence, offsets."""
    taken: Counter = Counter()
    runs, sequence = [], 0
    for filling, n in fillings:
        at: dict[int, list[int]] = {}
        offset = 0
        for length in filling:
            at.setdefault(length, []).append(offset)
            offset += length
        for length, offsets in at.items():
            runs.append(((length << 44) + taken[length], len(offsets), sequence, offsets))
            taken[length] += n * len(offsets)
        sequence += n
    runs.sort()
    starts = np.cumsum([0, *(r[1] for r in runs)])
    return (np.array([r[0] for r in runs], np.int64), np.array([r[1] for r in runs], np.int64),
            np.array([r[2] for r in runs], np.int64), starts,
            np.array([x for r in runs for x in r[3]], np.int64))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place each piece of each document in a training sequence of ``capacity`` ids.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    open.  Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` are cut.  A null or empty text is
    one piece that holds the end id alone; repeated rows and null ids are
    packed like any other row.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = cut_documents(rows, tokenizer, capacity, end_id).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    # At most ``capacity`` rows, however many documents there are.
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    first, each, sequence, starts, offsets = _places(pack_lengths(counts), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch.column("length").to_numpy() << 44) + batch.column("_rank").to_numpy()
            run = np.searchsorted(first, key, side="right") - 1
            turn, seat = np.divmod(key - first[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[run] + turn), pa.array(offsets[starts[run] + seat])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = running_total(pieces, ["length"], F.xxhash64("doc_id", "piece"), ["doc_id", "piece"], F.lit(1), "_rank")
    return (ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "_rank")
            .mapInArrow(place, PIECES + ", sequence_id long, offset long"))
