"""Shards of near equal size by best-fit-decreasing bin packing.

Documents of equal text are a group that no shard boundary may cut.  Best fit
looks only at sizes, so groups of one size are interchangeable and are placed
together.  Sizes are rounded up to four significant digits, which leaves at most
9,000 of them for each power of ten: the table that the packing works on stays
small however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.order import running_total


class Capacities:
    """Open shards by room left: a balanced tree of two levels, its leaves of bounded length."""

    LEAF = 512

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.least: list[tuple[int, int]] = [(0, 0)]

    def add(self, room: int, shard: int) -> None:
        i = max(bisect_left(self.least, (room, shard)) - 1, 0)
        leaf = self.leaves[i]
        insort(leaf, (room, shard))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves.insert(i + 1, leaf[half:])
            self.least.insert(i + 1, leaf[half])
            del leaf[half:]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that still holds ``size``."""
        i = max(bisect_left(self.least, (size, -1)) - 1, 0)
        while i < len(self.leaves):
            leaf = self.leaves[i]
            at = bisect_left(leaf, (size, -1))
            if at < len(leaf):
                found = leaf.pop(at)
                if not leaf and i:
                    del self.leaves[i], self.least[i]
                return found
            i += 1
        return None


Placement = tuple[int, int, int, int]


def best_fit_decreasing(sizes: dict[int, int], capacity: int) -> tuple[int, list[Placement]]:
    """Shards needed, and runs ``(size, first rank, past the last, shard)`` of equal groups.

    ``sizes`` counts the groups of each size.  A group larger than ``capacity``
    gets a shard of its own.
    """
    shards, runs, open_ = 0, [], Capacities()
    for size in sorted(sizes, reverse=True):
        rank, n = 0, sizes[size]
        while rank < n:
            found = open_.take_tightest(size)
            if found is None:
                found = (max(capacity, size), shards)
                shards += 1
            room, shard = found
            fit = min(n - rank, room // size)
            runs.append((size, rank, rank + fit, shard))
            rank += fit
            open_.add(room - fit * size, shard)
    return shards, runs


def even_shards(sizes: dict[int, int], shards: int) -> list[Placement]:
    """Placements in exactly ``shards`` shards under the smallest capacity that allows it.

    A group above an even share takes a shard alone; the others share the rest.
    """
    left, alone = dict(sizes), []
    while left and shards - len(alone) > 1:
        size = max(left)
        if size * (shards - len(alone)) <= sum(s * n for s, n in left.items()):
            break
        alone.append((size, sizes[size] - left[size], sizes[size] - left[size] + 1, shards - 1 - len(alone)))
        left[size] -= 1
        if not left[size]:
            del left[size]
    if not left:
        return alone
    total, free = sum(s * n for s, n in left.items()), shards - len(alone)
    low, high = max(-(-total // free), max(left)) - 1, total
    while high - low > 1:
        middle = (low + high) // 2
        if best_fit_decreasing(left, middle)[0] <= free:
            high = middle
        else:
            low = middle
    moved = {size: sizes[size] - n for size, n in left.items()}
    return alone + [(s, a + moved[s], b + moved[s], shard) for s, a, b, shard in best_fit_decreasing(left, high)[1]]


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and place of each document.

    Give ``shards`` for that many of near equal size, or ``capacity`` for as few
    as hold that many bytes each.  A document's size is its text's UTF-8 bytes
    plus one.  Returns one row for each row of ``docs``: ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).

    Equal texts share a shard; null texts count as equal, with size 1 and the
    checksum of no bytes.  Repeated rows and null ids take slots like others.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("content"),
        F.col(text_col).isNull().alias("none")).checkpoint()
    step = F.pow(F.lit(10), F.greatest(F.floor(F.log10("bytes")) - 3, F.lit(0))).cast("long")
    groups = (rows.groupBy("content", "none").agg(F.sum("size").alias("bytes"))
              .withColumn("rounded", (F.ceil(F.col("bytes") / step) * step).cast("long")).checkpoint())
    sizes = {r.rounded: r["count"] for r in groups.groupBy("rounded").count().collect()}
    runs = even_shards(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)[1]
    plan = docs.sparkSession.createDataFrame(runs, "rounded long, first long, past long, shard int")
    placed = (running_total(groups, ["rounded"], F.xxhash64("content", "none"), ["content"], F.lit(1), "rank")
              .join(plan, "rounded").where("rank >= first AND rank < past").select("content", "none", "shard"))
    located = rows.join(placed, ["content", "none"]).drop("content", "none").checkpoint()
    return (running_total(located, ["shard"], F.xxhash64("doc_id", "text_crc32"), ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
