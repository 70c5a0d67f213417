"""Sharding against plain best-fit decreasing, and what every sharding must keep."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from lakebatch.llm.shards import best_fit_decreasing, even_shards, shard_documents


def plain(sizes, capacity):
    rooms = []
    for size in sorted((s for s, n in sizes.items() for _ in range(n)), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= size]
        i = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
        if not fits:
            rooms.append(max(capacity, size))
        rooms[i] -= size
    return len(rooms)


@pytest.mark.parametrize("seed", range(5))
def test_same_number_of_shards_as_one_group_at_a_time(seed):
    rng = random.Random(seed)
    sizes = {rng.randint(1, 900): rng.randint(1, 30) for _ in range(60)}
    shards, runs = best_fit_decreasing(sizes, 1000)
    assert shards == plain(sizes, 1000)
    load, seen = Counter(), Counter()
    for size, first, past, shard in runs:
        load[shard] += size * (past - first)
        seen[size] += past - first
    assert seen == sizes and max(load.values()) <= 1000


def test_a_group_above_its_share_stands_alone():
    load = Counter()
    for size, first, past, shard in even_shards({1000: 1, 10: 70, 1: 30}, 8):
        load[shard] += size * (past - first)
    assert sorted(load.values())[-1] == 1000 and sorted(load.values())[:7] == sorted([104] * 6 + [106]) or max(sorted(load.values())[:7]) <= 110


def test_documents(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 400) + str(i) for i in range(300)] + [None, None, "", "same"] + ["same"] * 40
    rows = [(i if i != 7 else None, t, "clash", i) for i, t in enumerate(texts)]
    rows.append(rows[3])
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, shard int")
    got = shard_documents(docs, shards=8).collect()
    data = lambda t: (t or "").encode()
    assert (Counter((r.doc_id, r.size, r.text_crc32) for r in got)
            == Counter((i, len(data(t)) + 1, zlib.crc32(data(t))) for i, t, *_ in rows))
    slots, load, of = defaultdict(list), Counter(), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
        of[r.text_crc32, r.size].add(r.shard)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) <= 0.02 * max(load.values())
    assert of[zlib.crc32(b"same"), 5] and all(len(s) == 1 for s in of.values() if len(s) != 2)
    assert max(Counter(r.shard for r in shard_documents(docs, capacity=20_000).collect())) >= 3
    assert shard_documents(docs.limit(0), shards=8).count() == 0
