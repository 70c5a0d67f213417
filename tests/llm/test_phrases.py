"""Collocations against a count of every phrase, on made-up texts that are hard to count."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lakebatch.llm import memory, phrases
from lakebatch.llm.phrases import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted_in_full(rows, min_count, longest=5, top=2000):
    """Every phrase of every text, held in memory."""
    f, n = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        seen = f.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            seen.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in f.items():
        frequent = {p: a for p, a in seen.items() if a >= min_count and len(p) > 1}
        inside = {q for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (q := p[i:j]) != p and a >= seen[q]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts(seed, n):
    rnd = random.Random(seed)
    words = ["the", "a", "ÄB", "new", "york", "city", "\x1c", "\0", "hall", "x\xa0y", "é"] + [f"w{i}" for i in range(40)]
    idioms = ["New York City hall", "a a a a a a", "kick the old bucket now", "w1 w2 w3 w4 w5 w6"]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("de", "..."), ("und", "new york")]
    for _ in range(n):
        part = lambda: rnd.choice(idioms) if rnd.random() < 0.3 else " ".join(rnd.choices(words, [50 / (i + 1) for i in range(len(words))], k=rnd.randint(1, 9)))
        rows.append((rnd.choice(["en", "en", "de", None]), "".join(part() + rnd.choice([" ", ", ", "\n", "\t", "!?", "\r\n"]) for _ in range(rnd.randint(1, 12)))))
    return rows + rows[-20:] * 3


@pytest.mark.parametrize("seed,min_count,shards,top", [(1, 4, 3, 2000), (2, 12, 4, 7)])
def test_equals_a_full_count(spark, monkeypatch, seed, min_count, shards, top):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 50)
    rows = texts(seed, 300)
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(7)
    got = collocations(docs, min_count=min_count, shards=shards, top=top)
    assert got.columns == COLUMNS
    assert sorted(tuple(r) for r in got.collect()) == counted_in_full(rows, min_count, top=top)


def test_products_beyond_64_bits_are_exact(spark):
    counts = spark.createDataFrame([(1, 3_000_000_019), (2, 3_000_000_037), (3, 2_999_999_999)], "key long, n long")
    pair = spark.createDataFrame([(3, "en", "a b", [1, 2], 2_999_999_999, 2)], "key long, lang string, phrase string, words array<long>, a long, length int")
    totals = spark.createDataFrame([("en", 900_000_000_000_007)], "lang string, n long")
    got = phrases._ranked(pair, counts, totals, 10).collect()
    assert [r.score for r in got] == [1000 * 2_999_999_999 * 900_000_000_000_007 // (3_000_000_019 * 3_000_000_037)]


def test_empty_table_and_very_long_text(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    long = [("en", "one two three " * 40_000)]
    got = collocations(spark.createDataFrame(long, "lang string, text string"))
    assert sorted(tuple(r) for r in got.collect()) == counted_in_full(long, 100)


def test_words_are_forgotten_after_a_task(monkeypatch):
    monkeypatch.setattr(phrases, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = pa.RecordBatch.from_arrays([pa.array(["en", "de"]), pa.array(["some words", "ein Wort"])], ["lang", "text"])
    assert sum(block.num_rows for block in phrases._blocks(3)(iter([texts]))) == 2
    assert not any(memory._LAST)


def test_shuffles_are_removed_only_while_counting(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    with phrases._shuffles_removed(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) == before


def test_a_phrase_hash_gives_back_the_hash_before_its_last_word():
    before, last = np.random.default_rng(1).integers(1, 1 << 63, (2, 1000)).astype(np.uint64)
    assert (phrases.key_before(phrases.phrase_key(before, last), last) == before).all()
    assert not phrases.key_before(last, last).any()


def test_a_task_tells_each_word_once():
    blocks = pa.RecordBatch.from_pydict({"lang": ["en", "en", "de"], "words": [["a", "b"], ["b", "c"], ["b"]]})
    every = SimpleNamespace(value=SimpleNamespace(has=lambda keys: keys > 0))
    told = [(r["lang"], r["word"]) for out in phrases._spelled(every)(iter([blocks, blocks])) for r in out.to_pylist()]
    assert told == [("en", "a"), ("en", "b"), ("en", "c"), ("de", "b")]


def test_a_scan_hands_on_few_numbers_at_once(monkeypatch):
    monkeypatch.setattr(phrases, "COUNTED_AT_ONCE", 10_000)
    ids = np.random.default_rng(2).integers(1, 1 << 63, 200_000).astype(np.uint64)
    blocks = [pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary())], ["ids"]) for part in np.split(ids, 40)]
    none = SimpleNamespace(value=phrases.FrequentMap())
    counts = list(phrases._scan(5, True, none, None)(iter(blocks)))
    assert max(batch.nbytes for batch in counts) < 100_000
    keys = np.concatenate([phrases._joined(batch["keys"], np.uint64) for batch in counts])
    assert (np.sort(keys) == np.sort(ids)).all()


def test_rare_phrases_wait_until_all_shards_are_scanned():
    def mapped(*keys):
        frequent = phrases.FrequentMap()
        for shift in frequent.SHIFTS:
            at = frequent.place(np.array(keys, np.uint64), shift).astype(np.int64)
            np.bitwise_or.at(frequent.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        return SimpleNamespace(value=frequent)

    a, b, c, d = (int(k) for k in np.random.default_rng(3).integers(1, 1 << 63, 4))
    ids = np.array([a, b, 0, a, c, 0, a, c, 0, c, d, 0, a, a, 0], np.uint64)
    # When the shard was last scanned, only a was known; then came b, c and d, one in each scan.
    now, newer, older, old = mapped(a, b, c, d), mapped(a, b, c), mapped(a, b), mapped(a)
    block = pa.RecordBatch.from_arrays([pa.array([ids.tobytes()], pa.binary())], ["ids"])
    rows = [r for out in phrases._scan(2, False, now, old, [newer, older])(iter([block])) for r in out.to_pylist()]
    assert sum(len(r["keys"]) // 8 for r in rows) == 3 and all(r["longest"] for r in rows)
    rows = [r for out in phrases._scan(3, False, now, old, [newer, older])(iter([block])) for r in out.to_pylist()]
    assert sorted((r["age"], r["often"], len(r["keys"]) // 8) for r in rows) == [(0, False, 1), (1, True, 1), (2, False, 1)]
