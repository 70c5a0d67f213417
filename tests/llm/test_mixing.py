"""Source mixing: targets met, every document used, blocks in proportion."""

import math
from collections import Counter, defaultdict

import pytest

from lakebatch.llm.mixing import mix_sources, mixing_exponent, repeat_for_mix

SIZES = {"web": 800, "books": 150, None: 50}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(f"{s}{i}", s, "w " * 10) for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame([(i, s, t, 1) for i, (_, s, t) in enumerate(rows)], "doc_id long, source string, text string, block int")


def test_exponents_meet_their_targets(spark):
    sizes = spark.createDataFrame([(float(n),) for n in SIZES.values()], "words double")
    a = mixing_exponent(sizes, max_repeats=2.0)
    assert 1.99 < (800 / 50) ** (1 - a) <= 2.0001
    a = mixing_exponent(sizes, entropy=0.9)
    weights = [n**a for n in SIZES.values()]
    share = -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights) / math.log(3)
    assert 0.9 <= share < 0.901


def test_every_document_is_used_and_blocks_hold_each_source_in_its_weight(docs):
    used = mix_sources(docs, max_repeats=3.0, block_words=2000).collect()
    times = defaultdict(Counter)
    for r in used:
        times[r.source][r.doc_id] += 1
    assert {s: len(c) for s, c in times.items()} == SIZES
    for source, n in SIZES.items():
        uses = (800 / n) ** (math.log(3) / math.log(16))
        assert abs(sum(times[source].values()) / n - uses) < 0.03 and set(times[source].values()) <= {int(uses), math.ceil(uses)}
    blocks = defaultdict(list)
    for r in used:
        blocks[r.block].append(r)
    for rows in blocks.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r.source == "web" for r in rows) - 800 / len(blocks)) < 3


def test_repeated_rows_keep_their_columns(docs):
    out = repeat_for_mix(docs.union(docs.limit(1)), max_repeats=2.0)
    assert out.columns == docs.columns
    assert out.select("doc_id").distinct().count() == 1000 and out.count() > 1100
    assert repeat_for_mix(docs.limit(0), max_repeats=2.0).count() == 0
