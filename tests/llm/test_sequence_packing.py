"""Sequence packing: search quality on known inputs and exact round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakebatch.llm.sequence_packing import best_fit, pack_documents, pack_lengths

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held(fillings, capacity):
    counts = np.zeros(capacity + 1, np.int64)
    for filling, n in fillings:
        assert 0 < sum(filling) <= capacity and n > 0
        for length in filling:
            counts[length] += n
    return counts


@pytest.mark.parametrize("seed", range(6))
def test_packing_holds_all_and_is_no_worse_than_best_fit(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(20, 400))
    counts = np.zeros(capacity + 1, np.int64)
    lengths = rng.integers(1, capacity + 1, 30)
    counts[lengths] = rng.integers(1, 200, 30)
    packed = pack_lengths(counts, steps=500)
    assert (held(packed, capacity) == counts).all()
    assert (held(best_fit(counts), capacity) == counts).all()
    assert sum(n for _, n in packed) <= sum(n for _, n in best_fit(counts))


def test_search_beats_best_fit():
    # Best fit puts 6 and 4 apart: (6,3) (6,3) (4,4,2) (2,2,2); three full sequences of 10 and a rest exist.
    counts = np.zeros(11, np.int64)
    for length in (5, 5, 4, 4, 3, 3, 3, 3):
        counts[length] += 1
    assert sum(n for _, n in pack_lengths(counts)) == 3


def test_pieces_round_trip(spark):
    texts = [None, "", " ", "One two three.", "naïve  café\n\nx", "word " * 700, "a b " * 64, "One two three."]
    rows = [(i if i else None, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, length int")
    got = pack_documents(docs, TOKENIZER, capacity=128).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want = [(k, at, len(ids[at:at + 128]), zlib.crc32(np.array(ids[at:at + 128], "<u4").tobytes()))
                for k, at in enumerate(range(0, len(ids), 128))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i]) == want
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
