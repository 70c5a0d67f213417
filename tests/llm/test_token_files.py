"""Token id files: exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakebatch.llm.token_files import pack_block, read_token_files, unpack_block, write_token_files
from lakebatch.llm.tokens import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [
    [0], [7] * 1000, [2**32 - 1, 0, 5], list(range(1024)), [50256, *[3] * 50, 2**31], [2**32 - 1] * 9])
def test_blocks_round_trip(ids):
    assert unpack_block(pack_block(np.array(ids, "<u4"))).tolist() == ids


def test_random_blocks_round_trip():
    rng = np.random.default_rng(3)
    for _ in range(200):
        ids = (rng.pareto(0.7, rng.integers(1, 1025)) * 50).clip(0, 2**32 - 1).astype("<u4")
        assert (unpack_block(pack_block(ids)) == ids).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_newlines_that_touch(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["end.\n\n\nNext one", "last line.\n\n", "\n\n", "a\nb\n", "one\n\ntwo\n\n\n\nthree, four\n\n\n"]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_white_space_and_words_met_again(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = np.random.default_rng(4)
    pieces = [" ", " ", " ", "\n", "\t", "\xa0", "word", "Été", "it's", "x1", ",", "...", "<|endoftext|>", "e\u0301", "日本", "\0"]
    texts = ["".join(rng.choice(pieces, n, p=[0.12] * 3 + [0.64 / 13] * 13)) for n in rng.integers(1, 12, 3000)]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want


def test_files_give_back_all_ids_in_order(spark, scratch):
    texts = [None, "", " two  spaces ", "It's a café.\n\nYes, 1,000!", "long words and more " * 3000, "same", "same"]
    rows = [(None if i == 5 else 90 - 7 * i, t, "clash", 1) for i, t in enumerate(texts)] + [(90, None, "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, start int").repartition(4)
    files = write_token_files(docs, f"file://{scratch}/ids", TOKENIZER)
    assert [r.start for r in files.collect()] == sorted(r.start for r in files.collect())
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    at = 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for r, (doc_id, text, *_) in zip(got, order, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (doc_id, at, len(ids) // 4, zlib.crc32(ids), ids)
        at += len(ids) // 4
    assert read_token_files(write_token_files(docs.limit(0), f"file://{scratch}/none", TOKENIZER)).count() == 0
