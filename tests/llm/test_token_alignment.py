"""Token alignment against whole texts encoded and cut one by one."""

import hashlib

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakebatch.llm import token_alignment
from lakebatch.llm.csr import Csr
from lakebatch.llm.queries import tokenizer_file
from lakebatch.llm.token_alignment import align_tokens, byte_level_alphabet

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ODD = ["", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b", "end.\n\n\nNext", "x\r\ny\tz", "<|endoftext|> <s> </s> <unk> <0x0A>", "it's ½ ① 漢字 😀👩‍👩‍👧 é",
       "▁ under", "a▁b c", "　wide no em", "\x00 \x1f \x7f", "ééé" * 50, "!!!??? ... ,,, ''' n't", "A" * 3000, "word " * 500, "﻿bom ​ zero", "don't  we 'll'd"]


def in_full(docs):
    """Every text encoded whole; links between all tokens of a group."""
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    alphabet, found, counts = byte_level_alphabet(), {}, Counter()
    for doc, text in docs:
        found[doc] = []
        if text:
            encoded = a.encode(f" {text}", add_special_tokens=False)
            left = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
            right = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
                     for i in b.encode(text) for p in [b.id_to_piece(i)]]
            if b"".join(t for _, t in left) == b"".join(t for _, t in right) == f" {text}".encode():
                groups, x, y, size = [], [], [], 0
                left, right = left[::-1], right[::-1]
                while left or right:
                    side, ids, step = (left, x, 1) if size <= 0 and left else (right, y, -1)
                    token = side.pop()
                    ids.append(token[0])
                    size += step * len(token[1])
                    if size == 0:
                        groups.append((x, y))
                        x, y = [], []
                found[doc] = groups
        counts.update({(i, j) for x, y in found[doc] for i in x for j in y})
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    out = []
    for doc, groups in found.items():
        links = [(i, j) for x, y in groups for i in x for j in y]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((doc, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                    sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out)


def aligned(docs):
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


@pytest.mark.parametrize("at_once", [2_000_000, 40])
def test_equals_whole_texts(spark, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    rnd = random.Random(3)
    pool = ["the", "The", "schöne", "naïve,", "3.14", "foo_bar", "(x)", "\n", " ", "\t", "—", "Zürich's", "¿qué?", "e-mail", "…", "ß", "<s>", "🙂"]
    texts = [None, *ODD, *("".join(rnd.choice(pool) + rnd.choice([" ", " ", " ", "", "\n"]) for _ in range(rnd.randint(1, 60))) for _ in range(60 if at_once > 40 else 5))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_a int, row string").repartition(3)
    assert sorted(tuple(r) for r in aligned(docs).select(*COLUMNS).collect()) == in_full(rows)


def test_given_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(tuple(r) for r in aligned(docs).select(*COLUMNS).collect()) == in_full(rows)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in aligned(docs).collect()) == [(0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert aligned(docs.limit(0)).count() == 0


def test_product_of_sparse_matrices():
    rnd = np.random.default_rng(1)
    for _ in range(20):
        x, y = rnd.random((7, 9)) < 0.3, rnd.random((9, 5)) < 0.3
        sparse = lambda m: Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1])
        for got, want in ((sparse(x).times(sparse(y)), (x.astype(int) @ y) > 0), (sparse(x).transposed(), x.T)):
            full = np.zeros(want.shape, bool)
            full[got.rows(), got.columns] = True
            assert (full == want).all() and len(got.columns) == want.sum()
