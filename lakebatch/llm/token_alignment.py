"""Which tokens of two tokenizers stand for the same bytes.

Each tokenizer gives a matrix of tokens by the bytes they cover.  The product of
one with the other's transpose links tokens that overlap.  Where no link reaches
across a boundary, both tokenizers cut the text; between such cuts lie groups, and
the product of the matrices of tokens by groups links all tokens of a group.

Neither tokenizer joins characters across a single space between two words, so a
text is aligned word by word, and a word that was met before isn't aligned again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakebatch.llm.csr import Csr
from lakebatch.llm.memory import remember_in
from lakebatch.llm.tokens import TextEncoder
from lakebatch.sources import scratch_lake

#: Words remembered by one Python worker, some 500 bytes each, and the longest of them in characters.
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 60
#: Linked pairs of token ids whose counts are sent to every task at once, 17 bytes each.
PAIRS_AT_ONCE = 2_000_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>\Z")
_LOADED: dict[tuple[str, str], Aligner] = {}


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that byte-level tokenizers write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[Csr, np.ndarray, np.ndarray]:
    """Links between the tokens of groups, and the group of each A and B token.

    The sizes are the tokens' bytes, in order; both must cover the same bytes.
    """
    overlap = Csr.runs(a_sizes).times(Csr.runs(b_sizes).transposed())
    first, last = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
    a_group = np.cumsum(np.concatenate([[False], first[1:] > last[:-1]])[:len(first)])
    b_group = np.zeros(len(b_sizes), np.int64)
    b_group[overlap.columns] = a_group[overlap.rows()]
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    return Csr.labels(a_group, groups).times(Csr.labels(b_group, groups).transposed()), a_group, b_group


class Aligner:
    """Aligns the words of texts; a worker keeps one for each pair of tokenizers."""

    def __init__(self, a_file: str, b_file: str):
        self.a, self.b = TextEncoder(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.tokenizer.encode_special_tokens = True
        alphabet, vocabulary = byte_level_alphabet(), self.a.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.match(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        #: For each word: linked id pairs, groups as text, numbers of A and B tokens; None if a tokenizer changes its bytes.
        self.known: dict[str, tuple[bytes, bytes, int, int] | None] = {}

    @staticmethod
    def load(a_file: str, b_file: str) -> Aligner:
        if (a_file, b_file) not in _LOADED:
            _LOADED[a_file, b_file] = Aligner(a_file, b_file)
        return _LOADED[a_file, b_file]

    def learn(self, words: list[str]) -> dict[str, tuple[bytes, bytes, int, int] | None]:
        """Align words, each with a space before it."""
        if not words:
            return {}
        spaced = [f" {word}" for word in words]
        data = list(map(str.encode, spaced))
        a_parts, b_parts = list(map(self.a.ids_of_part, spaced)), self.b.encode(words, num_threads=1)
        a = np.frombuffer(b"".join(a_parts), "<u4").astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_parts), np.int64)
        # Tokens before each word, and past the last.
        a_at, b_at, size = (np.concatenate([[0], np.cumsum(np.fromiter(map(len, x), np.int64))]) for x in (a_parts, b_parts, data))
        a_at //= 4
        whole = b"".join(data)
        for ids, at, sizes, spelled in ((a, a_at, self.a_sizes, self.a_bytes), (b, b_at, self.b_sizes, self.b_bytes)):
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])[at]
            if (ends != size).any() or b"".join(map(spelled.__getitem__, ids.tolist())) != whole:
                kept = [word for word, x, y, z in zip(words, a_parts, b_parts, data, strict=True)
                        if z == b"".join(map(self.b_bytes.__getitem__, y)) == b"".join(self.a_bytes[i] for i in np.frombuffer(x, "<u4"))]
                return dict.fromkeys(words) | self.learn(kept)
        links, a_group, b_group = align(self.a_sizes[a], self.b_sizes[b])
        pairs = (a[links.rows()] << 32 | b[links.columns]).tobytes()
        x, y = list(map(str, a.tolist())), list(map(str, b.tolist()))
        x_at, y_at = (np.searchsorted(g, np.arange(a_group[-1] + 2)).tolist() for g in (a_group, b_group))
        groups = [f"{x[i]}|{y[j]}" if i + 1 == k and j + 1 == m else f"{','.join(x[i:k])}|{','.join(y[j:m])}"
                  for i, k, j, m in zip(x_at, x_at[1:], y_at, y_at[1:], strict=False)]
        group_at, pair_at = np.append(a_group, len(groups))[a_at].tolist(), (8 * links.starts[a_at]).tolist()
        return {word: (pairs[i:k], ";".join(groups[g:h]).encode(), n, m) for word, i, k, g, h, n, m in zip(
            words, pair_at, pair_at[1:], group_at, group_at[1:], np.diff(a_at).tolist(), np.diff(b_at).tolist(), strict=False)}

    def texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, bytes, bytes]]:
        """For each text: A tokens, B tokens, groups, links, hash of the groups, and its linked pairs with how often each is."""
        remember_in(self.known, self.a.known)
        for i in range(0, len(texts), 200):
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            if len(self.a.known) > KNOWN_WORDS // 2:
                self.a.known.clear()
            cut = [_BETWEEN_WORDS.split(text) if text else [] for text in texts[i:i + 200]]
            new = self.learn(list(set(chain.from_iterable(cut)).difference(self.known)))
            self.known.update((word, found) for word, found in new.items() if len(word) <= LONGEST_KNOWN)
            new = {word: found for word, found in new.items() if len(word) > LONGEST_KNOWN}
            for words in cut:
                found = [new[w] if w in new else self.known[w] for w in words] if new else [self.known[w] for w in words]
                if not found or None in found:
                    yield 0, 0, 0, 0, "", b"", b""
                    continue
                groups = b";".join(map(itemgetter(1), found))
                linked = np.frombuffer(b"".join(map(itemgetter(0), found)), np.int64)
                pairs, times = np.unique(linked, return_counts=True)
                yield (sum(map(itemgetter(2), found)), sum(map(itemgetter(3), found)), groups.count(b";") + 1, len(linked),
                       hashlib.sha256(groups).hexdigest(), pairs.tobytes(), times.astype("<u4").tobytes())


def _aligned(a_file: str, b_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.load(a_file, b_file)
        types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
        names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                rows = zip(*aligner.texts(part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(rows, types, strict=True))], ["doc_id", *names])

    return run


def _documents_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each pair, summed over some millions of entries before they are passed on."""
    waiting, n = [], 0

    def counted() -> pa.RecordBatch:
        pairs, docs = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    for batch in batches:
        for pairs in batch.column(0):
            waiting.append(np.frombuffer(pairs.as_buffer(), np.int64))
            n += len(waiting[-1])
            if n > 4_000_000:
                yield counted()
                waiting, n = [], 0
    if waiting:
        yield counted()


def _weighed(counts):
    """Sums over the links of each document whose pair is in ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = counts.value
        for batch in batches:
            sums = []
            for mine, times in zip(batch.column("pairs"), batch.column("times"), strict=True):
                mine, times = np.frombuffer(mine.as_buffer(), np.int64), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
                at = np.searchsorted(pairs[:-1], mine)
                times = np.where(pairs[at] == mine, times, 0)
                sums.append((int(times @ best[at]), int(times @ docs[at])))
            columns = [pa.array(c, pa.int64()) for c in (list(zip(*sums, strict=True)) or [(), ()])]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", "n_best", "count_sum"])

    return run


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over each text and weigh the links by the whole collection.

    ``byte_tokenizer`` (A) is a byte-level file of the tokenizers library,
    ``piece_model`` (B) a sentencepiece model.  Both read the text with a space
    before it, special tokens as plain text.  Where tokens of both end together, a
    group ends; all A and B tokens of a group are linked.

    Returns one row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``n_best`` (links to the B token that the A token is
    linked with in most documents, ties included), ``count_sum`` (over the links,
    the documents that hold the same pair linked), ``groups_sha256`` (of the groups
    written as ``a1,a2|b1;a3|b2,b3``) and ``pairs`` with ``times``: the linked ids
    as ``a << 32 | b``, and how often each pair is linked, as binary arrays.

    Null and empty texts have no tokens, nor has a text whose bytes a tokenizer
    changes; their numbers are 0 and their hash is empty.

    The pairs' counts are sent to the tasks ``PAIRS_AT_ONCE`` at a time, so no task
    holds more of them, however many there are.
    """
    spark, folder = docs.sparkSession, scratch_lake(docs.sparkSession, "alignment").root
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(_aligned(byte_tokenizer, piece_model), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary")
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/documents"))
    aligned = spark.read.parquet(f"{folder}/documents")
    most = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    (aligned.select("pairs").mapInArrow(_documents_per_pair, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
     .withColumn("best", (F.col("docs") == most).cast("tinyint")).write.parquet(f"{folder}/pairs"))
    counts = spark.read.parquet(f"{folder}/pairs")
    slices = counts.count() // PAIRS_AT_ONCE + 1
    for i in range(slices):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).toArrow().sort_by("pair")
        pairs, found, best = (np.append(rows[c].to_numpy(), 0) for c in ("pair", "docs", "best"))
        shared = spark.sparkContext.broadcast((np.where(np.arange(len(pairs)) < len(pairs) - 1, pairs, -1), found, best))
        (aligned.select("row", "pairs", "times").mapInArrow(_weighed(shared), "row long, n_best long, count_sum long")
         .write.parquet(f"{folder}/sums/slice={i}"))
        shared.destroy()
    sums = spark.read.parquet(f"{folder}/sums").groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "pairs", "times")
