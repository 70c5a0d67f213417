"""Token id files: patched frame-of-reference blocks with an index.

A file holds the ids of consecutive documents as one stream, cut into blocks of
``BLOCK`` ids.  A block stores its smallest id, then every id's distance from it
in a fixed number of bits, wide enough for nine in ten of them; the high bits of
the others stand in an exception list.  All numbers are little-endian.

    block    least id u32, ids u32, bits u8, 0 u8, exceptions u16,
             packed low bits (padded to a byte),
             exception positions u16 each, exception high bits u32 each
    index    start of each block u64 each, then one past the last block u64,
             end of each document in ids u64 each, its document id i64 each
    tail     blocks u64, documents u64, start of the index u64, b"PFORIDS1"

The index lets a reader fetch any document or block without the ones before it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.tokens import TextEncoder

BLOCK = 1024
#: Share of a block's ids that the packed width must hold.
SHARE = 0.9
MAGIC = b"PFORIDS1"
_HEAD = struct.Struct("<IIBBH")
_TAIL = struct.Struct("<QQQ8s")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most 65,535 ids."""
    least = int(ids.min())
    far = (ids - np.uint32(least)).astype("<u4")
    widths = np.frexp(far.astype(np.float64))[1]
    bits = int(np.sort(widths)[int(SHARE * (len(ids) - 1))])
    over = np.flatnonzero(widths > bits)
    low = np.packbits(np.unpackbits(far.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits], bitorder="little")
    high = (far[over].astype(np.uint64) >> np.uint64(bits)).astype("<u4")
    return (_HEAD.pack(least, len(ids), bits, 0, len(over)) + low.tobytes()
            + over.astype("<u2").tobytes() + high.tobytes())


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of a block."""
    least, n, bits, _, over = _HEAD.unpack_from(data)
    size = -(-n * bits // 8)
    # Each id lies in the eight bytes that begin where its first bit is.
    low = np.frombuffer(data[_HEAD.size:_HEAD.size + size] + bytes(8), np.uint8)
    first = np.arange(0, n * bits, bits or 1, dtype=np.int64) if bits else np.zeros(n, np.int64)
    words = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))
    far = (words[first >> 3] >> (first & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)
    at = np.frombuffer(data, "<u2", over, _HEAD.size + size)
    high = np.frombuffer(data, "<u4", over, _HEAD.size + size + 2 * over)
    far[at] += high.astype(np.uint64) << np.uint64(bits)
    return (far + np.uint64(least)).astype("<u4")


class TokenFileWriter:
    """Writes one file; it appears under its name only once it is whole."""

    def __init__(self, path: str):
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.partial = f"{self.path}.{uuid.uuid4().hex}.partial"
        self.out = self.files.open_output_stream(self.partial)
        self.waiting, self.at, self.ids = b"", 0, 0
        self.blocks: list[int] = []
        self.ends: list[int] = []
        self.docs: list[int] = []

    def add(self, doc_ids: list[int], ids: list[bytes]) -> None:
        for piece in ids:
            self.ids += len(piece) // 4
            self.ends.append(self.ids)
        self.docs += doc_ids
        self._write(b"".join([self.waiting, *ids]), last=False)

    def _write(self, data: bytes, last: bool) -> None:
        values = np.frombuffer(data, "<u4")
        whole = len(values) if last else len(values) - len(values) % BLOCK
        for i in range(0, whole, BLOCK):
            block = pack_block(values[i:min(i + BLOCK, whole)])
            self.blocks.append(self.at)
            self.at += self.out.write(block)
        self.waiting = data[4 * whole:]

    def close(self) -> None:
        self._write(self.waiting, last=True)
        for part in (np.array([*self.blocks, self.at], "<u8"), np.array(self.ends, "<u8"), np.array(self.docs, "<i8")):
            self.out.write(part.tobytes())
        self.out.write(_TAIL.pack(len(self.blocks), len(self.docs), self.at, MAGIC))
        self.out.close()
        self.files.move(self.partial, self.path)


def read_token_file(path: str, blocks: int = 256) -> Iterator[tuple[int, int, bytes]]:
    """``(document id, ids before it in the file, its ids)`` in order, some blocks at a time."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as f:
        size = f.size()
        n, docs, index, magic = _TAIL.unpack(f.read_at(_TAIL.size, size - _TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token id file")
        raw = f.read_at(size - _TAIL.size - index, index)
        starts = np.frombuffer(raw, "<u8", n + 1)
        ends = np.frombuffer(raw, "<u8", docs, 8 * (n + 1)).tolist()
        names = np.frombuffer(raw, "<i8", docs, 8 * (n + 1 + docs)).tolist()
        held, begin, doc = b"", 0, 0
        for i in range(0, n, blocks):
            at = starts[i:i + blocks + 1].astype(np.int64)
            data = f.read_at(int(at[-1] - at[0]), int(at[0]))
            cuts = (at - at[0]).tolist()
            held = b"".join([held, *(unpack_block(data[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False))])
            used = 0
            while doc < docs and used + 4 * (ends[doc] - begin) <= len(held):
                size = 4 * (ends[doc] - begin)
                yield names[doc], begin, held[used:used + size]
                used, begin, doc = used + size, ends[doc], doc + 1
            held = held[used:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents under ``folder`` in ascending id order.

    ``folder`` must be new and reachable from every executor; ``tokenizer`` is a
    file of the tokenizers library.  Each text is followed by ``end_id``.
    Returns one row per file: ``path``, ``docs``, ``n_tokens`` and ``start``, the
    ids in the files before it.

    A null text has the end id alone.  Rows of equal id follow each other by a
    hash of their text; a null id is stored as the smallest bigint and comes first.

    The files follow the sorted partitions, so memory holds one Arrow batch and
    a file's index.  A retried task writes its file anew and replaces it whole.
    """
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder.load(tokenizer), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        name, out = f"{folder}/ids-{part:06d}.pfor", None
        for batch in batches:
            if batch.num_rows:
                out = out or TokenFileWriter(name)
                out.add(batch.column(0).to_pylist(), [ids + end for ids in encoder.encode(batch.column(1).to_pylist())])
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": name, "docs": len(out.docs), "n_tokens": out.ids}])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"), F.col(text_col).alias("text"))
    # Spark samples the keys on its driver, so the text itself is none of them.
    keys = ["id", F.xxhash64("text")]
    written = (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
               .mapInArrow(run, "part long, path string, docs long, n_tokens long").collect())
    spark, start, listed = docs.sparkSession, 0, []
    for r in sorted(written):
        listed.append((r.path, r.docs, r.n_tokens, start))
        start += r.n_tokens
    return spark.createDataFrame(listed, "path string, docs long, n_tokens long, start long")


def read_token_files(written: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``, ``ids`` (binary)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, size = [], 0
                for doc, start, ids in read_token_file(path):
                    rows.append((None if doc == -2**63 else doc, before + start, len(ids) // 4, zlib.crc32(ids), ids))
                    size += len(ids)
                    if size > 8_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = max(written.count(), 1)
    return (written.select("path", "start").repartition(files, "path")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))
