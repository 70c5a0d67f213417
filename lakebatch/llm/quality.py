"""Quality rules: simple counts, and how far a text's make-up lies from its language.

Each language's reference is two histograms over all its documents: classes of
characters, and the language's most common words.  A document is compared with
them by Jensen-Shannon distance.  Short texts scatter widely, so the limit on
the distance has a part that shrinks with length, and texts under a minimum
length are not compared at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.llm.shingles import text_bytes, windows, word_hashes

#: Most common words of a language that its histogram tells apart.
COMMON_WORDS = 80
#: Largest distance from the reference for a long text, and what 1 / sqrt(words) adds.
CHARACTER_LIMIT, CHARACTER_SCATTER = 0.2, 0.8
WORD_LIMIT, WORD_SCATTER = 0.21, 2.2
MIN_WORDS = 50

_PUNCTUATION = b".,;:!?\"'()-"
_SYMBOLS = b"#*$%&|<>"
#: Class of each byte: other ASCII, space, lower case, capitals, digits, punctuation, symbols, start of a longer character, its rest.
_CLASS = np.zeros(256, np.intp)
_CLASS[list(b" \t\n\v\f\r")] = 1
_CLASS[ord("a"):ord("z") + 1] = 2
_CLASS[ord("A"):ord("Z") + 1] = 3
_CLASS[ord("0"):ord("9") + 1] = 4
_CLASS[list(_PUNCTUATION)] = 5
_CLASS[list(_SYMBOLS)] = 6
_CLASS[0xC0:] = 7
_CLASS[0x80:0xC0] = 8

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _classes(text: bytes) -> np.ndarray:
    return np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=9)


def _plain_words(text: bytes) -> list[bytes]:
    return text.lower().translate(None, _PUNCTUATION).split()


def _distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    p, q = p / max(p.sum(), 1), q / max(q.sum(), 1)
    m = (p + q) / 2
    part = lambda x: float((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum())
    return max(part(p) + part(q), 0.0) ** 0.5 / 2**0.5


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, tuple[np.ndarray, dict[bytes, int], np.ndarray]]:
    """Of each language, over all documents: character classes, place of each common word, word histogram.

    Texts without a language are left out.  What reaches the driver is the
    classes and ``COMMON_WORDS`` words of each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple, int] = Counter()

        def flush() -> pa.RecordBatch:
            keys = list(words)
            out = pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.binary()),
                 pa.array([words[k] for k in keys], pa.int64())], ["lang", "word", "n"])
            words.clear()
            return out

        for batch in batches:
            by_lang: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                found = _plain_words(text)
                by_lang.setdefault(lang, Counter()).update(found)
                words[lang, None] += len(found)
                for i, n in enumerate(_classes(text).tolist()):
                    words[lang, b"\0%d" % i] += n
            for lang, found in by_lang.items():
                for word, n in found.items():
                    words[lang, word] += n
            if len(words) > 300_000:
                yield flush()
        yield flush()

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    special = F.col("word").isNull() | (F.substring("word", 1, 1) == F.lit(b"\0"))
    rank = F.row_number().over(Window.partitionBy("lang", special).orderBy(F.desc("n"), "word"))
    out: dict = {}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).collect():
        classes, common, total = out.setdefault(r.lang, (np.zeros(9, np.int64), {}, [0]))
        word = r.word and bytes(r.word)
        if word is None:
            total[0] = r.n
        elif word[:1] == b"\0":
            classes[int(word[1:])] = r.n
        else:
            common[word] = r.n
    return {lang: (classes[:8], {w: i for i, w in enumerate(common)},
                   np.array([*common.values(), total[0] - sum(common.values())], np.int64))
            for lang, (classes, common, total) in out.items()}


def divergence(text: bytes, reference) -> tuple[float, float]:
    """Distances of a text's characters and of its words from a language's."""
    classes, common, words = reference
    found = Counter(map(common.get, _plain_words(text)))
    own = np.array([*map(found.__getitem__, range(len(common))), found[None]])
    return _distance(_classes(text)[:8], classes), _distance(own, words)


def basic_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated three-word windows."""
    classes = _classes(text)
    hashes = word_hashes(text, lower=False)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(hashes) > 3:
        _, which, n = np.unique(windows(hashes, 3), return_inverse=True, return_counts=True)
        again, inside = n[which] > 1, np.zeros(len(hashes), bool)
        for i in range(3):
            inside[i:i + len(again)] |= again
        repeated = int(inside.sum())
    return (len(hashes), int(classes[:8].sum() - classes[1]), int(classes[6]), len(lines) - len(set(lines)), repeated)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and verdict for each document.

    Returns ``doc_id``, the five counts (``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``), ``character_distance``,
    ``word_distance``, ``base_failed`` (fewer than 50 words, or more than half of
    them in repeated three-word windows) and ``kept``.

    A null text counts as empty.  A document without a language is held against
    the nearest one; in a language of its own it matches itself.  Repeated rows
    and null ids are judged like others.
    """
    references = language_references(docs, text_col, lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column(1).to_pylist(), text_bytes(batch.column(2)), strict=True):
                text = text or b""
                counts = basic_counts(text)
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > 50 * counts[0]
                near = (None, None)
                if not failed:
                    against = [references[lang]] if lang in references else references.values()
                    near = min((divergence(text, x) for x in against), key=sum, default=near)
                scatter = max(counts[0], 1) ** -0.5
                fits = near[0] is None or (near[0] <= CHARACTER_LIMIT + CHARACTER_SCATTER * scatter
                                           and near[1] <= WORD_LIMIT + WORD_SCATTER * scatter)
                rows.append((*counts, *near, failed, not failed and fits))
            columns = list(zip(*rows, strict=True)) or [()] * 9
            types = [*[pa.int64()] * 5, *[pa.float64()] * 2, *[pa.bool_()] * 2]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "character_distance", "word_distance", "base_failed", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, {_COUNTS}, character_distance double, word_distance double, base_failed boolean, kept boolean")
