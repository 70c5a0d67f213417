"""Quality rules: counts against plain Python, verdicts on made-up languages."""

import random
import re
from collections import Counter

from lakebatch.llm.quality import judge_quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    common = {"xx": ["the", "of", "and", "to", "in"], "yy": ["der", "und", "die", "zu", "den"]}

    def prose(lang, n):
        rare = lambda: "".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(4, 9)))
        return " ".join(rng.choice(common[lang]) if rng.random() < 0.35 else rare() for _ in range(n))

    rows = [(i, prose(lang, rng.randint(80, 600)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    odd = [None, "", "a b c", "x y z " * 40, "é　ü\x1c a\n\n a\n a\nb\n b|", "same line here\n" * 4 + prose("xx", 100)]
    wrong = [" ".join(w + "###" for w in prose("xx", 200).split()), prose("yy", 300)]
    # Only a short row repeats: in so small a collection copies would make a text's words common.
    rows += [(1000 + i, t, None) for i, t in enumerate(odd)] + [(2000 + i, t, "xx") for i, t in enumerate(wrong)] + [(1002, "a b c", None), (None, "a b c", "xx")]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, lang string, kept boolean")
    got = judge_quality(docs).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        n, *rest = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *rest)
        assert r.base_failed == (n < 50 or 100 * rest[-1] > 50 * n)
        assert not (r.base_failed and r.kept)
    verdict = {r.doc_id: r.kept for r in got}
    assert [r for r in got if r.doc_id is not None and r.doc_id < 120 and not r.kept] == []
    assert not verdict[2000] and not verdict[2001]
    assert judge_quality(docs.limit(0)).count() == 0
