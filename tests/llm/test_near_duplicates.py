"""Near-duplicate groups against a comparison of all pairs."""

import random
from fractions import Fraction

import pytest

from lakebatch.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute(rows, width, share):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        w = min(width, len(words))
        sets[i] = {tuple(words[k:k + w]) for k in range(len(words) - w + 1)} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and both >= share * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up(seed):
    """Texts of invented words: families of edited copies, exact copies and a shared passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two\twords", "two words more", "x y z", "word " * 90]
    for family in range(6):
        base = [word() for _ in range(rng.randint(30, 300))]
        for _ in range(rng.randint(1, 25)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(15)] + passage + [word() for _ in range(15)]) for _ in range(30)]
    texts += [texts[-1], texts[12], texts[12].upper()]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.85"), (5, "0.8")])
def test_groups_equal_those_of_all_pairs(spark, width, threshold):
    rows = made_up(width)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width, threshold).collect()
    want = brute(rows, width, Fraction(threshold))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "a b c d", "x", 1), (None, "a b c d", "x", 2), (4, "a b c d", None, 3), (4, "a b c d", None, 3),
            (2, "A b c d", "y", 4), (9, None, "y", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, component int")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id] == [(2, 2, True), (4, 2, False), (4, 2, False), (9, 9, True)]
    assert sum(r.doc_id is None and r.kept for r in got) == 2
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.component for r in left.collect()) == [1, 2, 4, 5]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_family_of_half_similar_texts(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(250):
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(["the", "of", f"x{rng.randrange(500)}"])
        rows.append((i, " ".join(copy)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, "0.85").collect()
    want = brute(rows, 3, Fraction("0.85"))
    assert len({group for _, group in want.values()}) > 50
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
