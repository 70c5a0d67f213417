"""Repeated passages against a search for every run of words."""

import random
from collections import defaultdict

from lakebatch.llm.repeated_passages import cut_repeated_passages, repeated_passages


def repeated_words(rows, least):
    """Per document, the words inside a run of ``least`` words that occurs twice."""
    seen = defaultdict(set)
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - least + 1):
            seen[tuple(words[k:k + least])].add((i, k))
    out = defaultdict(set)
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            out[i].update(range(k, k + least))
    return out


def test_spans_and_cuts(spark):
    # Texts of invented words that share passages of different lengths.
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    shared = [words(n) for n in (70, 55, 120, 64, 49, 30)]
    rows = []
    for i in range(60):
        text = words(rng.randint(0, 80))
        for passage in rng.sample(shared, rng.randint(0, 3)):
            text += passage + words(rng.randint(1, 60))
        rows.append((i, " ".join(text)))
    rows += [(60, None), (61, ""), (62, "same " * 300), (63, " ".join(words(200))), (None, rows[3][1])]
    rows.append((64, rows[-2][1]))
    docs = spark.createDataFrame([(i, t, 1, True) for i, t in rows], "doc_id long, text string, first_word int, kept boolean")
    want = repeated_words([r for r in rows if r[0] is not None and r[0] != 62], 50)
    got, kept = defaultdict(set), defaultdict(set)
    for r in repeated_passages(docs).collect():
        got[r.doc_id].update(range(r.first_word, r.past_word))
        if r.kept:
            kept[r.doc_id].update(range(r.first_word, r.past_word))
    got.pop(62, None)
    assert got == want
    left = cut_repeated_passages(docs)
    assert left.columns == docs.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    whole = " ".join(t or "" for t in texts.values())
    for passage in shared[:4]:
        assert whole.count(" ".join(passage[2:-2])) == 1 + (" ".join(passage[2:-2]) in rows[3][1])
    assert 64 not in texts and texts[63] == rows[63][1] and texts[60] is None and texts[61] == ""
    assert repeated_passages(docs.limit(0)).count() == 0


def test_runs_of_few_words(spark):
    # Invented texts: two words over and over, in runs of different lengths.
    run = lambda n: "left right " * n
    docs = spark.createDataFrame([(1, "a b c " + run(200) + "d"), (2, run(300) + "e f"), (3, "g " + run(20))], "doc_id long, text string")
    got = defaultdict(set)
    for r in repeated_passages(docs).collect():
        got[r.doc_id].update(range(r.first_word, r.past_word))
    assert len(got[1]) >= 380 and len(got[2]) >= 380 and 3 not in got


def test_a_short_run_leaves_no_long_copy(spark):
    # Invented texts: a long run of few words twice, and a short one that comes first.
    run = lambda n: "left right " * n
    docs = spark.createDataFrame([(1, "g " + run(30) + "h"), (2, "a b c " + run(300) + "d"), (3, run(300) + "e f"), (4, "one " * 90)],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in cut_repeated_passages(docs).collect()}
    assert left == {1: ["g", "h"], 2: ["a", "b", "c", *run(300).split(), "d"], 3: ["e", "f"], 4: ["one"] * 90}


def test_passages_among_texts_that_share_a_part(spark):
    # Invented texts: one template, of which each text has another part, and exact copies among them.
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**7)}" for _ in range(n)]
    template, rows = words(64), []
    for i in range(600):
        a = rng.randrange(0, 28)
        rows.append((i, " ".join(words(20) + template[a:a + rng.randint(36, 52)] + words(20))))
    want = repeated_words(rows, 50)
    got = defaultdict(set)
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].update(range(r.first_word, r.past_word))
    assert want and got == want
