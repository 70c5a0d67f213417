"""Toxicity by gradient-boosted trees over a few dense features of a text.

The features are densities of insults (a fixed list and a lexicon learned from
labelled texts), how close insults stand to words that address the reader,
capitals, punctuation, and spellings that hide a word.  Isotonic regression
turns the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.llm.memory import remember_in

#: Insults in English, German, French and Spanish.
INSULTS = frozenset("""
arse arsehole ass asshole bastard bitch bollocks brainless braindead bullshit clown coward crap creep cretin cunt
damn degenerate despicable dickhead dimwit dipshit disgrace disgusting douchebag dumb dumbass dunce fag faggot fatso
filth filthy fool freak fuck fucker fucking fucked garbage gross halfwit hag hideous hypocrite idiot idiotic idiots
ignorant imbecile inbred jackass jerk liar loser losers lowlife lunatic maggot moron moronic morons motherfucker
nasty nitwit numbskull pathetic peasant pervert pig piss prick psycho puke pussy rat retard retarded rotten rubbish
savage scum scumbag shit shithead shitty shut sicko simpleton skank slime slut sleazy snake spineless stupid stupidity
subhuman suck sucks swine thug trash trashy twat twit ugly useless vermin vile wanker weasel whore wimp witless
worm worthless wretch
abschaum arschloch depp dreckig dreckskerl dummkopf fotze hurensohn idioten missgeburt mistkerl penner schlampe
schwachkopf schwein scheisse scheiße trottel vollidiot wertlos widerlich wichser
abruti bouffon connard connasse con conne crétin débile dégueulasse enculé imbécile merde minable ordure pourriture
pute salaud salope taré
asqueroso basura bobo cabrón estúpida estúpido gilipollas idiotas imbécil inútil mierda pendejo puta puto subnormal tonto
""".split())

#: Words that address someone, in the same languages.
ADDRESS = frozenset("you your you're youre yours yourself u ur du dich dir dein deine euch ihr sie tu te toi ton ta tes vous votre vos usted ustedes tú ti tus vosotros".split())

_WORD = re.compile(r"[^\W\d_]+(?:[*@$!|+0-9]+[^\W\d_]+)*")
_HIDDEN = str.maketrans("013457@$!|+", "oieastasiit")
_REPEATS = re.compile(r"(\w)\1{2,}")

_CAPITALS = re.compile("[A-ZÀ-ÖØ-Þ]")

#: Words remembered by one task.
KNOWN_WORDS = 200_000
#: Labelled rows used for fitting, at most.
TRAINING_ROWS = 20_000
#: Entries of the learned lexicon, at most.
LEXICON_SIZE = 4_000


def _stems(word: str) -> list[str]:
    """The word, marked whole, and its beginnings of three to six letters."""
    return [word + "$", *(word[:n] for n in range(3, min(len(word), 7)))]


class _Words(dict):
    """What is notable about each word: weight in the lexicon, listed, capital, hidden, repeats; None if nothing."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __reduce__(self):
        return _Words, (self.lexicon,)

    def __missing__(self, word: str) -> tuple | None:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        plain = word.lower()
        hidden = not plain.isalpha()
        plain = plain.translate(_HIDDEN) if hidden else plain
        found = (max(self.lexicon.get(s, 0.0) for s in _stems(plain)), plain in INSULTS,
                 len(word) > 2 and word.isupper(), hidden, len(_REPEATS.findall(word)))
        found = self[word] = found if any(found) else None
        return found


def _features(text: str | None, known: _Words) -> list[float]:
    text = text or ""
    words = _WORD.findall(text)
    n, letters = max(len(words), 1), max(sum(map(len, words)), 1)
    notable = [(i, x) for i, x in enumerate(map(known.__getitem__, words)) if x]
    listed = [i for i, x in notable if x[1]]
    learned = [x[0] for _, x in notable if x[0] > 0]
    near = sum(any(w.lower() in ADDRESS for w in words[max(i - 4, 0):i + 5]) for i in listed)
    return [float(len(listed)), len(listed) / n, float(len(learned)), len(learned) / n, max(learned, default=0.0), float(near),
            len(_CAPITALS.findall(text)) / letters, sum(x[2] for _, x in notable) / n,
            text.count("!") / n, sum(map(text.count, ".,;:?!\"'()-")) / n, sum(x[3] for _, x in notable) / n,
            sum(x[4] for _, x in notable) / n, float(np.log1p(len(words)))]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem: labelled texts that hold it, toxic and not."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts[toxic].update({s for w in set(_WORD.findall((text or "").lower())) for s in _stems(w)})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([counts[t][s] for s in stems], pa.int64()) for t in (1, 0))],
            ["stem", "toxic", "clean"])


def _learn_lexicon(texts: DataFrame, toxic_rows: int, clean_rows: int) -> dict[str, float]:
    """Stems at least eight times as frequent in toxic texts, with the log of that ratio."""
    ratio = ((F.col("toxic") + 0.1) / (toxic_rows + 1)) / ((F.col("clean") + 0.5) / (clean_rows + 1))
    top = (texts.select("text", "label").mapInArrow(_count_stems, "stem string, toxic long, clean long")
           .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
           .where("toxic >= 4").withColumn("weight", F.log(ratio)).where(F.col("weight") > np.log(8))
           .orderBy(F.desc(F.col("toxic") * F.col("weight")), "stem").limit(LEXICON_SIZE))
    return {r.stem: r.weight for r in top.select("stem", "weight").collect()}


class ToxicityModel:
    """A fitted scorer; ``score`` adds a column to any table of texts."""

    def __init__(self, lexicon, trees, calibration, prior: float):
        self.lexicon, self.trees, self.calibration, self.prior = lexicon, trees, calibration, prior

    def _vectors(self, docs: DataFrame, text_col: str) -> DataFrame:
        known = _Words(self.lexicon)

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            remember_in(known)
            return pd.Series([_features(t, known) for t in texts])

        return docs.withColumn("_toxicity_features", array_to_vector(features(F.col(text_col))))

    def _raw(self, docs: DataFrame, text_col: str) -> DataFrame:
        out = self.trees.transform(self._vectors(docs, text_col))
        return (out.withColumn("_toxicity_raw", vector_to_array("_toxicity_probability")[1])
                .drop("_toxicity_features", "_toxicity_margin", "_toxicity_probability", "_toxicity_class"))

    def score(self, docs: DataFrame, text_col: str = "text", name: str = "score") -> DataFrame:
        """``docs`` with ``name``: the chance that the text is toxic, 0 to 1; null and empty texts too."""
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.prior))
        out = self.calibration.transform(self._raw(docs, text_col))
        # A little of the trees' own output keeps the order within the steps of the calibration.
        value = F.col("_toxicity_calibrated") * 0.99 + F.col("_toxicity_raw") * 0.01
        return out.withColumn(name, F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))).drop("_toxicity_raw", "_toxicity_calibrated")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``training_rows`` labelled rows are used, picked by a hash of their
    id; only their ids and marks are broadcast.  Other marks and null ids are
    left out.  The lexicon, the trees and the calibration learn from different
    rows, unless there are too few.  Without rows of both marks every text
    scores the share of toxic rows, or 0.
    """
    marks = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    share = min(1.0, training_rows / max(marks.count(), 1))
    order = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    picked = marks.where(order < int(share * 1_000_000)).orderBy(order, "id").limit(training_rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(picked), "id")
            .withColumn("part", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(5)).cast("int"))).checkpoint()
    seen = {(r.part, r.label): r["count"] for r in rows.groupBy("part", "label").count().collect()}
    count = lambda parts, label: sum(n for (p, x), n in seen.items() if p in parts and x == label)
    everything = (0, 1, 2, 3, 4)
    if not count(everything, 0) or not count(everything, 1):
        return ToxicityModel({}, None, None, 1.0 if count(everything, 1) else 0.0)
    groups = [(0, 1), (2, 3), (4,)]
    if min(count(g, label) for g in groups for label in (0, 1)) < 25:
        groups = [everything] * 3
    of = lambda parts: rows.where(F.col("part").isin(*parts))
    lexicon = _learn_lexicon(of(groups[0]), count(groups[0], 1), count(groups[0], 0))
    model = ToxicityModel(lexicon, None, None, 0.0)
    fitted = model._vectors(of(groups[1]), "text").select("_toxicity_features", F.col("label").cast("double")).coalesce(4).checkpoint()
    trees = GBTClassifier(featuresCol="_toxicity_features", labelCol="label", predictionCol="_toxicity_class",
                          maxIter=20, maxDepth=3, stepSize=0.2, seed=1)
    model.trees = trees.setRawPredictionCol("_toxicity_margin").setProbabilityCol("_toxicity_probability").fit(fitted)
    held = model._raw(of(groups[2]), "text").select("_toxicity_raw", F.col("label").cast("double")).coalesce(1).checkpoint()
    model.calibration = IsotonicRegression(
        featuresCol="_toxicity_raw", labelCol="label", predictionCol="_toxicity_calibrated").fit(held)
    return model


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, all columns kept."""
    return model.score(docs, text_col, "_toxicity_score").where(F.col("_toxicity_score") < threshold).drop("_toxicity_score")
