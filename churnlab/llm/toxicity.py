"""Toxicity score of texts: boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from labelled documents: words and word beginnings that occur in far
more different contexts of toxic documents than of others.  Counting contexts, not documents,
keeps copies of one toxic text from putting all its words on the list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.labelled_sample import SAMPLE_ROWS, labelled_sample
from churnlab.sources.tables import ensure_checkpoint_dir

#: Entries of the learned lexicon at most.
LEXICON_ENTRIES = 2_000
#: Lengths of word beginnings that may become entries beside whole words.
STEM_LENGTHS = (5, 6, 7, 8)
#: Least natural logarithm of the ratio of rates in toxic and other documents.
LEAST_WEIGHT = 1.5
LEAST_CONTEXTS = 4
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.5
TREES = 20
DEPTH = 4

#: Second-person words in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u tu toi ton ta tes te vous votre vos du dich dir dein deine ihr euch sie "
    "tú tus ti usted ustedes vosotros vuestro".split()
)
WORD = re.compile(r"[^\W\d_]+")
SHOUTED = re.compile(r"[A-ZÀ-Þ]{3,}")
MARKS = re.compile(r"[!?]+")
#: Letters with digits or symbols between them, as in a masked insult.
OBFUSCATED = re.compile(r"[A-Za-z][0-9@$*]+[A-Za-z]")
NEAR = 5


@dataclass(frozen=True)
class ToxicityModel:
    """``calibration`` is a rising step curve: (raw score, probability) pairs joined by lines."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: tuple[tuple[float, float], ...]
    constant: float = 0.0


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Weights of the words and word beginnings typical of label 1 in ``sample`` (text, label)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = sample.select("label", words.alias("w")).select(
        "label", F.explode(F.arrays_zip(F.col("w").alias("word"), F.expr("slice(w, 2, size(w))").alias("next"))).alias("p")
    )
    contexts = pairs.select("label", "p.word", "p.next").where(F.length("word") >= 4).distinct()
    stems = [F.when(F.length("word") > n, F.substring("word", 1, n)) for n in STEM_LENGTHS]
    keys = contexts.select("label", F.explode(F.array_compact(F.array(F.concat("word", F.lit(" ")), *stems))).alias("entry"))
    totals = {r["label"]: r["n"] for r in contexts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = totals.get(1.0, 0), totals.get(0.0, 0)
    counts = keys.groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    entries = (
        counts.where(F.col("toxic") >= LEAST_CONTEXTS)
        .select("entry", "toxic", weight.alias("weight"))
        .where(F.col("weight") >= LEAST_WEIGHT)
        .orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "entry")
        .limit(LEXICON_ENTRIES)
    )
    return {r["entry"]: r["weight"] for r in entries.collect()}


def _features(text: str, weights: dict[str, float], lexicon: dict[str, float]) -> list[float]:
    """``weights`` remembers each word's weight in ``lexicon``, which has whole words with a space after them."""
    words = WORD.findall(text.lower())
    hits = []
    for i, word in enumerate(words):
        weight = weights.get(word)
        if weight is None:
            found = [lexicon.get(word + " ", 0.0), *(lexicon.get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) > n)]
            weight = weights[word] = max(found)
        if weight:
            hits.append((i, weight))
    n, strong = len(words) or 1, [x for x in hits if x[1] >= 2.5]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i, _ in strong)
    return [
        float(len(hits)),
        100.0 * len(hits) / n,
        float(len(strong)),
        100.0 * len(strong) / n,
        sum(w for _, w in hits),
        100.0 * sum(w for _, w in hits) / n,
        max((w for _, w in hits), default=0.0),
        100.0 * near / n,
        len(SHOUTED.findall(text)) / n,
        len(MARKS.findall(text)) / n,
        len(OBFUSCATED.findall(text)) / n,
        math.log1p(n),
    ]


def toxicity_features(docs: DataFrame, lexicon: dict[str, float], *keep: str) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the features of its text (an array of doubles)."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        entries, weights = shared.value, {}
        for texts in parts:
            if len(weights) > 500_000:
                weights = {}
            yield pd.Series([_features(t, weights, entries) for t in texts], dtype="object")

    return docs.select(*keep, features(F.coalesce("text", F.lit(""))).alias("statistics"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents; without both labels the score is a constant.

    The lexicon and trees come from four fifths of the sample, the calibration from the last fifth.  Where
    that fifth lacks a label, the trees' own probability is the score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5))).checkpoint()
    counts = dict(sample.where("part > 0").groupBy("label").count().collect())
    if len(counts) < 2:
        share = (counts.get(1.0, 0) + 0.5) / (sum(counts.values()) + 1) if counts else 0.0
        return ToxicityModel({}, None, (), share)
    lexicon = learn_lexicon(sample.where("part > 0"))
    rows_ = toxicity_features(sample, lexicon, "label", "part").checkpoint().coalesce(2)
    vectors = rows_.select("label", "part", array_to_vector("statistics").alias("features")).cache()
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, minInstancesPerNode=3, seed=7).fit(vectors.where("part > 0"))
    apart = vectors.where("part = 0")
    points = ((0.0, 0.0), (1.0, 1.0))
    if apart.select("label").distinct().count() == 2:
        scored = trees.transform(apart).select("label", vector_to_array("probability")[1].alias("raw"))
        curve = IsotonicRegression(featuresCol="raw").fit(scored)
        points = tuple(zip(curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist()))
    vectors.unpersist()
    return ToxicityModel(lexicon, trees, points)


def _calibrated(raw: Column, points: tuple[tuple[float, float], ...]) -> Column:
    """Linear interpolation between the curve's points, flat beyond its ends."""
    out = F.when(raw <= points[0][0], F.lit(points[0][1]))
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
        out = out.when(raw <= x1, y0 + (raw - x0) * slope)
    return out.otherwise(F.lit(points[-1][1]))


def _scored(rows: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """The ``keep`` column of ``rows`` and the score of its text."""
    if model.trees is None:
        return rows.select(keep, F.lit(model.constant).alias("score"))
    features = toxicity_features(rows, model.lexicon, keep).select(keep, array_to_vector("statistics").alias("features"))
    raw = model.trees.transform(features).select(keep, vector_to_array("probability")[1].alias("raw"))
    return raw.select(keep, _calibrated(F.col("raw"), model.calibration).alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is likelier toxic) of every row of ``docs``.

    Null text counts as empty; empty and very long texts get a score like any other.  Repeated
    rows are scored alike.  Other columns are ignored; an empty table gives no rows.
    """
    return _scored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, "doc_id")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    scored = _scored(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, "row")
    return scored.where(F.col("score") < threshold).select("row.*")
