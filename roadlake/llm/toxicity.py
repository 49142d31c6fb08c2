"""Toxicity of whole texts: boosted trees over lexicon, address and typography features, with isotonic calibration."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.calibration import held_out, isotonic, labelled_texts
from roadlake.llm.common import renamed, restored, table
from roadlake.sources.tables import stored

THRESHOLD = 0.3
FOLDS, LEFT_OUT = 4, 2
# The model is fitted on this many labelled documents at most, chosen by the hash of their id.
MAX_TRAINING_ROWS = 20_000
MAX_LEARNED_STEMS = 4_000
# With fewer rows of a label than this, a part of the training rows may go without it.
FEW_ROWS = 10
# A stem is a word's first letters, so that inflected and compound forms count together.
STEM = 7
MIN_STEM_DOCS = 3

# Insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons stupid worthless trash garbage pathetic disgusting clown loser losers scum dumb dumbass
    imbecile cretin bastard bastards bitch asshole jerk pig filth filthy vermin freak creep retard
    trottel dummkopf arschloch abschaum versager hurensohn
    imbécile connard salaud crétin abruti ordure minable
    imbécil estúpido estúpida basura cabrón escoria payaso asqueroso
""".split())
# Words that address the reader, in the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
NEAR_WORDS = 4
WORD = re.compile(r"[^\W_]+(?:[*@$!0-9][^\W_]+)*")
DISGUISED = re.compile(r"[^\W\d_][*@$!0-9]+[^\W\d_]")
PLAIN_LETTERS = str.maketrans("013457@$!", "oieastasi", "*")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def features(text: str | None, stems: dict[str, float]) -> list[float]:
    """Dense features of a text; `stems` weighs the learned lexicon."""
    text = text or ""
    words = words_of(text)
    n = max(len(words), 1)
    disguised = [i for i, w in enumerate(words) if not w.isalpha() and DISGUISED.search(w)]
    plain = {i: words[i].translate(PLAIN_LETTERS) for i in disguised}
    hits = [i for i, w in enumerate(words) if w in INSULTS or (i in plain and plain[i] in INSULTS)]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    learned = Counter(s for s in (w[:STEM] for w in words) if s in stems)
    weight = sum(stems[s] * k for s, k in learned.items())
    letters = max(len(text), 1)
    return [
        math.log1p(len(words)),
        len(hits) / n,
        math.log1p(len(hits)),
        near / n,
        sum(learned.values()) / n,
        weight / n,
        weight / math.sqrt(n),
        float(len(learned)),
        max((stems[s] for s in learned), default=0.0),
        sum(map(str.isupper, text)) / letters,
        (text.count("!") + text.count("?")) / n,
        len(disguised) / n,
        sum(plain[i] in INSULTS for i in disguised) / n,
    ]


def learn_stems(texts: DataFrame) -> dict[str, float]:
    """Weigh word stems by how much more often toxic texts use them than others (`text`, `label`).

    The weight is the logarithm of the ratio of the two rates. Kept are at most MAX_LEARNED_STEMS stems that occur in
    at least MIN_STEM_DOCS toxic texts and at four times the usual rate."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: dict[tuple[str, int], list[int]] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                for stem, k in Counter(w[:STEM] for w in words_of(text)).items():
                    seen = uses.setdefault((stem, int(label)), [0, 0])
                    seen[0] += 1
                    seen[1] += k
        yield pd.DataFrame([(s, y, d, k) for (s, y), (d, k) in uses.items()], columns=["stem", "label", "docs", "uses"])

    by_class = texts.mapInPandas(counted, "stem string, label int, docs long, uses long")
    toxic = lambda column, label: F.sum(F.when(F.col("label") == label, F.col(column)).otherwise(0))
    stems = stored(by_class.groupBy("stem").agg(toxic("docs", 1).alias("docs"), toxic("uses", 1).alias("toxic"), toxic("uses", 0).alias("other")), "stems")
    totals = stems.agg(F.sum("toxic"), F.sum("other")).first()
    if not totals[0] or not totals[1]:
        return {}
    ratio = F.log((F.col("toxic") + 0.5) / F.lit(float(totals[0]))) - F.log((F.col("other") + 0.5) / F.lit(float(totals[1])))
    best = (stems.where(F.col("docs") >= MIN_STEM_DOCS).withColumn("weight", ratio).where(F.col("weight") >= math.log(4))
            .orderBy(F.desc(F.col("weight") * F.log1p("docs")), "stem").limit(MAX_LEARNED_STEMS))
    return {r["stem"]: r["weight"] for r in best.select("stem", "weight").collect()}


def _with_features(docs: DataFrame, text: str, stems: dict[str, float]) -> DataFrame:
    @F.pandas_udf("array<double>")
    def dense(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t, stems) for t in texts])

    return docs.withColumn("_dense", dense(F.col(text)))


@dataclass
class ToxicityModel:
    """Learned lexicon, trees (None: too few labels, insults of the fixed list count instead) and calibration curve."""

    stems: dict[str, float]
    trees: GBTClassificationModel | None
    boundaries: np.ndarray
    values: np.ndarray

    def raw(self, rows: DataFrame) -> DataFrame:
        """Add the uncalibrated score `_raw` to rows that have `_dense` features: the trees' probability, or without trees
        the share of insults, where those near words that address the reader count twice."""
        if self.trees is None:
            return rows.withColumn("_raw", F.get("_dense", F.lit(1)) + F.get("_dense", F.lit(3)))
        voted = self.trees.transform(rows.withColumn("_features", array_to_vector("_dense")))
        return voted.withColumn("_raw", F.get(vector_to_array("_votes"), F.lit(1))).drop("_features", "_dense", "_margin", "_votes", "_class")

    def score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """`docs` with the calibrated score in the column `name` (0 to 1; higher is more toxic), replacing a column of
        that name. NULL texts score as empty ones."""
        if len(self.values) == 1:
            return docs.withColumn(name, F.lit(float(self.values[0])))

        boundaries, values = self.boundaries, self.values  # the trees cannot travel with a task

        @F.pandas_udf("double")
        def calibrated(raw: pd.Series) -> pd.Series:
            return pd.Series(np.interp(raw, boundaries, values).clip(0, 1))

        plain, names = renamed(docs)
        scored = self.raw(_with_features(plain, names[text], self.stems)).withColumn("_score", calibrated("_raw"))
        return restored(scored, {**names, name: "_score"})


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id") -> ToxicityModel:
    """Learn toxicity from `labelled`, whose `label` is 1 for toxic texts and 0 for others.

    By the hash of `key`, two fifths of the rows teach the lexicon, two fifths the trees and one fifth the
    calibration, so none of the three is judged on rows it has seen. Rows without a label are ignored. If a part lacks
    one of the two labels, rows of that label are dealt out in turn; with under FEW_ROWS of them, nothing but the calibration
    is learned, over the fixed list of insults. If all rows have the same label, that is every text's score (0 without rows).
    """
    fold = F.pmod(F.xxhash64(key), F.lit(5))
    part = F.when(fold < 2, "lexicon").when(fold < 4, "trees").otherwise("calibration")
    rows = stored(labelled.where(F.col(label).isNotNull())
                  .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), part.alias("part"),
                          F.monotonically_increasing_id().alias("row")), "labelled")
    seen = {(r["part"], r["label"]): r["count"] for r in rows.groupBy("part", "label").count().collect()}
    totals = {y: sum(n for (_, label), n in seen.items() if label == y) for y in {y for _, y in seen}}
    if len(totals) < 2:
        return ToxicityModel({}, None, np.array([0.0]), np.array([float(max(totals, default=0))]))
    if len(seen) < 6 and min(totals.values()) < FEW_ROWS:
        model = ToxicityModel({}, None, np.array([0.0]), np.array([0.0]))
        model.boundaries, model.values = isotonic(model.raw(_with_features(rows, "text", {})), "_raw", "label")
        return model
    for lacking in totals if len(seen) < 6 else ():
        if sum(y == lacking for _, y in seen) < 3:
            dealt = [r["row"] for r in rows.where(F.col("label") == lacking).orderBy("row").limit(10 * FEW_ROWS).select("row").collect()]
            turns = F.when(F.col("row").isin(dealt[::5] + dealt[1::5]), "lexicon").when(F.col("row").isin(dealt[2::5] + dealt[3::5]), "trees")
            rows = rows.withColumn("part", turns.when(F.col("row").isin(dealt[4::5]), "calibration").otherwise(F.col("part")))
    stems = learn_stems(rows.where("part = 'lexicon'"))
    dense = stored(_with_features(rows.where("part <> 'lexicon'"), "text", stems).drop("text"), "features").coalesce(4)
    trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class", maxIter=20, maxDepth=4, stepSize=0.2,
                          subsamplingRate=0.8, seed=7).setRawPredictionCol("_margin").setProbabilityCol("_votes")
    fitted = trees.fit(dense.where("part = 'trees'").withColumn("_features", array_to_vector("_dense")))
    model = ToxicityModel(stems, fitted, np.array([0.0]), np.array([0.0]))
    model.boundaries, model.values = isotonic(model.raw(dense.where("part = 'calibration'")), "_raw", "label")
    return model


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels that are not held out."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels")
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", FOLDS, LEFT_OUT, MAX_TRAINING_ROWS))
    return model.score(docs).select("doc_id", held_out(F.col("doc_id"), FOLDS, LEFT_OUT).alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
