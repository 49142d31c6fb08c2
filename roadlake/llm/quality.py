"""Text quality from document statistics: random Fourier features, ridge regression and isotonic calibration."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.calibration import held_out, isotonic, labelled_texts
from roadlake.llm.common import renamed, restored, table
from roadlake.sources.tables import stored

FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
THRESHOLD = 0.5
FOLDS, LEFT_OUT = 3, 1
# The model is fitted on this many labelled documents at most, chosen by the hash of their id.
MAX_TRAINING_ROWS = 50_000
# One training row in this many is kept from the regression, for calibration.
CALIBRATION_FOLD = 5
SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
STOP = re.compile(r"[.!?](?=\s|$)")


def statistics(text: str | None) -> list[float]:
    """What a text looks like, in numbers that hardly depend on its language or length."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split("\n") if line]
    letters = sum(map(len, words))
    return [
        math.log1p(len(words)),
        letters / n,
        math.log1p(len(set(words))) / math.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / n,
        len(SYMBOL.findall(text)) / max(letters, 1),
        sum(map(str.isupper, words)) / n,
        text.count("!") / n,
        len(STOP.findall(text)) / n,
        text.count(",") / n,
        sum(len(w) <= 3 for w in words) / n,
        len(set(lines)) / max(len(lines), 1),
        sum(map(str.isdigit, text)) / max(letters, 1),
    ]


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], np.float64).reshape(len(texts), -1)


@dataclass
class QualityModel:
    """A fitted model; small enough to travel with each task."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    boundaries: np.ndarray
    values: np.ndarray

    def expand(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, whose products approximate a Gaussian kernel, and a constant."""
        draw = np.random.default_rng(7)
        frequencies = draw.normal(0, 1 / KERNEL_WIDTH, (stats.shape[1], FEATURES))
        phases = draw.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((stats - self.center) / self.scale, -8, 8) @ frequencies + phases) * math.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.expand(stats) @ self.weights

    def score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """`docs` with the calibrated score in the column `name` (0 to 1; higher is better), replacing a column of
        that name. NULL texts score as empty ones."""
        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(np.interp(self.raw(_matrix(texts)), self.boundaries, self.values).clip(0, 1))

        return docs.withColumn(name, scored(F.col(text)))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id") -> QualityModel:
    """Learn quality from all rows of `labelled`, whose `label` is 1 for good texts and 0 for bad ones.

    Statistics are standardised and expanded to random Fourier features. Each partition sums its part of the normal
    equations, Spark adds the parts, and the driver solves one small system of fixed size. One row in
    CALIBRATION_FOLD, by the hash of `key`, is left out of the regression and calibrates its scores. Rows without a
    label are ignored. Without any labelled row every text scores 0.5.
    """
    @F.pandas_udf("array<double>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(_matrix(texts)))

    rows = stored(labelled.where(F.col(label).isNotNull()).select(
        counted(F.col(text)).alias("stats"), F.col(label).cast("double").alias("label"),
        (F.pmod(F.xxhash64(key), F.lit(CALIBRATION_FOLD)) == 0).alias("calibrates")), "statistics")
    size = len(statistics(""))
    spread = rows.agg(F.count("*"), *(f(F.get("stats", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    if not spread[0]:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    model = QualityModel(np.array(spread[1:size + 1]), np.maximum(np.array(spread[size + 1:]), 1e-6), np.zeros(FEATURES + 1),
                         np.array([0.0]), np.array([0.5]))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = model.expand(np.array(batch["stats"].tolist(), np.float64).reshape(len(batch), -1))
            total += waves.T @ np.hstack([waves, batch[["label"]].to_numpy()])
        yield pd.DataFrame({"cell": np.arange(total.size), "part": total.ravel()})

    sums = (rows.where("NOT calibrates").mapInPandas(summed, "cell int, part double")
            .groupBy("cell").agg(F.sum("part").alias("total")).toPandas().sort_values("cell")["total"].to_numpy())
    if len(sums):
        equations = sums.reshape(FEATURES + 1, FEATURES + 2)
        count = max(equations[-1, -2], 1.0)  # the constant's own product counts the rows
        model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * count / FEATURES * np.eye(FEATURES + 1), equations[:, -1])

    @F.pandas_udf("double")
    def estimated(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.array(stats.tolist(), np.float64).reshape(len(stats), -1)))

    checked = rows.where("calibrates").select(estimated("stats").alias("raw"), "label")
    boundaries, values = isotonic(stored(checked, "calibration"), "raw", "label")
    return QualityModel(model.center, model.scale, model.weights, boundaries, values)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labelled ones among `docs`, without those held out."""
    return fit_quality(labelled_texts(docs, labels, "quality", FOLDS, LEFT_OUT, MAX_TRAINING_ROWS))


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """`docs` without the texts that `model` scores below THRESHOLD. Columns stay as they are, whatever their names."""
    plain, names = renamed(docs)
    return restored(model.score(plain, names[text]).where(F.col("score") >= THRESHOLD), names)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, table(spark, tables, "labels"))
    return model.score(docs).select("doc_id", held_out(F.col("doc_id"), FOLDS, LEFT_OUT).alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
