"""What the text classifiers share: training rows from labels, held-out flags and isotonic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1000


def held_out(doc_id: Column, folds: int, left_out: int) -> Column:
    """Whether a document is kept from training: its id's checksum modulo `folds` is `left_out`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == left_out, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, folds: int, left_out: int, most: int) -> DataFrame:
    """At most `most` documents with their label from `column` as `label`, without those held out. Which ones is
    decided by the hash of their id. The bound makes the labels small enough to broadcast, so texts stay in place."""
    known = (labels.where(~held_out(F.col("doc_id"), folds, left_out) & F.col(column).isNotNull())
             .select("doc_id", F.col(column).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def isotonic(scored: DataFrame, raw: str, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Fit a rising step-free curve from raw scores to the share of label 1, as boundaries and their values. Scores
    are first averaged in BINS equal bins, so the fit sees a bounded number of rows however many are scored."""
    low, high = scored.agg(F.min(raw), F.max(raw)).first()
    if low is None:
        return np.array([0.0]), np.array([0.5])
    width = max(high - low, 1e-12) / BINS
    binned = (scored.groupBy(F.floor((F.col(raw) - low) / width).alias("bin"))
              .agg(F.avg(raw).alias("raw"), F.avg(F.col(label).cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
              .coalesce(1))
    rows = VectorAssembler(inputCols=["raw"], outputCol="features").transform(binned)
    model = IsotonicRegression(weightCol="weight").fit(rows)
    return model.boundaries.toArray(), model.predictions.toArray()
