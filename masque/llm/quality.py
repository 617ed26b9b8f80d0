"""Keeping good texts by simple counts and a trained, calibrated classifier.

The classifier is a logistic regression on hashed words and hashed character
n-grams.  It is trained on a bounded sample of labelled rows; a second
regression, on labelled rows that the first has not seen, turns its margin into
a probability.  Documents are counted and scored together in Arrow batches,
over their whole texts, and compared with fixed thresholds.

Edge cases: null and empty texts have no words and fail the base rules;
repeated rows give repeated rows; without labels of both kinds the base rules
decide alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masque.llm.text_stats import measures
from masque.shared import settled

#: At most so many labelled rows train the classifier, the first in hash order.
TRAINING_ROWS = 6_000
LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_QUALITY = 0.4
_BITS = 11
_GRAMS = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


def features(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed words, then of hashed character 3- and 4-grams."""
    parts = [np.bincount((hashes >> np.uint64(64 - _BITS)).astype(np.int64), minlength=1 << _BITS)]
    wide, grams = data.astype(np.uint32), np.zeros(1 << _BITS)
    for n in (3, 4):
        if len(wide) >= n:
            mixed = sum(wide[k: len(wide) - n + k + 1] * _GRAMS[k] for k in range(n)) * _GRAMS[0]
            grams = grams + np.bincount((mixed >> np.uint32(32 - _BITS)).astype(np.int64), minlength=1 << _BITS)
    parts.append(grams)
    return np.concatenate([np.sqrt(p / max(1, p.sum())) for p in parts])


def training_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` labelled documents, the first by hash of the id."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray | None:
    """Weights of the features and, last, the intercept, calibrated; None unless both labels occur."""

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [features(*measures(text or "")[1:]) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "x": x})

    seen = settled(training_rows(docs, labels, "quality", rows).mapInPandas(
        vectors, "doc_id long, label double, x array<double>"))
    for_margin = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    first, second = seen.where(~for_margin), seen.where(for_margin)
    if min(len(part.select("label").distinct().take(2)) for part in (first, second)) < 2:
        return None
    model = LogisticRegression(featuresCol="x", labelCol="label", regParam=1e-4, maxIter=60,
                               standardization=False).fit(first.withColumn("x", array_to_vector("x")))
    weights = np.append(model.coefficients.toArray(), model.intercept)

    @F.pandas_udf("array<double>")
    def margin(x: pd.Series) -> pd.Series:
        return pd.Series([[float(row @ weights[:-1] + weights[-1])] for row in x])

    fitted = LogisticRegression(featuresCol="margin", labelCol="label", regParam=1e-3).fit(
        second.select("label", array_to_vector(margin("x")).alias("margin")))
    return weights * max(0.0, fitted.coefficients[0]) + np.append(np.zeros(len(weights) - 1), fitted.intercept)


def judge(docs: DataFrame, weights: np.ndarray | None, least_quality: float = LEAST_QUALITY) -> DataFrame:
    """Count and score every document of ``docs`` (``doc_id``, ``text``).

    ``base_failed``: too few words, or too many of them in repeated three-word windows.  ``quality`` is the
    probability of a good text; ``kept`` asks for that to reach ``least_quality`` where the base rules pass.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                counts, data, hashes = measures(text or "")
                margin = 0.0 if weights is None else float(features(data, hashes) @ weights[:-1] + weights[-1])
                rows.append((*counts.values(), 1 / (1 + np.exp(-np.clip(margin, -500, 500)))))
            out = pd.DataFrame(rows, columns=[*names, "quality"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out

    scored = docs.select("doc_id", "text").mapInPandas(
        score, "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least_quality))
