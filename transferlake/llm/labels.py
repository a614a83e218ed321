"""Shared steps of the text classifiers: which labels may be learned from, and logistic fitting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column) -> Column:
    """A stable third of the documents, 0 to 2; documents of fold 1 are held out from learning."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(3)).cast("int")


def labelled_sample(labels: DataFrame, label_col: str, value: int, size: int) -> DataFrame:
    """At most ``size`` ids with this label, in hash order, none of them held out."""
    return (labels.where((F.col(label_col) == value) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 1))
            .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights without intercept that minimise mean logistic loss plus a ridge term, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - y) / len(y) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w
