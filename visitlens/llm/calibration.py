"""Bounded training samples and one-dimensional calibration for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """`text` and the 0/1 label of about `most` labelled documents (all, if there are fewer).

    Rows are chosen by a hash of their id, so a rerun takes the same. Labels are one row per
    document; those that are null, or whose document is missing, are not used.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    share = min(1.0, most / max(1, known.count()))
    if share < 1.0:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return documents.select("doc_id", "text").join(known, "doc_id").select("doc_id", "text", label)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve for P(y = 1 | x), by damped Newton steps."""
    if not len(x) or y.min() == y.max():
        return 0.0, 0.0
    scale = float(np.std(x)) or 1.0
    points = np.column_stack([x / scale, np.ones(len(x))])
    fitted = np.zeros(2)
    penalty = np.diag([ridge * len(x), 1e-9])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ fitted, -30, 30)))
        slope = points.T @ (y - p) - penalty @ fitted
        curve = (points * (p * (1 - p))[:, None]).T @ points + penalty
        step = np.linalg.solve(curve, slope)
        fitted += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(fitted[0] / scale), float(fitted[1])
