"""Logistic regression over hashed sparse features.

The fit runs in one task over a sample whose size the caller bounds; scoring needs
only the returned weights, so it can run inside any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -60.0, 60.0))))


def fit_weights(sample: DataFrame, buckets: int, epochs: int = 6, rate: float = 0.05,
                shrink: float = 5e-4) -> tuple[np.ndarray, float]:
    """Weights (one per bucket) and intercept that predict ``target``, a probability.

    ``sample`` holds ``ids`` array<int> and ``vals`` array<float> per row; repeated
    ids are not allowed within a row. Rows are visited in a fixed shuffled order with
    per-weight step sizes that shrink as gradients add up. An empty sample gives
    zero weights.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [r for b in batches for r in zip(b["ids"], b["vals"], b["target"])]
        rows.sort(key=lambda r: (len(r[0]), r[0].tobytes(), r[2]))
        mean = float(np.clip(np.mean([r[2] for r in rows]), 1e-4, 1 - 1e-4)) if rows else 0.5
        weights, steps = np.zeros(buckets), np.full(buckets, 1e-8)
        intercept, step = float(np.log(mean / (1 - mean))), 1e-8
        order = np.random.default_rng(0)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                ids, vals, target = rows[i]
                error = sigmoid(intercept + float(weights[ids] @ vals)) - target
                gradient = error * vals + shrink * weights[ids]
                steps[ids] += gradient * gradient
                weights[ids] -= rate * gradient / np.sqrt(steps[ids])
                step += error * error
                intercept -= rate * error / np.sqrt(step)
        yield pd.DataFrame({"weights": [weights.astype(np.float32)], "intercept": [intercept]})

    row = sample.select("ids", "vals", "target").repartition(1).mapInPandas(
        fit, "weights array<float>, intercept double").first()
    return np.array(row["weights"], np.float32), row["intercept"]
