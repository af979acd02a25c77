"""Logistic regression on aggregated example counts, for classifiers with few features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def fit_logistic(
    training_df: DataFrame, prior: Sequence[float], pull: float
) -> list[float]:
    """Fit weights on `inputs` and `label`, L2-regularized towards `prior` with strength `pull`.

    Identical rows are counted in Spark and collected to the driver, so features must be rounded
    to keep cardinality low. Returns the prior if there are no examples.
    """
    histogram = sorted(training_df.groupBy("inputs", "label").count().collect())
    features = np.array([row.inputs for row in histogram], float).reshape(
        -1, len(prior)
    )
    labels, counts = np.array([row[1:] for row in histogram], float).reshape(-1, 2).T
    weights = np.array(prior, float)
    for _ in range(60):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + pull * (weights - prior)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights.tolist()
