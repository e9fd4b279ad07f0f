"""Sparse logistic regression on binary features and a few real-valued inputs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from feedmirror.llm.runs import RaggedArray

_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class. The result is negative for empty input."""
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))


def log_odds_deviation(labels: np.ndarray, prior: float) -> float:
    """Return the absolute difference between the ``log_odds`` of a feature's rows and ``prior``, floored at 1."""
    return max(abs(log_odds(labels) - prior), 1.0)


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log odds."""

    intercept: float
    feature_weights: np.ndarray
    input_weights: np.ndarray

    def probabilities(self, features: RaggedArray, inputs: np.ndarray) -> np.ndarray:
        """Predict probabilities from each row's active feature indices and a matrix with one column per input."""
        feature_scores = RaggedArray(
            self.feature_weights[features.values], features.bounds
        ).sums()
        return sigmoid(self.intercept + feature_scores + inputs @ self.input_weights)


def fit_logistic(
    rows_by_feature: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    l1: float,
    l2: float,
) -> LogisticModel:
    """Minimise log loss with an elastic net penalty, using coordinate descent with Newton steps.

    Rows with NaN labels are ignored. The ``l1`` penalty (absolute weights) keeps uninformative weights at zero, so
    long texts do not accumulate noise from neutral words. The ``l2`` penalty (half the squared weights) spreads
    weight across correlated words, so each still contributes on its own. Feature weights are divided by their
    ``log_odds_deviation`` in the penalty, so a rare word seen in only one class can determine the prediction.
    """
    is_labelled = ~np.isnan(labels)
    labelled_rows = np.flatnonzero(is_labelled)
    prior = log_odds(labels[is_labelled])
    columns = [(rows[is_labelled[rows]], 1.0) for rows in rows_by_feature]
    scales = np.array(
        [log_odds_deviation(labels[rows], prior) for rows, _ in columns]
        + [1.0] * inputs.shape[1]
    )
    l1_penalties = [*(l1 / scales), l1]
    l2_penalties = [*(l2 / scales**2), 0.0]
    columns += [(labelled_rows, column[is_labelled]) for column in inputs.T]
    columns.append((labelled_rows, 1.0))

    weights = np.zeros(len(columns))
    margins = np.full(len(labels), prior)
    nonempty_indices = [index for index, (rows, _) in enumerate(columns) if len(rows)]
    for iteration in range(_MAX_ITERATIONS):
        # Zero weights rarely change, so only revisit them every fifth iteration.
        is_full_pass, max_step = iteration % 5 == 0, 0.0
        for index in nonempty_indices if is_full_pass else np.flatnonzero(weights):
            rows, values = columns[index]
            probs = sigmoid(margins[rows])
            gradient = ((probs - labels[rows]) * values).sum() + l2_penalties[
                index
            ] * weights[index]
            hessian = (
                (probs * (1 - probs) * values**2).sum() + l2_penalties[index] + 1e-6
            )
            newton_weight = weights[index] - gradient / hessian
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - l1_penalties[index] / hessian, 0.0
            )
            if step := min(max(soft_thresholded - weights[index], -1.0), 1.0):
                weights[index] += step
                margins[rows] += step * values
                max_step = max(max_step, abs(step))
        if is_full_pass and max_step < _CONVERGENCE_TOLERANCE:
            break
    return LogisticModel(
        prior + weights[-1],
        weights[: len(rows_by_feature)],
        weights[len(rows_by_feature) : -1],
    )
