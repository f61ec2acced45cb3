"""Classifier chain of sparse logistic regressions, each using earlier predictions as features.

See Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label classification", 2011.
"""

from typing import NamedTuple

import numpy as np

_ITERATIONS = 60
_L1, _L2 = 0.5, 0.01
_MAX_POSITIVE_WEIGHT = 5


class Features(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with one row per sample."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def with_column(self, values: np.ndarray) -> "Features":
        n_rows, n_columns = self.shape
        return Features(
            np.concatenate([self.rows, np.arange(n_rows)]),
            np.concatenate([self.columns, np.full(n_rows, n_columns)]),
            np.concatenate([self.values, values]),
            (n_rows, n_columns + 1),
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * self.row_sums(weights))


def fit_chain(
    features: Features, targets: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Fit one model per column of `targets` and return their weights in column order.

    Each weight vector covers the features, then the intercept, then each earlier target's
    probability. Training uses out-of-fold predictions for those probabilities, so that they are
    no more accurate than they will be at inference time.
    """
    all_rows_mask = np.ones(len(folds), bool)
    features = features.with_column(all_rows_mask)
    chain = []
    for i, target in enumerate(targets.T):
        if i:
            features = features.with_column(
                predict_out_of_fold(features, targets[:, i - 1], folds)
            )
        chain.append(_fit_logistic_regression(features, target, all_rows_mask))
    return chain


def predict_out_of_fold(
    features: Features, target: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each sample's probability with a model fitted on the other folds."""
    predictions = np.zeros(len(folds))
    for fold in np.unique(folds):
        test_mask = folds == fold
        predictions[test_mask] = features.probabilities(
            _fit_logistic_regression(features, target, ~test_mask)
        )[test_mask]
    return predictions


def predict_chain(features: Features, chain: list[np.ndarray]) -> list[np.ndarray]:
    """Predict probabilities for each target, in chain order."""
    predictions = [np.ones(features.shape[0])]
    for weights in chain:
        features = features.with_column(predictions[-1])
        predictions.append(features.probabilities(weights))
    return predictions[1:]


def _fit_logistic_regression(
    features: Features, target: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit an elastic-net logistic regression using damped Newton steps on all weights at once.

    When positives are the minority class, they are upweighted by at most `_MAX_POSITIVE_WEIGHT`.
    """
    positive_weight = np.clip(
        np.sum(train_mask & (target == 0)) / max(target[train_mask].sum(), 1),
        1,
        _MAX_POSITIVE_WEIGHT,
    )
    sample_weights = train_mask * np.where(target, positive_weight, 1)
    weights = lookahead = np.zeros(features.shape[1])
    # Scale each sample's curvature by its feature sum so the joint update does not overshoot.
    curvature_scale = features.row_sums(np.ones_like(weights)) * sample_weights
    for _ in range(_ITERATIONS):
        predictions = features.probabilities(lookahead)
        gradient = (
            features.column_sums((predictions - target) * sample_weights)
            + _L2 * lookahead
        )
        curvature = (
            features.column_sums(predictions * (1 - predictions) * curvature_scale)
            + _L1
        )
        newton_weights = lookahead - gradient / curvature
        soft_thresholded = np.sign(newton_weights) * np.maximum(
            np.abs(newton_weights) - _L1 / curvature, 0
        )
        step = np.clip(soft_thresholded - weights, -1, 1)
        weights, lookahead = weights + step, weights + 1.7 * step
    return weights
