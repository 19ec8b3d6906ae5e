"""Fit a linear classifier to counts of positive and unlabelled examples.

Uses the non-negative risk from Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). The class prior comes from the best-bin estimator of Garg et al.,
"Mixture Proportion Estimation and PU Learning" (2021).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 600
LEARNING_RATE = 0.1

# Weight of the estimator's confidence bound, which prevents it from relying on a few top-scoring examples.
_CONFIDENCE_PENALTY = 0.5


class ExampleCounts(NamedTuple):
    """Distinct feature combinations, with their active feature indices and their counts in each sample."""

    features: np.ndarray
    feature_count: int
    positives: np.ndarray
    unlabelled: np.ndarray

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.positives / self.positives.sum(),
            self.unlabelled / self.unlabelled.sum(),
        )


def estimate_prior(counts: ExampleCounts) -> float:
    """Estimate the fraction of positives among the unlabelled examples.

    In the top-scoring bin of a positive-versus-unlabelled classifier, all unlabelled examples are
    assumed positive, so the ratio of the two samples' fractions in that bin is the prior.
    """
    positive, unlabelled = counts.shares()
    weights, _ = _optimise_with_adam(
        counts, lambda margins: (positive + unlabelled) * _sigmoid(margins) - positive
    )
    descending_order = np.argsort(-weights[counts.features].sum(axis=1), kind="stable")
    top_positive = np.cumsum(positive[descending_order])
    top_unlabelled = np.cumsum(unlabelled[descending_order])
    confidence_bound = _CONFIDENCE_PENALTY * (
        counts.positives.sum() ** -0.5 + counts.unlabelled.sum() ** -0.5
    )
    best_cutoff = np.argmax(top_positive / (top_unlabelled + confidence_bound))
    return float(min(1.0, top_unlabelled[best_cutoff] / top_positive[best_cutoff]))


def minimise_risk(counts: ExampleCounts, prior: float) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative risk under the sigmoid loss.

    The risk on negatives is the risk on unlabelled examples minus the contribution of the positives. If
    this estimate falls below zero, the model is overfitting and the step performs gradient ascent on it.
    """
    positive, unlabelled = counts.shares()
    negative = unlabelled - prior * positive

    def compute_risk_gradient(margins: np.ndarray) -> np.ndarray:
        scores = _sigmoid(margins)
        costs = negative - prior * positive if negative @ scores >= 0 else -negative
        return costs * scores * (1 - scores)

    return _optimise_with_adam(counts, compute_risk_gradient)


def _optimise_with_adam(
    counts: ExampleCounts, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, float]:
    """Run full-batch Adam, given the risk gradient with respect to the margins. More positives need less weight decay."""
    features = np.column_stack(
        [counts.features, np.full(len(counts.features), counts.feature_count)]
    )
    weight_decay = 0.1 / counts.positives.sum()
    weights, first_moment, second_moment = np.zeros((3, counts.feature_count + 1))
    for step in range(1, TRAINING_STEPS + 1):
        margin_gradients = gradient_fn(weights[features].sum(axis=1))
        gradient = np.bincount(
            features.ravel(),
            np.repeat(margin_gradients, features.shape[1]),
            len(weights),
        )
        gradient += weight_decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights = (
            weights
            - LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
    return weights[:-1], float(weights[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
