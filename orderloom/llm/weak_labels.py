"""Weak supervision: train a classifier from noisy labeling functions, without ground truth.

Based on Ratner et al., "Data Programming" (NeurIPS 2016). Vote aggregation and training both use a
table of distinct vote patterns and their counts, whose size is independent of the corpus size.
"""

import numpy as np

_ITERATIONS = 50
# Weight of the prior, in pseudo-observations.
_PRIOR_WEIGHT = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_MIN_BASE_RATE = 0.05
_L2_PENALTY = 0.01


def aggregate_votes(
    votes: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
    guesses: np.ndarray,
    highest_rates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's reliability and each pattern's positive-class probability.

    ``votes`` has a row per pattern and a column per labeling function: 1, -1 or 0 (abstain).
    ``groups`` one-hot encodes each pattern's group. Group base rates are also estimated, capped at
    ``highest_rates``. Expectation-maximisation starts from the prior reliabilities in ``guesses``.
    Every labeling function is assumed to be better than chance, which prevents label switching.
    """
    reliabilities = guesses
    base_rates = highest_rates / 2
    for _ in range(_ITERATIONS):
        posteriors = _sigmoid(
            groups @ _logit(base_rates) + votes @ _logit(reliabilities)
        )
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = _smoothed_rate(
            correct_votes, counts @ (votes != 0), guesses
        ).clip(*_RELIABILITY_RANGE)
        base_rates = _smoothed_rate(
            (counts * posteriors) @ groups, counts @ groups, highest_rates / 2
        )
        base_rates = base_rates.clip(_MIN_BASE_RATE, highest_rates)
    return reliabilities, posteriors


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels using damped Newton steps and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (predicted - soft_labels)) + _L2_PENALTY * weights
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.lstsq(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)[
            0
        ]
        weights -= step / max(np.abs(step).max(), 1)
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
