"""Online training of linear classifiers on sparse examples: FTRL logistic regression and a linear SVM."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starclean.llm.tokens import lengths_to_offsets


@dataclass(frozen=True)
class Examples:
    """Sparse examples in CSR format: row i has distinct ``features`` and their ``values`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def concatenate(cls, batches: list["Examples"]) -> "Examples":
        sizes, features, values = zip(
            *(
                (np.diff(batch.bounds), batch.features, batch.values)
                for batch in batches
            )
        )
        return cls(
            lengths_to_offsets(np.concatenate(sizes)),
            np.concatenate(features),
            np.concatenate(values),
        )

    def shuffled(self, epochs: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each example's index, features and values once per epoch, shuffled with a fixed seed."""
        rng = np.random.default_rng(0)
        offsets = self.bounds.tolist()
        for _ in range(epochs):
            for row in rng.permutation(len(offsets) - 1).tolist():
                yield row, self.features[offsets[row] : offsets[row + 1]], self.values[
                    offsets[row] : offsets[row + 1]
                ]


def sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_ftrl(
    examples: Examples,
    labels: np.ndarray,
    n_features: int,
    *,
    epochs: int,
    l1: float,
    alpha: float = 1.0,
    beta: float = 1.0,
    dropout: float = 0.0,
) -> np.ndarray:
    """Fit logistic regression on 0/1 labels with FTRL-Proximal, Algorithm 1 of McMahan et al. (2013).

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    A weight is exactly zero while its adjusted gradient sum is within ``l1`` of zero. Each step drops
    features with probability ``dropout``. The last feature, reserved for the intercept, is always kept,
    as is one of the strongest positive contributors, so the label is not attributed to spurious features.
    """
    grad_sums = np.zeros(n_features)
    grad_norms = np.zeros(n_features)
    rng = np.random.default_rng(1)

    def compute_weights(indices) -> np.ndarray:
        return (
            (np.clip(grad_sums[indices], -l1, l1) - grad_sums[indices])
            * alpha
            / (beta + grad_norms[indices])
        )

    for row, features, values in examples.shuffled(epochs):
        weights = compute_weights(features)
        draws = rng.random(len(values))
        priorities = weights * values * draws
        values = values * (
            (draws >= dropout)
            | (features == n_features - 1)
            | (priorities == priorities.max(initial=0))
        )
        gradient = (sigmoid(weights @ values) - labels[row]) * values
        updated_norms = np.hypot(grad_norms[features], gradient)
        grad_sums[features] += (
            gradient - (updated_norms - grad_norms[features]) / alpha * weights
        )
        grad_norms[features] = updated_norms
    return compute_weights(slice(None))


def fit_svm(
    examples: Examples,
    labels: np.ndarray,
    n_features: int,
    *,
    epochs: int,
    cost: float = 1.0,
) -> np.ndarray:
    """Fit a linear support vector machine on -1/+1 labels, with squared hinge loss and no intercept.

    The solver is dual coordinate descent, as in Hsieh et al. (2008).
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(labels))
    ridge = 0.5 / cost
    for row, features, values in examples.shuffled(epochs):
        gradient = (
            labels[row] * (weights.take(features) @ values) - 1 + ridge * duals[row]
        )
        if gradient < 0 or duals[row] > 0:
            step = max(-duals[row], -gradient / (values @ values + ridge))
            duals[row] += step
            weights[features] += step * labels[row] * values
    return weights
