"""Train a linear support vector machine on a bounded set of sparse examples."""

from collections.abc import Sequence

import numpy as np

_MAX_EPOCHS = 100
_TOLERANCE = 0.02
_NEWTON_STEPS = 100
_RIDGE = 1e-6


def fit_linear_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    size: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the ``size`` weights and the bias that minimise ``|w|^2 / 2 + cost * hinge loss``.

    Each example is a sparse vector of unique feature indices and their values, labelled 1 or -1.
    The bias is the weight of a constant feature equal to 1. Uses dual coordinate descent (Hsieh et
    al., 2008): each step solves exactly for one example's dual variable, clipped to ``[0, cost]``.
    """
    weights, bias = np.zeros(size), 0.0
    alphas = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(examples)):
            (features, values), label = examples[index], labels[index]
            gradient = label * (weights[features] @ values + bias) - 1
            new_alpha = min(
                max(alphas[index] - gradient / (values @ values + 1), 0), cost
            )
            if step := new_alpha - alphas[index]:
                alphas[index] = new_alpha
                weights[features] += step * label * values
                bias += step * label
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE * min(cost, 1):
            break
    return weights, float(bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that calibrate margins to probabilities (Platt, 1999).

    Targets are smoothed by the class counts, so the fit stays finite for separable classes, a
    single class or empty input.
    """
    n_positive = np.sum(labels > 0)
    n_negative = np.sum(labels < 0)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (probs - targets) + _RIDGE * coefs)
        coefs -= step / max(np.abs(step).max(), 1)
    return float(coefs[0]), float(coefs[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(values / 2)) / 2
