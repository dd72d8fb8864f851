"""Logistic regression on a small number of features, used to convert scores to probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1
) -> tuple[np.ndarray, float]:
    """Return the coefficients that minimize the weighted, L2-regularized log loss, and that loss."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + ridge * coefficients @ coefficients / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge * coefficients
        hessian = (features.T * weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(gradient)), gradient)
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=loss
        )
        if np.abs(step).max() < 1e-8:
            break
    return coefficients, loss(coefficients)
