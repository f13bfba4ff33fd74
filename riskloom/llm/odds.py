"""Numerically stable sigmoid and log loss."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean negative log-likelihood of binary (0/1) labels."""
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))
