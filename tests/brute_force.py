"""Single-machine reference implementations used to verify the distributed results."""

from __future__ import annotations

import numpy as np


def compute_pairwise_scores(
    queries: np.ndarray, items: np.ndarray, metric: str
) -> np.ndarray:
    if metric.endswith("euclidean"):
        squared_distances = np.stack(
            [((items - query) ** 2).sum(axis=1) for query in queries]
        )
        return (
            squared_distances
            if metric == "squared_euclidean"
            else np.sqrt(squared_distances)
        )
    dot_products = queries @ items.T
    if metric == "dot_product":
        return dot_products
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
    )
    return dot_products / np.where(norm_products > 0, norm_products, 1)


def rank_items(scores: np.ndarray, metric: str) -> np.ndarray:
    """Return item indices from best to worst for each query, breaking ties by lowest index."""
    sort_keys = scores.round(9) if metric.endswith("euclidean") else -scores.round(9)
    return np.argsort(sort_keys, axis=1, kind="stable")


def roc_auc(labels: np.ndarray, probabilities: np.ndarray) -> float | None:
    differences = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    return float((np.sign(differences) + 1).mean() / 2) if differences.size else None


def log_loss(labels: np.ndarray, probabilities: np.ndarray) -> float:
    likelihoods = np.where(labels == 1, probabilities, 1 - probabilities)
    return float(-np.log(likelihoods.clip(1e-12, 1 - 1e-12)).mean())


def standardise(features: np.ndarray, train: np.ndarray) -> np.ndarray:
    scale = np.where(
        np.ptp(features[train], axis=0) > 0, features[train].std(axis=0), 1
    )
    return (features - features[train].mean(axis=0)) / scale


def fit_predict_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    train: np.ndarray,
    c: float = 0.001,
    weighted: bool = False,
) -> np.ndarray:
    """Fit logistic regression on the standardised training rows; return all rows' probabilities.

    The solver uses a fixed upper bound on the Hessian, which converges slowly but is independent
    of Newton's method. If `weighted`, minority-class rows are weighted by the class size ratio.
    """
    design = np.column_stack([standardise(features, train), np.ones(len(labels))])
    x, y = design[train], labels[train]
    class_counts = np.bincount(y)
    sample_weights = c * (
        class_counts.max() / class_counts[y] if weighted else np.ones(len(y))
    )
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    inv_hessian_bound = np.linalg.inv((x.T * sample_weights) @ x / 4 + penalty)
    weights, step = np.zeros(design.shape[1]), np.inf
    while np.abs(step).max() > 1e-13:
        step = inv_hessian_bound @ (
            x.T @ (sample_weights * (_sigmoid(x @ weights) - y)) + penalty @ weights
        )
        weights -= step
    return _sigmoid(design @ weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
