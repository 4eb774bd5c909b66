"""Brute-force evaluation metrics for models, nearest-neighbour lists and embeddings."""

import numpy as np


def area_under_roc(labels, scores) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def pairwise_distances(points) -> np.ndarray:
    """Return the Euclidean distance matrix with the diagonal set to infinity."""
    points = np.asarray(points, np.float64)
    points = points - points.mean(axis=0)
    squared_norms = (points**2).sum(axis=1)
    distances = np.sqrt(
        np.maximum(squared_norms[:, None] + squared_norms - 2 * points @ points.T, 0)
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def trustworthiness(vectors, embedding, k: int = 10) -> float:
    """Return the trustworthiness score, 1 if all k nearest neighbours are preserved (Venna and Kaski, 2001)."""
    original_distances = pairwise_distances(vectors)
    num_points = len(embedding)
    embedded_neighbours = np.argpartition(pairwise_distances(embedding), k, axis=1)[
        :, :k
    ]
    rank_penalty = 0
    for distance in np.take_along_axis(
        original_distances, embedded_neighbours, axis=1
    ).T:
        rank_penalty += np.maximum(
            (original_distances < distance[:, None]).sum(axis=1) + 1 - k, 0
        ).sum()
    return float(1 - 2 * rank_penalty / (num_points * k * (2 * num_points - 3 * k - 1)))


def principal_components(vectors) -> np.ndarray:
    """Project the vectors onto their top two principal components."""
    centred = np.asarray(vectors, np.float64) - np.mean(vectors, axis=0)
    return centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -2:]
