"""Brute-force NumPy reference implementations of the library's Spark computations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyline.sources.tables import Table


def load_complete_rows(
    table: Table, data_dir: str, columns: Sequence[str] | None = None
) -> pd.DataFrame:
    """Load the table, dropping rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return pd.read_parquet(table.path_in(data_dir)).dropna(subset=columns)


def to_matrix(pdf: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float matrix, with nulls as NaN."""
    return pdf[list(columns)].astype(float).to_numpy()


def rmse(labels: np.ndarray, predictions: np.ndarray | float) -> float:
    """Compute the root mean squared error."""
    return float(np.sqrt(np.mean((labels - predictions) ** 2)))


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, reg_param: float, l1_ratio: float
) -> tuple[np.ndarray, float]:
    """Minimise MLlib's elastic-net objective by coordinate descent and return the coefficients and intercept."""
    has_variance = np.ptp(x, axis=0) > 0
    scale = np.where(has_variance, x.std(axis=0), 1)
    x_scaled = (x - x.mean(axis=0)) / scale
    weights = np.zeros(x.shape[1])
    residual = np.array(y - y.mean())
    for _ in range(3000):
        prev_weights = weights.copy()
        for column in np.flatnonzero(has_variance):
            rho = np.mean(x_scaled[:, column] * residual) + weights[column]
            soft_thresholded = np.sign(rho) * max(abs(rho) - reg_param * l1_ratio, 0)
            weights[column] = soft_thresholded / (
                1 + reg_param * (1 - l1_ratio) / np.std(y)
            )
            residual -= x_scaled[:, column] * (weights[column] - prev_weights[column])
        if np.abs(weights - prev_weights).max() < 1e-9:
            break
    return weights / scale, y.mean() - x.mean(axis=0) @ (weights / scale)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between ``points`` and ``other_points``."""
    return sum(
        (points[:, [axis]] - other_points[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from its squared distances to all points."""
    scores = []
    cluster_masks = {label: labels == label for label in set(labels)}
    for distances, own_label in zip(squared_distances(points, points), labels):
        cluster_size = cluster_masks[own_label].sum()
        within = distances[cluster_masks[own_label]].sum() / max(cluster_size - 1, 1)
        between = min(
            distances[mask].mean()
            for label, mask in cluster_masks.items()
            if label != own_label
        )
        scores.append(
            0.0
            if cluster_size == 1 or within == between
            else (between - within) / max(within, between)
        )
    return np.array(scores)
