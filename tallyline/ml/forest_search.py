"""Hyperparameter tuning for random forest classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.functions.sampling import SEED
from tallyline.ml.learners import forest_classifier
from tallyline.ml.tuning import (
    GridSearchResult,
    Hyperparameters,
    build_param_grid,
    grid_search,
)

# Default search grid of 56 hyperparameter combinations.
FOREST_GRID = build_param_grid(
    impurity=["entropy", "gini"],
    maxDepth=[2, 3, 4, 5],
    numTrees=[3, 6, 9, 12, 15, 18, 21],
)


def search_forests(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    param_grid: Sequence[Hyperparameters] = FOREST_GRID,
    seed: int = SEED,
) -> GridSearchResult:
    """Grid-search forests on an 80/20 train/validation split by key, then refit the most accurate on all rows."""
    return grid_search(
        df,
        {"forest": (forest_classifier(seed=seed), param_grid)},
        features,
        label,
        key,
        seed,
    )["forest"]
