"""Factories for tree-based and classification estimators with default hyperparameters, for use with ``fit_pipeline``.

Seeds are set explicitly because MLlib's default seed differs between Python processes.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from tallyline.functions.sampling import SEED

# Each level of each boosted tree costs a pass over the data, so use a high learning rate to need fewer rounds.
_BOOSTING_STEP_SIZE = 0.3


def tree_regressor(depth: int = 5, seed: int = SEED) -> DecisionTreeRegressor:
    """Create a decision tree regressor."""
    return DecisionTreeRegressor(maxDepth=depth, seed=seed)


def forest_regressor(
    trees: int = 12, depth: int = 7, seed: int = SEED
) -> RandomForestRegressor:
    """Create a random forest regressor. Splits sample 2/3 of the features, as the default 1/3 is too few with six."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.66", seed=seed
    )


def boosted_regressor(
    trees: int = 50, depth: int = 4, seed: int = SEED
) -> GBTRegressor:
    """Create a gradient-boosted regressor with squared error loss. ``fit_boosted`` selects the number of trees."""
    return GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=_BOOSTING_STEP_SIZE, seed=seed
    )


def tree_classifier(depth: int = 5, seed: int = SEED) -> DecisionTreeClassifier:
    """Create a decision tree classifier that splits on Gini impurity."""
    return DecisionTreeClassifier(impurity="gini", maxDepth=depth, seed=seed)


def forest_classifier(
    trees: int = 10, depth: int = 5, impurity: str = "gini", seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest classifier that samples sqrt(n) of the n features at each split."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        impurity=impurity,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


def boosted_classifier(
    trees: int = 50, depth: int = 4, seed: int = SEED
) -> GBTClassifier:
    """Create a gradient-boosted binary classifier. ``fit_boosted`` selects the number of trees."""
    return GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=_BOOSTING_STEP_SIZE, seed=seed
    )


def logistic_classifier(
    max_iter: int = 20, penalty: float = 1e-4
) -> LogisticRegression:
    """Create a multinomial logistic regression. The small penalty keeps coefficients finite on separable classes."""
    return LogisticRegression(family="multinomial", maxIter=max_iter, regParam=penalty)
