"""Holdout evaluation for classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyline.functions.sampling import SEED
from tallyline.ml.metrics import accuracy
from tallyline.ml.models import PREDICTED_CLASS_COL, fit_pipeline
from tallyline.ml.preparation import drop_incomplete_rows
from tallyline.operators.splits import TRAIN_TEST_WEIGHTS, with_split


class HoldoutResult(NamedTuple):
    """A fitted classifier and its predictions."""

    model: PipelineModel
    rows: DataFrame


def classify_with_holdout(
    df: DataFrame,
    estimator: Estimator,
    features: Sequence[str],
    label: str,
    key: str,
    seed: int = SEED,
) -> HoldoutResult:
    """Train a classifier for a string label on 80% of the keys, then predict the class of every complete row.

    Each row includes its ``split`` and the test set ``accuracy``. The split depends only on the key and the seed,
    so different estimators are compared on the same rows. Classes unseen in training count as misclassified.
    """
    split_df = with_split(
        drop_incomplete_rows(df, [*features, label]), TRAIN_TEST_WEIGHTS, key, seed
    )
    model = fit_pipeline(
        split_df.filter(col("split") == "train"), estimator, features, label
    )
    accuracy_df = model.transform(split_df.filter(col("split") == "test")).agg(
        accuracy(col(label), col(PREDICTED_CLASS_COL))
    )
    predictions_df = model.transform(split_df).select(
        key, label, "split", PREDICTED_CLASS_COL, accuracy_df.scalar().alias("accuracy")
    )
    return HoldoutResult(model, predictions_df)
