"""Evaluation metrics as aggregate expressions, so that several can be computed in one pass over the predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, try_divide, when

from tallyline.ml.models import PREDICTED_CLASS_COL, PREDICTION_COL
from tallyline.ml.preparation import drop_incomplete_rows, is_complete
from tallyline.operators.encoding import with_quantile_bucket


def rmse(label: Column, prediction: Column) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring rows where either value is null."""
    error = label - prediction
    return sqrt(avg(error * error))


def accuracy(label: Column, predicted: Column) -> Column:
    """Return an aggregate expression for accuracy over labelled rows. Null predictions count as incorrect."""
    return try_divide(count_if(label == predicted), count(label))


def compute_regression_metrics(
    scored_df: DataFrame, label: str, baseline: float | Column
) -> DataFrame:
    """Return one row with the evaluated and skipped row counts and the RMSE of the model and the baseline.

    The baseline is a constant prediction, usually the mean training label. A useful model must outperform it.
    """
    is_valid = is_complete(scored_df, [label, PREDICTION_COL])
    actual = when(is_valid, col(label))
    return scored_df.withColumn("_baseline", lit(baseline)).agg(
        count_if(is_valid).alias("test_rows"),
        count_if(~is_valid).alias("skipped_rows"),
        rmse(actual, col(PREDICTION_COL)).alias("rmse"),
        rmse(actual, col("_baseline")).alias("baseline_rmse"),
    )


def compute_calibration(
    scored_df: DataFrame, label: str, num_buckets: int = 10
) -> DataFrame:
    """Return the row count, mean prediction and mean label for each quantile bucket of the prediction.

    A gap between the two means shows that the model is biased in that bucket, even if its overall error is low.
    """
    complete_df = drop_incomplete_rows(
        scored_df.select(label, PREDICTION_COL), [label, PREDICTION_COL]
    )
    return (
        with_quantile_bucket(complete_df, PREDICTION_COL, num_buckets)
        .groupBy("bucket")
        .agg(
            count("*").alias("test_rows"),
            avg(PREDICTION_COL).alias("predicted"),
            avg(label).alias("observed"),
        )
    )


def compute_class_metrics(scored_df: DataFrame, label: str) -> DataFrame:
    """Return the actual and predicted row counts, precision and recall for each class."""
    outcomes_df = scored_df.select(
        label,
        PREDICTED_CLASS_COL,
        (col(label) == col(PREDICTED_CLASS_COL)).alias("hit"),
    )
    unpivoted_df = outcomes_df.unpivot(
        "hit", [label, PREDICTED_CLASS_COL], "role", "class"
    )
    is_actual = col("role") == label
    actual_count = count_if(is_actual)
    predicted_count = count_if(~is_actual)
    true_positives = count_if(is_actual & col("hit"))
    return unpivoted_df.groupBy(col("class").alias(label)).agg(
        actual_count.alias("actual_rows"),
        predicted_count.alias("predicted_rows"),
        try_divide(true_positives, predicted_count).alias("precision"),
        try_divide(true_positives, actual_count).alias("recall"),
    )
