"""Regression, clustering and classification queries on the sample datasets."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyline.ml import clustering, learners, linear
from tallyline.ml.holdout import classify_with_holdout
from tallyline.ml.metrics import compute_class_metrics
from tallyline.ml.preparation import unpack_array
from tallyline.plans import species_model
from tallyline.queries.sql_parts import build_not_missing_condition
from tallyline.sources.files import scratch_folder
from tallyline.sources.tables import (
    FLOWER_MEASUREMENTS,
    FLOWER_SAMPLES,
    REGRESSION_SAMPLES,
    WINE_MEASUREMENTS,
    WINE_SAMPLES,
)

_FEATURES_PER_SAMPLE = 10


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net on the precomputed feature vectors and return its coefficients and training metrics."""
    samples, feature_cols = unpack_array(
        REGRESSION_SAMPLES.load(spark, data_dir), "features", _FEATURES_PER_SAMPLE
    )
    return linear.coefficient_report(
        spark, linear.fit_linear_regression(samples, feature_cols, "label")
    ).select(
        col("position").alias("term"),
        "coefficient",
        col("train_rows").alias("samples"),
        F.round("rmse", 3).alias("rmse"),
        F.round("r2", 3).alias("r2"),
    )


def wine_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the wines with k-means (k=3) and return the assignments and silhouette score."""
    wines = clustering.assign_kmeans_clusters(
        WINE_SAMPLES.load(spark, data_dir), WINE_MEASUREMENTS
    )
    return wines.drop(*WINE_MEASUREMENTS)


def wine_choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the wines for k from 2 to 6 and flag the k with the best silhouette score."""
    wines = clustering.compare_cluster_counts(
        WINE_SAMPLES.load(spark, data_dir), WINE_MEASUREMENTS
    )
    return wines.select("k", "sample_id", "cluster", "silhouette", "is_best")


def wine_kmeans_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the wines with k-means, using the customer segment means as initial centroids."""
    wines = clustering.kmeans_from_group_means(
        WINE_SAMPLES.load(spark, data_dir), WINE_MEASUREMENTS, "customer_segment"
    )
    return wines.drop(*WINE_MEASUREMENTS)


def wine_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer segment's silhouette score from the wine measurements."""
    wines = WINE_SAMPLES.load(spark, data_dir)
    return clustering.silhouette_by_cluster(
        wines, WINE_MEASUREMENTS, "customer_segment"
    )


WINE_SEGMENT_SILHOUETTE_SQL = f"""
WITH measured AS (
         UNPIVOT (FROM wine_samples WHERE customer_segment IS NOT NULL AND {build_not_missing_condition(*WINE_MEASUREMENTS)})
         ON {", ".join(WINE_MEASUREMENTS)} INTO NAME measurement VALUE x
     ),
     segments AS (
         SELECT customer_segment AS other, measurement, count(*) AS n, sum(x) AS total, sum(x * x) AS squares
         FROM measured GROUP BY ALL
     ),
     distances AS (
         SELECT sample_id, customer_segment, customer_segment = other AS own,
                sum(n * x * x - 2 * x * total + squares) / nullif(n - own::INTEGER, 0) AS mean_distance
         FROM measured JOIN segments USING (measurement) GROUP BY sample_id, customer_segment, other, n
     ),
     scores AS (
         SELECT customer_segment,
                min(mean_distance) FILTER (own) AS a, min(mean_distance) FILTER (NOT own) AS b,
                CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                     ELSE (b - a) / greatest(a, b) END AS score
         FROM distances GROUP BY sample_id, customer_segment
     )
SELECT customer_segment, count(*) AS samples, avg(score) AS silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY customer_segment
"""


def flower_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flower's species with a decision tree and report accuracy on a 20% holdout."""
    return _classify_flowers(spark, data_dir, learners.tree_classifier())


def flower_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flower's species with a 10-tree random forest and report accuracy on a 20% holdout."""
    return _classify_flowers(spark, data_dir, learners.forest_classifier())


def flower_class_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's holdout precision and recall per species, which accuracy alone doesn't show."""
    return compute_class_metrics(
        flower_random_forest(spark, data_dir).filter(col("split") == "test"), "species"
    )


def flower_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flower's species with logistic regression and report accuracy on a 20% holdout."""
    return _classify_flowers(spark, data_dir, learners.logistic_classifier())


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 56 random forest hyperparameter combinations by species prediction accuracy and flag the best."""
    return species_model.train_model(
        spark, FLOWER_SAMPLES.path_in(data_dir), scratch_folder(spark, "species-model")
    )


def predict_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save and reload the species classifier, then write and return predictions for every flower."""
    input_path = FLOWER_SAMPLES.path_in(data_dir)
    model_path = scratch_folder(spark, "species-model")
    species_model.train_model(spark, input_path, model_path)
    return species_model.predict(
        spark, model_path, input_path, scratch_folder(spark, "species")
    )


def _classify_flowers(
    spark: SparkSession, data_dir: str, learner: Estimator
) -> DataFrame:
    flowers = FLOWER_SAMPLES.load(spark, data_dir)
    return classify_with_holdout(
        flowers, learner, FLOWER_MEASUREMENTS, label="species", key="sample_id"
    ).rows
