"""Tests for k-means and silhouette scores against brute-force pairwise computations."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator

from tallyline.ml import clustering
from tallyline.ml.preparation import assembler_stage
from tallyline.queries import sample_models
from tallyline.session import create_summary_df
from tallyline.sources.tables import WINE_MEASUREMENTS, WINE_SAMPLES
from tests.brute_force import (
    load_complete_rows,
    to_matrix,
    silhouettes,
    squared_distances,
)
from tests.comparing import assert_rows


def with_measurements(result, data_dir):
    wines = load_complete_rows(WINE_SAMPLES, data_dir, WINE_MEASUREMENTS).drop(
        columns="customer_segment"
    )
    joined = wines.merge(result, on="sample_id", how="outer", validate="1:1")
    assert len(joined) == len(wines) == len(result)
    return joined


def nearest_centroid_match_rate(wines):
    centroids = wines.groupby("cluster")[list(WINE_MEASUREMENTS)].mean()
    nearest = squared_distances(
        to_matrix(wines, WINE_MEASUREMENTS), centroids.to_numpy()
    ).argmin(axis=1)
    return np.mean(centroids.index[nearest] == wines.cluster)


def test_kmeans_separates_wines_into_three_clusters(spark, sample_dir):
    wines = with_measurements(
        sample_models.wine_kmeans_clusters(spark, sample_dir).toPandas(), sample_dir
    )
    silhouette = silhouettes(
        to_matrix(wines, WINE_MEASUREMENTS), wines.cluster.to_numpy()
    ).mean()
    assert (
        set(wines.cluster) == {0, 1, 2} and nearest_centroid_match_rate(wines) >= 0.97
    )
    assert set(wines.silhouette) == {round(silhouette, 4)} and silhouette >= 0.7


def test_best_cluster_count_has_highest_silhouette(spark, awkward_dir):
    fits = sample_models.wine_choose_cluster_count(spark, awkward_dir).toPandas()
    scores = {}
    for k, fit in fits.groupby("k"):
        wines = with_measurements(fit, awkward_dir)
        scores[k] = silhouettes(
            to_matrix(wines, WINE_MEASUREMENTS), wines.cluster.to_numpy()
        ).mean()
        assert (
            set(wines.cluster) == set(range(k))
            and nearest_centroid_match_rate(wines) >= 0.9
        )
        assert list(wines.silhouette.unique()) == [pytest.approx(scores[k])]
    assert list(scores) == [2, 3, 4, 5, 6]
    assert (fits.is_best == (fits.k == max(scores, key=scores.get))).all()


def test_rejects_more_clusters_than_distinct_rows(spark):
    with pytest.raises(ValueError, match="2 different complete rows"):
        clustering.assign_kmeans_clusters(
            create_summary_df(spark, [(1.0,), (1.0,), (2.0,), (None,)], "x double"),
            ["x"],
        )


def test_segment_silhouettes_match_brute_force_and_mllib(spark, awkward_dir):
    wines = load_complete_rows(WINE_SAMPLES, awkward_dir)
    scores = silhouettes(
        to_matrix(wines, WINE_MEASUREMENTS), wines.customer_segment.to_numpy()
    )
    segments = wines.assign(score=scores).groupby("customer_segment").score
    expected = [
        (
            int(segment),
            len(segment_scores),
            float(segment_scores.mean()),
            float(scores.mean()),
        )
        for segment, segment_scores in segments
    ]
    assert_rows(sample_models.wine_segment_silhouette(spark, awkward_dir), expected)

    vectors = assembler_stage(WINE_MEASUREMENTS).transform(
        WINE_SAMPLES.load(spark, awkward_dir).dropna()
    )
    assert ClusteringEvaluator(predictionCol="customer_segment").evaluate(
        vectors
    ) == pytest.approx(scores.mean())


@pytest.mark.parametrize(
    ("groups", "wanted"), [([1, 1, 1, 1, 1], None), ([1, 1, 1, 2, 2], 0.0)]
)
def test_silhouette_is_none_for_one_cluster_and_zero_for_identical_clusters(
    spark, groups, wanted
):
    points = create_summary_df(
        spark, [(0.1, group) for group in groups], "x double, name int"
    )
    assert clustering.mean_silhouette(points, ["x"], "name") == wanted


def test_silhouette_matches_brute_force_with_many_clusters(spark):
    points = np.random.default_rng(5).normal(size=(450, 2))
    groups = np.arange(450) % 150
    labelled_points = [(*point, str(group)) for point, group in zip(points, groups)]
    df = create_summary_df(spark, labelled_points, "x double, y double, name string")
    assert clustering.mean_silhouette(df, ["x", "y"], "name") == pytest.approx(
        silhouettes(points, groups).mean()
    )


def test_kmeans_from_segments_matches_reference_kmeans(spark, data_dir):
    wines = with_measurements(
        sample_models.wine_kmeans_from_segments(spark, data_dir).toPandas(), data_dir
    )
    points = to_matrix(wines, WINE_MEASUREMENTS)
    labels = np.unique(wines.customer_segment.dropna())
    centroids = np.array(
        [points[wines.customer_segment == label].mean(axis=0) for label in labels]
    )
    for _ in range(20):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        for cluster_index in set(nearest):
            centroids[cluster_index] = points[nearest == cluster_index].mean(axis=0)
    distances = squared_distances(points, centroids)
    assert list(wines.cluster) == list(labels[distances.argmin(axis=1)])
    assert wines.distance.to_numpy() == pytest.approx(np.sqrt(distances.min(axis=1)))


def test_ties_resolve_to_smallest_label_and_no_groups_yield_null_clusters(spark):
    points = create_summary_df(
        spark, [(0.0, 7), (2.0, 7), (1.0, 3), (1.0, None)], "x double, name int"
    )
    expected = [
        (0.0, 7, 3, 1.0),
        (2.0, 7, 3, 1.0),
        (1.0, 3, 3, 0.0),
        (1.0, None, 3, 0.0),
    ]
    assert_rows(clustering.kmeans_from_group_means(points, ["x"], "name"), expected)
    assert_rows(
        clustering.kmeans_from_group_means(points.where("name IS NULL"), ["x"], "name"),
        [(1.0, None, None, None)],
    )
