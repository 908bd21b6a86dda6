"""k-means clustering and silhouette scores on unscaled features, using squared Euclidean distance.

Distances are computed only between rows and centroids, never pairwise between rows.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zip_with,
)

from tallyline.ml.preparation import (
    FEATURES_COL,
    assembler_stage,
    drop_incomplete_rows,
    cache_training_rows,
)
from tallyline.session import in_parallel

CLUSTER_COL = "cluster"
KMEANS_SEED = 1

# Every task needs all centroids, so cap how many are collected to the driver.
MAX_CLUSTERS = 100_000

# Unroll up to this many squared differences per row into plain arithmetic; use a loop above that.
_MAX_UNROLLED_TERMS = 256

Point = Sequence[float]


@dataclass(frozen=True)
class ClusteringResult:
    """A fitted k-means model, which adds a ``cluster`` column, and its silhouette score on the training data."""

    k: int
    model: PipelineModel
    silhouette: float | None


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: int = KMEANS_SEED,
) -> list[ClusteringResult]:
    """Fit one k-means model per value of k in parallel, sharing one cached copy of the complete rows."""
    with cache_training_rows(df, features) as train_df:
        # The HyperLogLog estimate is exact at the low cardinalities that matter here.
        (distinct_count,) = train_df.agg(
            hll_sketch_estimate(hll_sketch_agg(xxhash64(*features)))
        ).first()
        if distinct_count < max(k_values):
            raise ValueError(
                f"{distinct_count} different complete rows can't form {max(k_values)} clusters"
            )

        def fit(k: int) -> ClusteringResult:
            model = Pipeline(
                stages=[
                    assembler_stage(features),
                    KMeans(k=k, seed=seed, predictionCol=CLUSTER_COL),
                ]
            ).fit(train_df)
            return ClusteringResult(
                k,
                model,
                mean_silhouette(model.transform(train_df), features, CLUSTER_COL),
            )

        return in_parallel(df.sparkSession, fit, k_values)


def assign_kmeans_clusters(
    df: DataFrame, features: Sequence[str], k: int = 3, seed: int = KMEANS_SEED
) -> DataFrame:
    """Return the complete rows with their ``cluster`` and the overall ``silhouette``, rounded to four decimals."""
    (result,) = fit_kmeans(df, features, [k], seed)
    clustered_df = result.model.transform(drop_incomplete_rows(df, features)).drop(
        FEATURES_COL
    )
    return clustered_df.withColumn(
        "silhouette", F.round(lit(result.silhouette).cast("double"), 4)
    )


def compare_cluster_counts(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int] = range(2, 7),
    seed: int = KMEANS_SEED,
) -> DataFrame:
    """Return each complete row once per ``k``, with its ``cluster`` and that model's ``silhouette`` and ``is_best``."""
    results = fit_kmeans(df, features, sorted(k_values), seed)
    best_result = max(
        results,
        key=lambda result: (
            -float("inf") if result.silhouette is None else result.silhouette
        ),
    )
    clustered_df = assembler_stage(features).transform(
        drop_incomplete_rows(df, features)
    )
    result_structs = []
    for result in results:
        clustered_df = (
            result.model.stages[-1]
            .transform(clustered_df)
            .withColumnRenamed(CLUSTER_COL, f"_of_{result.k}")
        )
        result_structs.append(
            struct(
                lit(result.k).alias("k"),
                col(f"_of_{result.k}").alias(CLUSTER_COL),
                lit(result.silhouette).cast("double").alias("silhouette"),
                lit(result is best_result).alias("is_best"),
            )
        )
    return clustered_df.select(*df.columns, inline(array(*result_structs)))


def kmeans_from_group_means(
    df: DataFrame, features: Sequence[str], group_col: str, max_iterations: int = 20
) -> DataFrame:
    """Run k-means initialised from group means. MLlib's DataFrame API does not accept initial centroids.

    Returns the complete rows, including those with a null group, with the nearest final centroid's group name as
    ``cluster`` and their ``distance`` to it. Ties go to the smallest name. Empty clusters keep their centroid.
    """
    complete_df = drop_incomplete_rows(df, features)
    cluster_stats = _compute_cluster_stats(complete_df, features, group_col)
    if not cluster_stats:
        null_cluster = lit(None).cast(df.schema[group_col].dataType)
        return complete_df.withColumns(
            {CLUSTER_COL: null_cluster, "distance": lit(None).cast("double")}
        )

    centroids = [stats.centre for stats in cluster_stats]
    with cache_training_rows(df, features) as train_df:
        for _ in range(max_iterations):
            assigned_df = _with_nearest_centroid(train_df, features, centroids)
            means = dict(
                assigned_df.groupBy("_nearest")
                .agg(array(*map(avg, features)))
                .collect()
            )
            new_centroids = [
                means.get(index, centroid) for index, centroid in enumerate(centroids)
            ]
            if new_centroids == centroids:
                break
            centroids = new_centroids

    cluster_name = get(
        _array_literal(
            [stats.name for stats in cluster_stats], dict(df.dtypes)[group_col]
        ),
        "_nearest",
    )
    assigned_df = _with_nearest_centroid(complete_df, features, centroids)
    return assigned_df.select(
        *df.columns, cluster_name.alias(CLUSTER_COL), sqrt("_least").alias("distance")
    )


def with_silhouette(
    df: DataFrame, features: Sequence[str], cluster_col: str
) -> DataFrame:
    """Return the complete, clustered rows with a ``silhouette`` score, which is null if there is only one cluster.

    The score compares a row's mean squared distance to the rest of its cluster with that to the nearest other
    cluster. The mean squared distance to a cluster's rows equals the squared distance to its centroid plus its
    variance, so one pass for the centroids and one for the scores replace a full pairwise comparison.
    """
    complete_df = drop_incomplete_rows(df, [*features, cluster_col])
    cluster_stats = _compute_cluster_stats(complete_df, features, cluster_col)
    if len(cluster_stats) < 2:
        return complete_df.withColumn("silhouette", lit(None).cast("double"))
    names, sizes, centroids, variances = map(list, zip(*cluster_stats))
    names_array = _array_literal(names, dict(df.dtypes)[cluster_col])
    cluster_index = col("_place")
    distances = col("_distances")
    cluster_size = get(_array_literal(sizes, "bigint"), cluster_index)
    other_distances = concat(
        F.slice(distances, 1, cluster_index),
        F.slice(distances, cluster_index + 2, len(names)),
    )
    intra_dist = col("_own")
    inter_dist = col("_other")
    return (
        complete_df.withColumn(
            "_place", (array_position(names_array, col(cluster_col)) - 1).cast("int")
        )
        .withColumn(
            "_distances", _squared_distances(features, centroids, plus=variances)
        )
        .withColumn(
            "_own",
            get(distances, cluster_index) * try_divide(cluster_size, cluster_size - 1),
        )
        .withColumn("_other", array_min(other_distances))
        .select(
            *df.columns,
            coalesce(
                try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)),
                lit(0.0),
            ).alias("silhouette"),
        )
    )


def mean_silhouette(
    df: DataFrame, features: Sequence[str], cluster_col: str
) -> float | None:
    """Return the mean silhouette score across all clustered rows."""
    return with_silhouette(df, features, cluster_col).agg(avg("silhouette")).first()[0]


def silhouette_by_cluster(
    df: DataFrame, features: Sequence[str], cluster_col: str
) -> DataFrame:
    """Return each cluster's row count (``samples``) and mean ``silhouette``, plus the ``overall_silhouette``."""
    clusters_df = (
        with_silhouette(df, features, cluster_col)
        .groupBy(cluster_col)
        .agg(count("*").alias("samples"), avg("silhouette").alias("silhouette"))
    )
    overall_df = clusters_df.agg(
        F.sum(col("samples") * col("silhouette")) / F.sum("samples")
    )
    return clusters_df.withColumn("overall_silhouette", overall_df.scalar())


def _compute_cluster_stats(
    df: DataFrame, features: Sequence[str], cluster_col: str
) -> list[Row]:
    """Collect each cluster's ``name``, ``size``, ``centre`` and total ``variance``, sorted by name."""
    has_variance = {name: F.min(name) < F.max(name) for name in features}
    # If a feature is constant within a cluster, use its exact value and zero variance to avoid rounding error.
    means = (
        when(has_variance[name], avg(name)).otherwise(F.min(name)).cast("double")
        for name in features
    )
    variances = (
        when(has_variance[name], var_pop(name)).otherwise(0.0) for name in features
    )
    cluster_stats = (
        df.filter(col(cluster_col).isNotNull())
        .groupBy(col(cluster_col).alias("name"))
        .agg(
            count("*").alias("size"),
            array(*means).alias("centre"),
            reduce(operator.add, variances).alias("variance"),
        )
        .take(MAX_CLUSTERS + 1)
    )
    if len(cluster_stats) > MAX_CLUSTERS:
        raise ValueError(
            f"{cluster_col} has more than {MAX_CLUSTERS} values, too many to be clusters"
        )
    return sorted(cluster_stats, key=lambda stats: stats.name)


def _with_nearest_centroid(
    df: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> DataFrame:
    """Add the index of each row's nearest centroid and the squared distance to it. Ties go to the lowest index."""
    return (
        df.withColumn(
            "_distances",
            _squared_distances(features, centroids, plus=[0.0] * len(centroids)),
        )
        .withColumn("_least", array_min("_distances"))
        .withColumn(
            "_nearest", (array_position("_distances", col("_least")) - 1).cast("int")
        )
    )


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Point], plus: Sequence[float]
) -> Column:
    """Build an array column of squared distances to the centroids, each offset by the matching entry in ``plus``."""
    values = [col(name).cast("double") for name in features]

    def squared_distance(centroid: Point | Column, offset: Column) -> Column:
        diffs = (value - centroid[index] for index, value in enumerate(values))
        return reduce(operator.add, (diff * diff for diff in diffs), offset)

    if len(centroids) * len(features) <= _MAX_UNROLLED_TERMS:
        return array(
            *(
                squared_distance(centroid, lit(offset))
                for centroid, offset in zip(centroids, plus)
            )
        )
    return zip_with(
        _array_literal(centroids, "array<double>"),
        _array_literal(plus, "double"),
        squared_distance,
    )


def _array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call. ``lit`` makes several calls per element."""
    return from_json(lit(json.dumps(values, default=str)), f"array<{element_type}>")
