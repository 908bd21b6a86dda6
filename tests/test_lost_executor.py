"""Test that results are unchanged when cached blocks and shuffle outputs are lost mid-job."""

import pytest

from tallyline.ml import learners
from tallyline.ml.models import fit_pipelines, predict_with_models
from tallyline.ml.preparation import cache_training_rows
from tallyline.queries.catalog import QUERIES, get_query_sql
from tallyline.sources import merge_table
from tallyline.sources.parquet import store
from tallyline.sources.tables import FLOWER_MEASUREMENTS, FLOWER_SAMPLES
from tests.comparing import assert_matches_sql


def lose_executor_data(spark):
    """Drop all cached blocks and shuffle outputs, and return the number of cached blocks dropped."""
    spark_package = spark._jvm.org.apache.spark
    spark_env = spark_package.SparkEnv.get()
    block_manager = spark_env.blockManager()
    cached_rdds = dict(spark._jsc.getPersistentRDDs())

    def count_cached_blocks():
        return sum(
            block_manager.getStatus(
                spark_package.storage.RDDBlockId(rdd_id, partition)
            ).isDefined()
            for rdd_id, rdd in cached_rdds.items()
            for partition in range(rdd.getNumPartitions())
        )

    block_count = count_cached_blocks()
    for rdd_id in cached_rdds:
        block_manager.removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert count_cached_blocks() == 0
    return block_count


@pytest.mark.parametrize(
    ("name", "caches"),
    [
        ("ad_features_upsert", False),
        ("ads_revenue_late_merge", True),
        ("stream_ads_daily_stats", True),
    ],
)
def test_load_recomputed_during_merge_is_applied_once(
    spark, awkward_dir, monkeypatch, name, caches
):
    lost_block_counts = []

    def store_after_executor_loss(df, path, **options):
        lost_block_counts.append(lose_executor_data(spark))
        return store(df, path, **options)

    monkeypatch.setattr(merge_table, "store", store_after_executor_loss)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_query_sql(name), awkward_dir
    )
    assert list(map(bool, lost_block_counts)) == [caches] * 3


def test_recomputed_training_data_produces_same_forest(spark, awkward_dir):
    flowers = FLOWER_SAMPLES.load(spark, awkward_dir).dropna()
    estimator = learners.forest_classifier(trees=2)
    with cache_training_rows(flowers, [*FLOWER_MEASUREMENTS, "species"]) as train_df:
        (model_before,) = fit_pipelines(
            train_df, [estimator], FLOWER_MEASUREMENTS, "species"
        )
        assert lose_executor_data(spark)
        (model_after,) = fit_pipelines(
            train_df, [estimator], FLOWER_MEASUREMENTS, "species"
        )
    scored_df, (prediction_before, prediction_after) = predict_with_models(
        [model_before, model_after], flowers
    )
    assert scored_df.filter(prediction_before != prediction_after).isEmpty()
