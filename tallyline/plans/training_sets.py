"""Build train, test and validation sets of per-ad features from the ad log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyline.operators.ad_features import build_ad_features
from tallyline.operators.splits import TRAIN_TEST_VALIDATE_WEIGHTS, split_dataset
from tallyline.session import persisted
from tallyline.sources import files
from tallyline.sources.parquet import store_all
from tallyline.sources.tables import AD_EVENTS


def build_training_sets(
    spark: SparkSession, log_path: str, target_folder: str, keep_cost_type: bool = False
) -> dict[str, DataFrame]:
    """Write ad features to the ``train``, ``test`` and ``validate`` subfolders and return the splits.

    The log is scanned once. Splitting by ``ad_id`` prevents an ad with two pricing models from leaking across
    splits. The assignment is deterministic: a rerun overwrites all three folders and keeps each ad in the same split.
    """
    files.check_no_overlap(spark, log_path, target_folder, TRAIN_TEST_VALIDATE_WEIGHTS)
    features = build_ad_features(AD_EVENTS.read(spark, log_path))
    with persisted(
        features if keep_cost_type else features.drop("ad_cost_type")
    ) as cached_features:
        return store_all(
            spark,
            split_dataset(cached_features, TRAIN_TEST_VALIDATE_WEIGHTS, key="ad_id"),
            target_folder,
        )


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union all splits, adding a ``split`` column with each row's split name."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("split", lit(name)) for name, df in splits.items()),
    )
