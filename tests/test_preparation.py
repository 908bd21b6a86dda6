"""Test dataset splits, categorical encoding and feature vector assembly."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tallyline.ml.models import load_model, save_model
from tallyline.ml.preparation import vectorisation_stage
from tallyline.operators import encoding, splits
from tallyline.operators.ad_features import FEATURES
from tallyline.queries import features
from tallyline.session import create_summary_df
from tallyline.sources.tables import AD_EVENTS, CTR_TRAIN, FLOWER_SAMPLES
from tests.comparing import assert_matches_sql, assert_rows, connect_duckdb


def test_split_by_key_assigns_all_events_of_an_ad_to_one_split(spark, sample_dir):
    actual = features.split_ads_by_key(spark, sample_dir)
    expected = (
        connect_duckdb(sample_dir)
        .sql("SELECT ad_id, count(*) FROM ad_events GROUP BY ad_id")
        .fetchall()
    )
    assert_rows(actual.select("ad_id", "events"), expected)
    split_sizes = Counter(row.split for row in actual.collect())
    for name, weight in splits.TRAIN_TEST_VALIDATE_WEIGHTS.items():
        assert split_sizes[name] / len(expected) == pytest.approx(
            weight, abs=2.5 / math.sqrt(len(expected))
        )


def test_split_assignment_is_independent_of_other_rows(spark, awkward_dir):
    def collect_assignments(events):
        return set(
            splits.with_split(events, splits.TRAIN_TEST_VALIDATE_WEIGHTS, "ad_id")
            .select("ad_id", "split")
            .collect()
        )

    events = AD_EVENTS.load(spark, awkward_dir)
    assert collect_assignments(
        events.filter(col("platform") == "web").repartition(5)
    ) < collect_assignments(events)


@pytest.mark.parametrize("key", [None, "ad_id"])
def test_splits_cover_every_row_exactly_once(spark, awkward_dir, key):
    events = AD_EVENTS.load(spark, awkward_dir)
    split_dfs = splits.split_dataset(
        events, splits.TRAIN_TEST_VALIDATE_WEIGHTS, key=key
    )
    assert list(split_dfs) == ["train", "test", "validate"]
    assert_rows(events, [row for df in split_dfs.values() for row in df.collect()])


def test_one_hot_encoding_is_zero_for_unknown_and_null_values(spark):
    cost_types = create_summary_df(spark, [("CPM",), ("cpm",), (None,)], "kind string")
    assert_rows(
        encoding.one_hot_encode(cost_types, "kind", {"CPM": "is_cpm"}),
        [("CPM", 1), ("cpm", 0), (None, 0)],
    )


def test_label_indices_are_unchanged_above_broadcast_limit(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    flowers = FLOWER_SAMPLES.load(session, awkward_dir).select("sample_id", "species")
    indexed_df = encoding.index_labels(
        flowers, "species", "type", max_broadcast_labels=2
    )
    assert_matches_sql(indexed_df, features.INDEX_SPECIES_LABELS_SQL, awkward_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_audience_buckets_are_deciles_even_with_ties_across_boundaries(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    actual = features.audience_quantile_buckets(spark, data_dir)
    assert_rows(
        actual.drop("bucket"),
        CTR_TRAIN.load(spark, data_dir).select("ad_id", "target_audience_count"),
    )
    pairs = [(audience, bucket) for _, audience, bucket in actual.collect()]
    audiences = sorted(audience for audience, _ in pairs if audience is not None)
    assert len(set(pairs)) == len(dict(pairs))
    for audience, bucket in pairs:
        if audience is None:
            assert bucket is None
            continue
        lower_rank, upper_rank = (
            bisect_fn(audiences, audience) / len(audiences)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert (
            math.floor(10 * (lower_rank - 0.01))
            <= bucket
            <= min(9, math.floor(10 * (upper_rank + 0.01)))
        )


def test_vectorisation_stage_drops_input_columns_and_round_trips(
    spark, awkward_dir, tmp_path
):
    ads = CTR_TRAIN.load(spark, awkward_dir)
    stage = vectorisation_stage(FEATURES)
    save_model(stage, str(tmp_path / "stage"))
    assert stage.transform(ads).columns == ["ad_id", "ctr", "features"]
    assert_rows(
        load_model(str(tmp_path / "stage")).transform(ads), stage.transform(ads)
    )


def test_skewed_label_is_indexed_correctly_when_salted(spark):
    label = when(col("id") >= 3, "hot").when(col("id") > 0, col("id").cast("string"))
    df = spark.range(3000).withColumn("label", label)
    indexed_df = encoding.index_labels(df, "label", "number", max_broadcast_labels=1)
    expected = [("hot", 0, 2997), ("1", 1, 1), ("2", 2, 1), (None, None, 1)]
    assert_rows(indexed_df.groupBy("label", "number").count(), expected)
