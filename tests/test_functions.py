"""Tests for the shared column expressions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, hour, rand

from tallyline.functions import clock, numbers, sampling
from tallyline.session import create_summary_df
from tests.comparing import assert_rows


def test_exact_sum_matches_decimal_sum_for_any_partitioning(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randrange(-(10**9), 10**9)).scaleb(-rng.randrange(7))
        for _ in range(3000)
    ]
    rows = [(float(amount), rng.randrange(1000)) for amount in amounts]
    df = create_summary_df(spark, rows, "amount double, times long")
    for num_partitions in (1, 7):
        total = (
            df.repartition(num_partitions)
            .agg(numbers.exact_sum(col("amount"), col("times")))
            .first()[0]
        )
        assert total == sum(
            amount * weight for amount, (_, weight) in zip(amounts, rows)
        )


def test_exact_sum_preserves_extreme_amounts_and_returns_null_for_all_nulls(spark):
    rows = (
        [("tiny", 4e-7)] * 5
        + [("third", 1 / 3)] * 3
        + [("huge", 3e17), ("huge", -1e17), ("none", None)]
    )
    df = create_summary_df(spark, rows, "kind string, amount double")
    sums = df.groupBy("kind").agg(numbers.exact_sum(col("amount")).cast("double"))
    assert_rows(sums, [("tiny", 2e-6), ("third", 1.0), ("huge", 2e17), ("none", None)])


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (1, 3, 16, 80, 400, 2000)
        for numerator in range(-2100, 2100, 3)
    ]
    df = create_summary_df(spark, [*pairs, (1, 0)], "top long, bottom long")
    actual = df.withColumn("ratio", numbers.rounded_ratio(col("top"), col("bottom"), 3))
    step = Decimal("0.001")
    expected = [
        (
            numerator,
            denominator,
            float((Decimal(numerator) / denominator).quantize(step, ROUND_HALF_UP)),
        )
        for numerator, denominator in pairs
    ]
    assert_rows(actual, [*expected, (1, 0, None)])


@pytest.mark.parametrize(
    ("zone", "winter_hour", "summer_hour"),
    [(timedelta(hours=3), 1, 1), ("GMT+3", 1, 1), ("America/Chicago", 16, 17)],
)
def test_local_time_supports_offsets_and_named_zones(
    spark, zone, winter_hour, summer_hour
):
    df = create_summary_df(
        spark,
        [(datetime(2016, month, 1, 22, 30),) for month in (1, 7)],
        "time timestamp_ntz",
    )
    assert_rows(
        df.select(hour(clock.local_time("time", zone))),
        [(winter_hour,), (summer_hour,)],
        ordered=True,
    )


def test_hour_start_ignores_session_daylight_saving_gap(spark):
    timestamps = [
        datetime(2016, 3, 13, 2, 59, 59, 999_999),
        datetime(1969, 12, 31, 23, 30),
    ]
    df = create_summary_df(
        spark, [(timestamp,) for timestamp in timestamps], "time timestamp_ntz"
    )
    expected = [(datetime(2016, 3, 13, 2),), (datetime(1969, 12, 31, 23),)]
    assert_rows(df.select(clock.hour_start(col("time"))), expected)


def test_keyed_splits_follow_weights_and_are_independent_across_seeds(spark):
    weights = {"large": 2, "never": 0, "small": 1, "other": 1}
    split_columns = (
        sampling.assign_split(weights, sampling.uniform_random(seed, "id"))
        for seed in (42, 43)
    )
    pair_counts = Counter(
        map(tuple, spark.range(16_000).select(*split_columns).collect())
    )
    for first in weights:
        for second in weights:
            assert pair_counts[first, second] == pytest.approx(
                1000 * weights[first] * weights[second], rel=0.12
            )


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_assign_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        sampling.assign_split(weights, rand())
