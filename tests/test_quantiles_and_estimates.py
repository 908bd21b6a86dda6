"""Compare exact quantiles with NumPy, and approximate aggregates with exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tallyline.operators import ad_estimates
from tallyline.operators.quantiles import compute_mean_and_quantile
from tallyline.queries import ads, taxis
from tallyline.session import create_summary_df
from tests.comparing import assert_rows, connect_duckdb
from tests.made_up import DAY, NAN

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "one value": [7.5],
    "two values far apart": [-1e200, 1e-200],
    "mostly one value": [0.25] * 90 + [0.0, 1.0] * 5,
    "both zeros and signs": [-0.0, 0.0, -1.0, 1.0, 5e-324, -5e-324],
    "neighbouring doubles": [1 + step * 2**-52 for step in range(200)],
    "within a coarse cell": (1000 + RNG.random(500) / 100).tolist(),
    "long tails": RNG.standard_cauchy(501).tolist(),
    "an even count": [1.0, 2.0, 4.0, 8.0],
}


@pytest.mark.parametrize("fraction", [0, 0.5, 0.95, 1])
def test_exact_quantiles_match_numpy(spark, fraction):
    rows = [
        (shape, value)
        for shape, values in DISTRIBUTIONS.items()
        for value in [*values, None, NAN, math.inf]
    ]
    df = create_summary_df(
        spark, [*rows, ("unlisted", 1.0), (None, 1.0)], "shape string, x double"
    ).repartition(5)
    actual = {
        row.shape: row
        for row in compute_mean_and_quantile(
            df, "x", fraction, {"shape": [*DISTRIBUTIONS]}
        ).collect()
    }
    assert actual.keys() == DISTRIBUTIONS.keys()
    for shape, values in DISTRIBUTIONS.items():
        assert actual[shape].quantile == pytest.approx(
            np.quantile(values, fraction), rel=4e-15, abs=0
        ), shape
        assert actual[shape].mean == pytest.approx(np.mean(values)), shape


def assert_within_rank_error(estimate, values, fraction, rank_error):
    values = sorted(values)
    min_rank = math.floor((fraction - rank_error) * len(values))
    max_rank = math.ceil((fraction + rank_error) * len(values) + 1)
    assert (
        values[max(min_rank, 1) - 1]
        <= estimate
        <= values[min(max_rank, len(values)) - 1]
    )


def test_trip_percentiles_are_within_rank_error(spark, data_dir):
    actual = taxis.trips_quantiles_approx(spark, data_dir).collect()
    assert len(actual) == 15
    trips = connect_duckdb(data_dir).sql("FROM taxi_trips").df()
    for row in actual:
        values = trips[row.column_name].dropna()
        assert row.value_count == len(values)
        assert_within_rank_error(row.estimate, values, row.quantile, 0.001)


def test_trip_percentiles_are_null_for_empty_input(spark, empty_dir):
    assert_rows(
        taxis.trips_quantiles_approx(spark, empty_dir).select(
            "value_count", "estimate"
        ),
        [(0, None)] * 15,
    )


def test_daily_ctr_percentiles_are_within_rank_error(spark, data_dir):
    ctrs_by_date = defaultdict(list)
    counts_sql = "SELECT date, ad_id, count_if(event = 'view'), count_if(event = 'click') FROM ad_events GROUP BY ALL"
    for day, _, views, clicks in connect_duckdb(data_dir).sql(counts_sql).fetchall():
        if views and clicks <= views:
            ctrs_by_date[day].append(clicks / views)
    actual = ads.ads_daily_ctr_quantiles_approx(spark, data_dir).collect()
    assert len(actual) == 2 * len(ctrs_by_date)
    for row in actual:
        assert row.ads == len(ctrs_by_date[row.date])
        assert_within_rank_error(
            row.estimate, ctrs_by_date[row.date], row.quantile, 0.001
        )


def test_daily_distinct_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT date, count(*), count(DISTINCT ad_id), count(DISTINCT campaign_union_id),
                  count(DISTINCT client_union_id), (SELECT count(DISTINCT ad_id) FROM ad_events WHERE date <= day.date)
           FROM ad_events AS day GROUP BY date ORDER BY date"""
    )
    actual = sorted(ads.ads_daily_uniques_approx(spark, data_dir).collect())
    for row, expected in zip(actual, exact_counts.fetchall(), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03)


def test_high_cardinality_estimates_are_independent_of_duplicates_and_partitioning(
    spark,
):
    def make_events(num_partitions):
        ids = {"ad_id": col("id"), "campaign_union_id": col("id") % 2000}
        constants = {"date": lit(DAY), "client_union_id": lit(None).cast("long")}
        return spark.range(0, 60_000, 1, num_partitions).withColumns(ids | constants)

    baseline = (
        ad_estimates.estimate_daily_distinct_counts(make_events(1))
        .drop("events")
        .first()
    )
    assert (
        baseline
        == ad_estimates.estimate_daily_distinct_counts(
            make_events(70).union(make_events(3))
        )
        .drop("events")
        .first()
    )
    assert baseline[1:] == pytest.approx((60_000, 2000, 0, 60_000), rel=0.03)


def assert_heavy_hitters(actual, exact_counts):
    """Check heavy hitter thresholds and error bounds against exact event counts keyed by (date, ad_id)."""
    daily_totals = defaultdict(int)
    for (day, _), event_count in exact_counts.items():
        daily_totals[day] += event_count
    reported = {(row.date, row.ad_id): row for row in actual.collect()}
    assert {
        key
        for key, event_count in exact_counts.items()
        if event_count >= 0.01 * daily_totals[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row.day_events == daily_totals[row.date]
        assert exact_counts[key] >= 0.005 * row.day_events
        assert abs(row.events - exact_counts[key]) <= 0.0025 * row.day_events


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir)
        .sql("SELECT date, ad_id, count(*) FROM ad_events GROUP BY ALL")
        .fetchall()
    )
    assert_heavy_hitters(
        ads.ads_heavy_hitters_approx(spark, data_dir),
        {row[:2]: row[2] for row in exact_counts},
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    ad_id = (
        when(row_id % 100 == 1, -1)
        .when(row_id % 250 == 2, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    events = spark.range(0, 100_000, 1, 9).select(
        lit(DAY).alias("date"), ad_id.alias("ad_id")
    )
    exact_counts = {
        row[:2]: row[2] for row in events.groupBy("date", "ad_id").count().collect()
    }
    assert_heavy_hitters(ad_estimates.find_heavy_hitters(events), exact_counts)
