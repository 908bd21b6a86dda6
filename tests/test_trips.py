"""Unit tests for trip and fleet operators against hand-computed results."""

from datetime import date, datetime

from pyspark.sql.functions import col, explode, lit, sequence

from tallyline.operators import fleet, statistics, trips
from tallyline.session import create_summary_df
from tallyline.sources.tables import TAXI_CARS, TAXI_TRIPS
from tests.comparing import assert_rows
from tests.made_up import make_df


def test_trip_spanning_midnight_uses_start_date_for_demand_and_end_date_for_tips(spark):
    start = datetime(2016, 1, 1, 20, 50)
    end = datetime(2016, 1, 1, 21, 10)
    trips_df = make_df(
        spark,
        TAXI_TRIPS,
        [{"trip_start_timestamp": start, "trip_end_timestamp": end, "tips": 2.0}],
    )
    assert_rows(
        trips.compute_demand_by_date(trips.count_hourly_starts(trips_df)),
        [(date(2016, 1, 1), 1)],
    )
    assert_rows(trips.get_top_tip_dates(trips_df), [(date(2016, 1, 2), 2.0)])
    assert_rows(
        trips.get_top_tip_dates(trips_df, zone="UTC"), [(date(2016, 1, 1), 2.0)]
    )


def test_second_day_quarter_starts_at_6am_local_time(spark):
    starts = [
        datetime(2016, 1, 1, 2, 59),
        datetime(2016, 1, 1, 3),
        datetime(2016, 1, 2, 8, 59),
        None,
    ]
    trips_df = make_df(
        spark, TAXI_TRIPS, [{"trip_start_timestamp": start} for start in starts]
    )
    assert_rows(
        trips.compute_demand_by_day_quarter(trips.count_hourly_starts(trips_df)),
        [(1, 2), (0, 1), (None, 1)],
        ordered=True,
    )


def test_mileage_threshold_is_exclusive(spark):
    # Summing 0.1 as a double 10,000 times gives slightly more than 1000 due to floating-point error.
    rows = [{"taxi_id": 1, "trip_miles": 0.1}] * 10_000
    rows += [
        {"taxi_id": 2, "trip_miles": 1000.01},
        {"taxi_id": None, "trip_miles": 5000.0},
    ]
    trips_df = make_df(spark, TAXI_TRIPS, rows).coalesce(1)
    assert_rows(
        fleet.count_taxis_over_mileage(fleet.aggregate_taxi_totals(trips_df)), [(1,)]
    )
    assert_rows(
        fleet.count_taxis_over_mileage(
            fleet.aggregate_taxi_totals(trips_df, include_unknown=True)
        ),
        [(2,)],
    )


def test_car_model_usage_counts_trip_car_pairs_without_join_explosion(spark):
    def replicate_row(table, row, num_copies):
        return make_df(spark, table, [row]).withColumn(
            "copy", explode(sequence(lit(1), lit(num_copies)))
        )

    trips_df = replicate_row(TAXI_TRIPS, {"taxi_id": 1, "trip_miles": 0.5}, 300_000)
    cars_df = replicate_row(TAXI_CARS, {"taxi_id": 1, "car_model": "Avo"}, 200_000)
    usage_df = fleet.compute_car_model_usage(
        fleet.aggregate_taxi_totals(trips_df), cars_df
    )
    assert_rows(usage_df, [("Avo", 60_000_000_000, 30_000_000_000)])


def test_make_and_series_are_parsed_from_raw_car_model(spark):
    models = ["Avo X7 1.6", " Avo 007", "350e", "Avo\u00a0\u0663", None]
    cars_df = make_df(spark, TAXI_CARS, [{"car_model": model} for model in models])
    assert [row.series for row in fleet.with_series(cars_df).collect()] == [
        "7",
        "007",
        "350",
        "",
        None,
    ]
    assert [row.make for row in fleet.cars_by_make(cars_df).collect()] == [
        "",
        "350e",
        "Avo",
        "Avo\u00a0\u0663",
        None,
    ]


def test_correlation_treats_nulls_as_zero_unless_skipped(spark):
    df = create_summary_df(
        spark,
        [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (None, 90.0)],
        "x double, y double",
    )
    expected = (4, round(df.corr("x", "y"), 5), round(df.cov("x", "y"), 5))
    assert_rows(statistics.compute_correlation_covariance(df, "x", "y"), [expected])
    assert_rows(
        statistics.compute_correlation_covariance(df, "x", "y", nulls="skip"),
        [(3, 1.0, 10.0)],
    )


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 21, 1, 7).select(
        lit(0.1).alias("x"), col("id").cast("double").alias("y")
    )
    assert_rows(
        statistics.compute_correlation_covariance(df, "x", "y"), [(21, None, 0.0)]
    )


def test_mileage_includes_distances_beyond_int64_range(spark):
    rows = [
        {"taxi_id": 1, "trip_miles": 1e19},
        {"taxi_id": 2, "trip_miles": 1e19},
        {"taxi_id": 2, "trip_miles": -1e19},
    ]
    assert_rows(
        fleet.count_taxis_over_mileage(
            fleet.aggregate_taxi_totals(make_df(spark, TAXI_TRIPS, rows))
        ),
        [(1,)],
    )
