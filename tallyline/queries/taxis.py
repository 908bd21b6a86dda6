"""Queries on taxi trips and the taxi fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.ml.linear import fit_least_squares
from tallyline.operators import fleet, statistics, trips
from tallyline.plans.intake import import_trips
from tallyline.plans.reports import build_trip_report
from tallyline.queries.sql_parts import LOCAL_START
from tallyline.sources import csv_files
from tallyline.sources.files import scratch_folder
from tallyline.sources.tables import TAXI_CARS, TAXI_TRIPS, TRIP_CSV_LINES


def trips_correlation_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and the correlation and covariance of price and distance."""
    return trips.compute_price_distance_stats(TAXI_TRIPS.load(spark, data_dir))


TRIPS_CORRELATION_COVARIANCE_SQL = """
SELECT count(*) AS trips, round(nullif(corr(miles, total), 'nan'), 5) AS correlation,
       round(covar_samp(miles, total), 5) AS covariance
FROM (SELECT coalesce(trip_miles, 0) AS miles, coalesce(trip_total, 0) AS total FROM taxi_trips)
"""


def trips_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of trip distance and price."""
    return statistics.describe(
        TAXI_TRIPS.load(spark, data_dir), ["trip_miles", "trip_total"]
    )


TRIPS_DESCRIBE_SQL = """
SELECT 'trip_miles' AS column_name, count(trip_miles) AS count, avg(trip_miles) AS mean,
       stddev_samp(trip_miles) AS stddev, min(trip_miles) AS min, max(trip_miles) AS max
FROM taxi_trips
UNION ALL
SELECT 'trip_total', count(trip_total), avg(trip_total),
       stddev_samp(trip_total), min(trip_total), max(trip_total)
FROM taxi_trips
"""


def trips_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of trip distance, duration and price."""
    columns = ["trip_miles", "trip_seconds", "trip_total"]
    return statistics.compute_quantile_profile(
        TAXI_TRIPS.load(spark, data_dir), columns
    )


def trips_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with missing or invalid values, per data quality check."""
    return trips.audit_data_quality(TAXI_TRIPS.load(spark, data_dir))


TRIPS_QUALITY_AUDIT_SQL = """
WITH counts AS (
    SELECT count(*) AS all_trips,
           count(*) - count(taxi_id) AS no_taxi,
           count(*) - count(trip_end_timestamp - trip_start_timestamp) AS missing_time,
           count(*) - count(trip_miles + trip_total + trip_seconds) AS missing_measure,
           count(*) FILTER (trip_end_timestamp < trip_start_timestamp) AS ends_before_start,
           count(*) FILTER (trip_miles <= 0) AS no_distance,
           count(*) FILTER (trip_miles * 3600 > trip_seconds::DOUBLE * 100) AS too_fast,
           count(*) FILTER (trip_total <= 0) AS total_not_positive
    FROM taxi_trips
)
SELECT fault, trips, trips / nullif(all_trips, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE all_trips) INTO NAME fault VALUE trips)
"""


def trips_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base price, per-mile rate and per-second rate with least-squares regression."""
    fit = fit_least_squares(
        TAXI_TRIPS.load(spark, data_dir), ["trip_miles", "trip_seconds"], "trip_total"
    )
    return fit.withColumnsRenamed(
        {"rows": "trips", "trip_miles": "per_mile", "trip_seconds": "per_second"}
    )


TRIPS_PRICE_REGRESSION_SQL = """
WITH moments AS (
    SELECT count(*) AS trips, avg(m) AS mean_m, avg(s) AS mean_s, avg(t) AS mean_t,
           var_pop(m) AS mm, var_pop(s) AS ss, var_pop(t) AS tt,
           covar_pop(m, s) AS ms, covar_pop(m, t) AS mt, covar_pop(s, t) AS st,
           CASE WHEN mm * ss - ms * ms > 1e-11 * mm * ss THEN mm * ss - ms * ms END AS determinant,
           (mt * ss - st * ms) / determinant AS per_mile, (st * mm - mt * ms) / determinant AS per_second,
           abs(tt - per_mile * mt - per_second * st) AS mean_squared_residual
    FROM (SELECT trip_miles AS m, trip_seconds AS s, trip_total AS t FROM taxi_trips)
    WHERE m + s + t IS NOT NULL
)
SELECT trips, mean_t - per_mile * mean_m - per_second * mean_s AS intercept, per_mile, per_second,
       sqrt(mean_squared_residual) AS rmse, 1 - mean_squared_residual / nullif(tt, 0) AS r2
FROM moments
"""


def trips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per payment type, least frequent first."""
    return trips.count_by_payment_type(TAXI_TRIPS.load(spark, data_dir))


TRIPS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips FROM taxi_trips GROUP BY ALL ORDER BY trips, payment_type NULLS LAST
"""


def trips_mean_cash_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price of trips paid in cash."""
    return trips.compute_mean_total(TAXI_TRIPS.load(spark, data_dir))


TRIPS_MEAN_CASH_TOTAL_SQL = """
SELECT round(avg(trip_total::DECIMAL(24, 9)), 5) AS mean_total FROM taxi_trips WHERE payment_type = 'Cash'
"""


def trips_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip with the longest metered duration."""
    return trips.get_longest_trips(TAXI_TRIPS.load(spark, data_dir))


TRIPS_LONGEST_SQL = """
SELECT * FROM taxi_trips
ORDER BY trip_seconds DESC NULLS LAST, trip_miles DESC NULLS LAST, taxi_id, trip_start_timestamp,
         trip_end_timestamp, fare, tips, trip_total, payment_type
LIMIT 1
"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per local start hour, busiest first."""
    return trips.compute_demand_by_hour(
        trips.count_hourly_starts(TAXI_TRIPS.load(spark, data_dir))
    )


TRIPS_BY_HOUR_SQL = f"""
SELECT hour({LOCAL_START})::INTEGER AS hour, count(*) AS trips, hour // 6 AS day_quarter
FROM taxi_trips GROUP BY 1 ORDER BY trips DESC, hour NULLS LAST
"""


def trips_by_day_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per six-hour quarter of the local day, busiest first."""
    return trips.compute_demand_by_day_quarter(
        trips.count_hourly_starts(TAXI_TRIPS.load(spark, data_dir))
    )


TRIPS_BY_DAY_QUARTER_SQL = f"""
SELECT (hour({LOCAL_START}) // 6)::INTEGER AS day_quarter, count(*) AS trips
FROM taxi_trips GROUP BY ALL ORDER BY trips DESC, day_quarter NULLS LAST
"""


def trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per local start date, busiest first."""
    return trips.compute_demand_by_date(
        trips.count_hourly_starts(TAXI_TRIPS.load(spark, data_dir))
    )


TRIPS_BY_DATE_SQL = f"""
SELECT {LOCAL_START}::DATE AS date, count(*) AS trips
FROM taxi_trips GROUP BY ALL ORDER BY trips DESC, date NULLS LAST
"""


def trips_top_tip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 local dates by total tips."""
    return trips.get_top_tip_dates(TAXI_TRIPS.load(spark, data_dir))


TRIPS_TOP_TIP_DATES_SQL = """
SELECT (trip_end_timestamp + INTERVAL 3 HOUR)::DATE AS date, sum(tips::DECIMAL(24, 9))::DOUBLE AS tips
FROM taxi_trips WHERE trip_end_timestamp IS NOT NULL AND tips IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3
"""


def trips_top_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 taxis by trip count."""
    return fleet.get_top_taxis(_load_taxi_totals(spark, data_dir))


TRIPS_TOP_TAXIS_SQL = """
SELECT taxi_id, count(*) AS trips FROM taxi_trips WHERE taxi_id IS NOT NULL
GROUP BY taxi_id ORDER BY trips DESC, taxi_id LIMIT 20
"""


def taxis_over_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxis that covered more than 1,000 miles."""
    return fleet.count_taxis_over_mileage(_load_taxi_totals(spark, data_dir))


TAXIS_OVER_MILEAGE_SQL = """
SELECT count(taxi_id) AS taxis
FROM (SELECT taxi_id FROM taxi_trips GROUP BY taxi_id HAVING sum(trip_miles::DECIMAL(24, 9)) > 1000)
"""


def taxis_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean revenue per taxi."""
    return fleet.compute_mean_revenue(_load_taxi_totals(spark, data_dir))


TAXIS_MEAN_REVENUE_SQL = """
SELECT round(avg(revenue), 5) AS mean_revenue FROM (
    SELECT sum(trip_total::DECIMAL(24, 9)) AS revenue
    FROM taxi_trips WHERE taxi_id IS NOT NULL GROUP BY taxi_id
)
"""


def cars_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered cars per make, most common first."""
    return fleet.cars_by_make(TAXI_CARS.load(spark, data_dir))


CARS_BY_MAKE_SQL = """
SELECT string_split(car_model, ' ')[1] AS make, count(*) AS cars
FROM taxi_cars GROUP BY ALL ORDER BY cars DESC, make NULLS LAST
"""


def cars_extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered car with the series number extracted from its model name."""
    return fleet.with_series(TAXI_CARS.load(spark, data_dir))


CARS_EXTRACT_SERIES_SQL = (
    "SELECT *, regexp_extract(car_model, '[0-9]+') AS series FROM taxi_cars"
)


def trips_by_car_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per car model, most used first."""
    return fleet.count_trips_by_car_model(
        _load_taxi_totals(spark, data_dir), TAXI_CARS.load(spark, data_dir)
    )


TRIPS_BY_CAR_MODEL_SQL = """
SELECT car_model, count(*) AS trips FROM taxi_trips JOIN taxi_cars USING (taxi_id)
GROUP BY car_model ORDER BY trips DESC, car_model NULLS LAST
"""


def car_make_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the taxi count, trip count and revenue per car make."""
    return fleet.compute_revenue_by_make(
        _load_taxi_totals(spark, data_dir), TAXI_CARS.load(spark, data_dir)
    )


CAR_MAKE_EARNINGS_SQL = """
SELECT make, count(DISTINCT taxi_id) AS taxis, count(*) AS trips, sum(trip_total) AS revenue,
       revenue / count(DISTINCT taxi_id) FILTER (trip_total IS NOT NULL) AS mean_revenue
FROM taxi_trips JOIN (SELECT DISTINCT taxi_id, string_split(car_model, ' ')[1] AS make FROM taxi_cars)
USING (taxi_id) GROUP BY make
"""


def taxi_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per taxi with its trips, revenue and car, including taxis found in only one table."""
    return fleet.summarize_taxis(
        TAXI_TRIPS.load(spark, data_dir), TAXI_CARS.load(spark, data_dir)
    )


TAXI_DRIVER_SUMMARY_SQL = f"""
SELECT taxi_id, count(is_trip) AS trips, sum(trip_miles) AS miles, sum(trip_total) AS revenue,
       sum(tips) AS tips, count(DISTINCT {LOCAL_START}::DATE) AS active_days,
       count(is_car) AS cars, min(car_model) AS car_model
FROM (SELECT *, true AS is_trip FROM taxi_trips UNION ALL BY NAME SELECT *, true AS is_car FROM taxi_cars)
WHERE taxi_id IS NOT NULL GROUP BY taxi_id
"""


def trips_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips as CSV and read them back."""
    return csv_files.round_trip(
        TAXI_TRIPS.load(spark, data_dir), scratch_folder(spark, "trips-csv")
    )


TRIPS_CSV_ROUND_TRIP_SQL = "SELECT * FROM taxi_trips"


def trips_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import trip CSV lines, quarantine the malformed ones, and return the outcome for each line."""
    return import_trips(
        TRIP_CSV_LINES.load(spark, data_dir), scratch_folder(spark, "trips-import")
    )


def trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard report on trips and cars, and return its summary metrics."""
    output_dir = scratch_folder(spark, "trip-report")
    return build_trip_report(
        spark, TAXI_TRIPS.path_in(data_dir), TAXI_CARS.path_in(data_dir), output_dir
    )


TRIPS_REPORT_SQL = f"""
SELECT *,
       (SELECT round(avg(trip_miles), 5) FROM taxi_trips) AS mean_miles,
       (SELECT payment_type FROM ({TRIPS_BY_PAYMENT_TYPE_SQL}) WHERE payment_type IS NOT NULL
        ORDER BY trips, payment_type LIMIT 1) AS rarest_payment,
       (SELECT taxi_id FROM ({TRIPS_TOP_TAXIS_SQL}) ORDER BY trips DESC, taxi_id LIMIT 1) AS top_taxi,
       ({TRIPS_MEAN_CASH_TOTAL_SQL}) AS cash_mean,
       ({TAXIS_OVER_MILEAGE_SQL}) AS taxis_over_1000,
       (SELECT round(max(trip_miles), 5) FROM taxi_trips
        WHERE trip_seconds = (SELECT max(trip_seconds) FROM taxi_trips)) AS longest_miles,
       ({TAXIS_MEAN_REVENUE_SQL}) AS mean_revenue,
       (SELECT max(trips) FROM ({TRIPS_BY_HOUR_SQL}) WHERE hour IS NOT NULL) AS peak_hour_trips,
       (SELECT max(trips) FROM ({TRIPS_BY_DATE_SQL}) WHERE date IS NOT NULL) AS peak_date_trips,
       (SELECT count(*) FROM taxi_trips WHERE hour({LOCAL_START}) BETWEEN 6 AND 11) AS second_quarter_trips,
       (SELECT date FROM ({TRIPS_TOP_TIP_DATES_SQL}) ORDER BY tips DESC, date LIMIT 1) AS top_tip_date,
       (SELECT make FROM ({CARS_BY_MAKE_SQL}) WHERE make IS NOT NULL
        ORDER BY cars DESC, make LIMIT 1) AS top_make,
       (SELECT car_model FROM ({TRIPS_BY_CAR_MODEL_SQL}) WHERE car_model IS NOT NULL
        ORDER BY trips DESC, car_model LIMIT 1) AS top_model
FROM ({TRIPS_CORRELATION_COVARIANCE_SQL})
"""


def _load_taxi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.aggregate_taxi_totals(TAXI_TRIPS.load(spark, data_dir))
