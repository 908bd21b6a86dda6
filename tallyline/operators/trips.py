"""Taxi trip analytics: payments, demand over time and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    grouping,
    hour,
    min_by,
    struct,
    try_divide,
    when,
)

from tallyline.functions.clock import LOCAL_ZONE, Zone, local_date, local_time
from tallyline.functions.numbers import exact_sum, rounded_ratio
from tallyline.operators.statistics import (
    compute_correlation_covariance,
    build_correlation_covariance_aggs,
    build_describe_agg,
)

CASH = "Cash"
NUM_TOP_TIP_DATES = 3

_TRIP_LENGTH_COLUMNS = ("trip_seconds", "trip_miles")
_HOURS_PER_DAY_QUARTER = 6
_SECONDS_PER_HOUR = 3600


def compute_price_distance_stats(trips: DataFrame) -> DataFrame:
    """Compute the trip count and the correlation and covariance of distance and price."""
    return compute_correlation_covariance(
        trips, "trip_miles", "trip_total"
    ).withColumnRenamed("rows", "trips")


def count_by_payment_type(trips: DataFrame) -> DataFrame:
    """Count trips per payment type, least frequent first."""
    return _sort_by_trip_count(
        trips.groupBy("payment_type").agg(count("*").alias("trips"))
    )


def compute_mean_total(trips: DataFrame, payment_type: str = CASH) -> DataFrame:
    """Compute the mean trip total for one payment type, rounded to five decimal places."""
    return trips.filter(col("payment_type") == payment_type).agg(
        _build_mean_total_agg(col("trip_total"))
    )


def get_longest_trips(trips: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` trips by metered duration, breaking ties by distance and then the other columns."""
    tiebreakers = (
        asc_nulls_last(name)
        for name in trips.columns
        if name not in _TRIP_LENGTH_COLUMNS
    )
    return trips.orderBy(
        *map(desc_nulls_last, _TRIP_LENGTH_COLUMNS), *tiebreakers
    ).limit(k)


def get_top_tip_dates(
    trips: DataFrame, k: int = NUM_TOP_TIP_DATES, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return the top ``k`` local dates by total tips. Tips are attributed to the trip's end date."""
    return _get_top_days_by_tips(
        trips.groupBy(local_date("trip_end_timestamp", zone).alias("date")).agg(
            _sum_tips()
        ),
        k,
    )


def compute_global_aggregates(trips: DataFrame) -> DataFrame:
    """Compute all ungrouped reports in a single scan, returning one row with an array of results per report."""
    negated_lengths = [-col(name).cast("double") for name in _TRIP_LENGTH_COLUMNS]
    sort_cols = [
        *negated_lengths,
        *(col(name) for name in trips.columns if name not in _TRIP_LENGTH_COLUMNS),
    ]
    nulls_last_key = struct(
        *(field for value in sort_cols for field in (value.isNull(), value))
    )
    row_count, *corr_cov_aggs = build_correlation_covariance_aggs(
        "trip_miles", "trip_total"
    )
    cash_total = when(col("payment_type") == CASH, col("trip_total"))
    return trips.agg(
        array(struct(row_count.alias("trips"), *corr_cov_aggs)).alias(
            "price_against_distance"
        ),
        build_describe_agg(["trip_miles", "trip_total"]).alias("profile"),
        array(struct(_build_mean_total_agg(cash_total))).alias("mean_cash_total"),
        array_compact(array(min_by(struct(*trips.columns), nulls_last_key))).alias(
            "longest_trip"
        ),
    )


def aggregate_grouping_sets(trips: DataFrame, zone: Zone = LOCAL_ZONE) -> DataFrame:
    """Aggregate trips and tips by start date and hour, by payment type and by end date in a single scan."""
    start_time = local_time("trip_start_timestamp", zone)
    end_date = local_date("trip_end_timestamp", zone)
    keyed_trips = trips.withColumns(
        {
            "date": start_time.cast("date"),
            "hour": hour(start_time),
            "end_date": end_date,
        }
    )
    grouping_sets = [["hour", "date"], ["payment_type"], ["end_date"]]
    grouping_label = coalesce(
        *(when(grouping(keys[0]) == 0, keys[0]) for keys in grouping_sets)
    )
    grouped = keyed_trips.groupingSets(
        grouping_sets, *(key for keys in grouping_sets for key in keys)
    )
    return grouped.agg(
        grouping_label.alias("per"), count("*").alias("trips"), _sum_tips()
    )


def split_grouping_sets(aggregates: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``aggregate_grouping_sets`` into reports, keyed by name."""
    hourly_starts, by_payment, by_end_date = (
        aggregates.filter(col("per") == key)
        for key in ("hour", "payment_type", "end_date")
    )
    return {
        "payment_types": _sort_by_trip_count(
            by_payment.select("payment_type", "trips")
        ),
        "top_tip_dates": _get_top_days_by_tips(
            by_end_date.select(col("end_date").alias("date"), "tips"), NUM_TOP_TIP_DATES
        ),
        "demand_by_hour": compute_demand_by_hour(hourly_starts),
        "demand_by_day_quarter": compute_demand_by_day_quarter(hourly_starts),
        "demand_by_date": compute_demand_by_date(hourly_starts),
    }


def audit_data_quality(trips: DataFrame, max_miles_per_hour: float = 100) -> DataFrame:
    """Count trips per data quality ``fault`` that distorts means and rankings. A trip can fail several checks."""
    start = col("trip_start_timestamp")
    end = col("trip_end_timestamp")
    miles = col("trip_miles")
    seconds = col("trip_seconds")
    total = col("trip_total")
    fault_conditions = {
        "no_taxi": col("taxi_id").isNull(),
        "missing_time": start.isNull() | end.isNull(),
        "missing_measure": seconds.isNull() | miles.isNull() | total.isNull(),
        "ends_before_start": end < start,
        "no_distance": miles <= 0,
        "too_fast": miles * _SECONDS_PER_HOUR > seconds * float(max_miles_per_hour),
        "total_not_positive": total <= 0,
    }
    fault_counts = (
        count_if(condition).alias(fault)
        for fault, condition in fault_conditions.items()
    )
    return (
        trips.agg(count("*").alias("all_trips"), *fault_counts)
        .unpivot("all_trips", list(fault_conditions), "fault", "trips")
        .select("fault", "trips", try_divide("trips", "all_trips").alias("share"))
    )


def count_hourly_starts(trips: DataFrame, zone: Zone = LOCAL_ZONE) -> DataFrame:
    """Count ``trips`` by local start ``date`` and ``hour``, as input to the three demand reports.

    Trips with a null start time form one row with null keys, so each report sums to the total trip count.
    """
    start_time = local_time("trip_start_timestamp", zone)
    return trips.groupBy(
        start_time.cast("date").alias("date"), hour(start_time).alias("hour")
    ).agg(count("*").alias("trips"))


def compute_demand_by_hour(hourly_starts: DataFrame) -> DataFrame:
    """Return the trip count and ``day_quarter`` for each hour of the day, busiest first."""
    return _rank_periods_by_trips(hourly_starts, "hour").withColumn(
        "day_quarter", _day_quarter()
    )


def compute_demand_by_day_quarter(hourly_starts: DataFrame) -> DataFrame:
    """Return the trip count per six-hour quarter of the day (zero-based), busiest first."""
    return _rank_periods_by_trips(
        hourly_starts.withColumn("day_quarter", _day_quarter()), "day_quarter"
    )


def compute_demand_by_date(hourly_starts: DataFrame) -> DataFrame:
    """Return the trip count per date, busiest first."""
    return _rank_periods_by_trips(hourly_starts, "date")


def _build_mean_total_agg(total: Column) -> Column:
    return rounded_ratio(exact_sum(total), count(total), 5).alias("mean_total")


def _sum_tips() -> Column:
    return exact_sum(col("tips")).cast("double").alias("tips")


def _get_top_days_by_tips(daily_tips: DataFrame, k: int) -> DataFrame:
    return daily_tips.dropna().orderBy(desc("tips"), "date").limit(k)


def _sort_by_trip_count(payment_counts: DataFrame) -> DataFrame:
    return payment_counts.orderBy("trips", asc_nulls_last("payment_type"))


def _day_quarter() -> Column:
    return floor(col("hour") / _HOURS_PER_DAY_QUARTER).cast("int")


def _rank_periods_by_trips(hourly_starts: DataFrame, period_col: str) -> DataFrame:
    period_counts = hourly_starts.groupBy(period_col).agg(F.sum("trips").alias("trips"))
    return period_counts.orderBy(desc("trips"), asc_nulls_last(period_col))
