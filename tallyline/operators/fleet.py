"""Aggregations over taxis and their registered cars.

Both tables can contain duplicate taxi IDs, so each is pre-aggregated per taxi before joining. The join then
yields one row per taxi and model, avoiding a many-to-many fan-out of trips and cars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    pmod,
    try_divide,
    unix_date,
)

from tallyline.functions.clock import LOCAL_ZONE, Zone, local_date
from tallyline.functions.numbers import exact_sum, coalesce_zero, rounded_ratio
from tallyline.functions.text import ASCII_DIGITS, extract_first_match, first_word

_DAYS_PER_BITMAP = 64


def aggregate_taxi_totals(trips: DataFrame, include_unknown: bool = False) -> DataFrame:
    """Aggregate ``trips`` and decimal ``miles`` and ``revenue`` per taxi. A sum with no values is null.

    Trips with a null taxi ID are dropped, unless ``include_unknown`` keeps them as one extra group.
    """
    return (
        (trips if include_unknown else _drop_null_taxi_ids(trips))
        .groupBy("taxi_id")
        .agg(*_build_totals_aggs())
    )


def get_top_taxis(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` taxis by trip count from the output of ``aggregate_taxi_totals``."""
    return (
        totals.select("taxi_id", "trips")
        .orderBy(desc("trips"), asc_nulls_last("taxi_id"))
        .limit(k)
    )


def count_taxis_over_mileage(
    totals: DataFrame, threshold_miles: float = 1000
) -> DataFrame:
    """Count the taxis strictly above ``threshold_miles`` in the output of ``aggregate_taxi_totals``."""
    return totals.agg(count_if(col("miles") > threshold_miles).alias("taxis"))


def compute_mean_revenue(totals: DataFrame) -> DataFrame:
    """Average the non-null revenues from ``aggregate_taxi_totals``, rounded to five decimal places."""
    return totals.agg(
        rounded_ratio(F.sum("revenue"), count("revenue"), 5).alias("mean_revenue")
    )


def cars_by_make(cars: DataFrame) -> DataFrame:
    """Count registered cars per make (the first word of the model), most common first."""
    make_counts = cars.groupBy(_extract_make()).agg(count("*").alias("cars"))
    return make_counts.orderBy(desc("cars"), asc_nulls_last("make"))


def with_series(cars: DataFrame) -> DataFrame:
    """Add a ``series`` string column containing the first digit sequence in the model name."""
    return cars.withColumn("series", extract_first_match("car_model", ASCII_DIGITS))


def compute_car_model_usage(totals: DataFrame, cars: DataFrame) -> DataFrame:
    """Aggregate trips and decimal miles per car model. A taxi's trips count once per registered car."""
    car_counts = (
        _drop_null_taxi_ids(cars)
        .groupBy("taxi_id", "car_model")
        .agg(count("*").alias("cars"))
    )
    # Spark preserves the product's scale of 12 only if the operands' precision is low enough.
    miles = col("miles").cast("decimal(26,12)") * col("cars").cast("decimal(11,0)")
    return (
        totals.join(car_counts, "taxi_id")
        .groupBy("car_model")
        .agg(
            F.sum(col("trips") * col("cars")).alias("trips"),
            coalesce_zero(F.sum(miles)).alias("miles"),
        )
    )


def count_trips_by_car_model(totals: DataFrame, cars: DataFrame) -> DataFrame:
    """Count trips per car model, most used first."""
    return (
        compute_car_model_usage(totals, cars)
        .drop("miles")
        .orderBy(desc("trips"), asc_nulls_last("car_model"))
    )


def compute_revenue_by_make(totals: DataFrame, cars: DataFrame) -> DataFrame:
    """Aggregate taxis, trips and revenue per make. A taxi counts once for each of its distinct makes."""
    taxi_makes = _drop_null_taxi_ids(cars).select("taxi_id", _extract_make()).distinct()
    revenue = F.sum("revenue").cast("double")
    return (
        totals.join(taxi_makes, "taxi_id")
        .groupBy("make")
        .agg(
            count("*").alias("taxis"),
            F.sum("trips").alias("trips"),
            revenue.alias("revenue"),
            try_divide(revenue, count("revenue")).alias("mean_revenue"),
        )
    )


def summarize_taxis(
    trips: DataFrame, cars: DataFrame, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return one row per taxi in either table: totals, active days, car count and first model in sort order.

    Active days are packed into 64-bit bitmaps, so the shuffle carries a taxi once per bitmap, not once per day.
    """
    epoch_day = unix_date(local_date("trip_start_timestamp", zone))
    day_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(epoch_day, _DAYS_PER_BITMAP)
    )
    partial_totals = (
        _drop_null_taxi_ids(trips)
        .groupBy("taxi_id", floor(epoch_day / _DAYS_PER_BITMAP))
        .agg(
            *_build_totals_aggs(),
            exact_sum(col("tips")).alias("tips"),
            bit_count(bit_or(day_bit)).alias("active_days"),
        )
    )
    trip_stats = partial_totals.groupBy("taxi_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("trips", "miles", "revenue", "tips", "active_days")
        )
    )
    car_stats = (
        _drop_null_taxi_ids(cars)
        .groupBy("taxi_id")
        .agg(count("*").alias("cars"), F.min("car_model").alias("car_model"))
    )
    return (
        trip_stats.join(car_stats, "taxi_id", "full")
        .withColumns(
            {
                name: coalesce_zero(col(name))
                for name in ("trips", "active_days", "cars")
            }
        )
        .withColumns(
            {name: col(name).cast("double") for name in ("miles", "revenue", "tips")}
        )
    )


def _build_totals_aggs() -> list[Column]:
    return [
        count("*").alias("trips"),
        exact_sum(col("trip_miles")).alias("miles"),
        exact_sum(col("trip_total")).alias("revenue"),
    ]


def _drop_null_taxi_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("taxi_id").isNotNull())


def _extract_make() -> Column:
    return first_word("car_model").alias("make")
