"""Ad revenue and billing. CPC ads are charged their price per click, and CPM ads a thousandth of it per view.

Amounts are summed as decimals and only then cast to double, so results don't depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, try_divide, when

from tallyline.functions.advertising import (
    total_charges,
    click_charges,
    click_through_rate,
    view_charges,
)
from tallyline.functions.clock import LOCAL_ZONE, Zone, local_date
from tallyline.operators.tallies import build_measure_aggs, to_measures


def compute_exact_daily_revenue(log: DataFrame) -> DataFrame:
    """Compute revenue per reporting day as an unrounded decimal."""
    return to_measures(log).groupBy("date").agg(total_charges().alias("revenue"))


def compute_daily_revenue(log: DataFrame) -> DataFrame:
    """Compute revenue per reporting day, rounded to two decimals after summing, highest revenue first."""
    daily_df = compute_exact_daily_revenue(log).withColumn(
        "revenue", F.round("revenue", 2).cast("double")
    )
    return daily_df.orderBy(desc("revenue"), "date")


def client_daily_billing(log: DataFrame) -> DataFrame:
    """Compute each advertiser's charges and running total by reporting day. Null advertiser IDs form one group."""
    daily_df = (
        to_measures(log)
        .groupBy("client_union_id", "date")
        .agg(click_charges().alias("cpc_amount"), view_charges().alias("cpm_amount"))
        .withColumn("amount", col("cpc_amount") + col("cpm_amount"))
    )
    cumulative_window = Window.partitionBy("client_union_id").orderBy("date")
    amount_cols = ("cpc_amount", "cpm_amount", "amount", "running_amount")
    return daily_df.withColumn(
        "running_amount", F.sum("amount").over(cumulative_window)
    ).withColumns({name: col(name).cast("double") for name in amount_cols})


def campaign_performance(log: DataFrame) -> DataFrame:
    """Compute each campaign's ad count, traffic, CTR, spend, cost per click, and first and last reporting day."""
    campaigns_df = (
        to_measures(log)
        .groupBy("campaign_union_id")
        .agg(
            count_distinct("ad_id").alias("ads"),
            *build_measure_aggs("views", "clicks"),
            total_charges().cast("double").alias("spend"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return campaigns_df.select(
        "campaign_union_id",
        "ads",
        "views",
        "clicks",
        click_through_rate().alias("ctr"),
        "spend",
        try_divide("spend", "clicks").alias("cost_per_click"),
        "first_date",
        "last_date",
    )


def compute_revenue_by_event_day(
    events: DataFrame, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Compute event counts and decimal revenue per local event date, along with the portion reported late."""
    revenue_df = (
        to_measures(events)
        .groupBy(local_date("time", zone).alias("event_day"), "date")
        .agg(*build_measure_aggs("events"), total_charges().alias("revenue"))
    )
    is_late = col("date") > col("event_day")
    return revenue_df.groupBy("event_day").agg(
        F.sum("events").alias("events"),
        F.sum("revenue").alias("revenue"),
        F.sum(when(is_late, col("events")).otherwise(0)).alias("late_events"),
        F.sum(when(is_late, col("revenue")).otherwise(0)).alias("late_revenue"),
        F.max("date").alias("last_booked"),
    )
