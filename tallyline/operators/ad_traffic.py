"""Ad traffic metrics by day, ad and platform."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    percentile,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from tallyline.functions.advertising import MAIN_PLATFORMS
from tallyline.functions.numbers import rounded_ratio
from tallyline.operators.tallies import build_measure_aggs, roll_up, to_measures


def compute_daily_stats(log: DataFrame) -> DataFrame:
    """Compute events, views, clicks and exact distinct counts of ads and campaigns per reporting day.

    Spark triples the input rows to compute two distinct counts, so the log is pre-aggregated by day, ad and campaign.
    """
    return compute_daily_stats_from_ad_days(
        roll_up(log, "date", "ad_id", "campaign_union_id")
    )


def compute_daily_stats_from_ad_days(ad_days: DataFrame) -> DataFrame:
    """Compute the same metrics as ``compute_daily_stats`` from counts per reporting day, ad and campaign."""
    return ad_days.groupBy("date").agg(
        *build_measure_aggs("events", "views", "clicks"),
        count_distinct("ad_id").alias("unique_ads"),
        count_distinct("campaign_union_id").alias("unique_campaigns"),
    )


def get_top_ad_days(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` (ad, reporting day) pairs by views, then clicks."""
    ad_days = roll_up(log, "ad_id", "date").select("ad_id", "date", "views", "clicks")
    return ad_days.orderBy(*_traffic_sort_order(), "ad_id", "date").limit(k)


def daily_leaders(ad_days: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` ads by views, then clicks, with their ``rank``. Expects one row per ad and day.

    Each task keeps only its top ``k`` rows per day before the shuffle, so no task has to receive a full day of data.
    """
    rank = row_number().over(
        Window.partitionBy("date").orderBy(*_traffic_sort_order(), "ad_id")
    )
    return ad_days.select(
        "date", "ad_id", rank.alias("rank"), "views", "clicks"
    ).filter(col("rank") <= k)


def detect_traffic_spikes(
    log: DataFrame, lookback_days: int = 7, spike_factor: float = 2.0
) -> DataFrame:
    """Compare each reporting day's event count with the trailing median, and report the ad with the most events.

    A day with at least ``spike_factor`` times the median of the preceding ``lookback_days`` days is a spike.
    Use ``compute_spike_attribution`` to break a spike down by ad.
    """
    top_ad = F.min(struct((-col("events")).alias("negated_events"), "ad_id"))
    daily_df = (
        roll_up(log, "date", "ad_id")
        .groupBy("date")
        .agg(*build_measure_aggs("events"), top_ad.alias("busiest"))
    )
    lookback_window = Window.orderBy(unix_date("date")).rangeBetween(-lookback_days, -1)
    return daily_df.withColumn(
        "usual_events", percentile("events", 0.5).over(lookback_window)
    ).select(
        "date",
        "events",
        "usual_events",
        (col("events") >= col("usual_events") * spike_factor)
        .eqNullSafe(True)
        .alias("is_spike"),
        col("busiest.ad_id").alias("top_ad"),
        (-col("busiest.negated_events") / col("events")).alias("top_ad_share"),
    )


def compute_spike_attribution(log: DataFrame, day: date) -> DataFrame:
    """Compute each ad's views and clicks on ``day`` and the previous day, and its share of day-over-day growth."""
    previous_day = day - timedelta(days=1)
    views, clicks = col("views"), col("clicks")
    growth_df = (
        to_measures(log)
        .filter(col("date").isin(previous_day, day) & (views + clicks > 0))
        .groupBy("ad_id")
        .agg(
            _sum_where(views, col("date") == previous_day).alias("views_before"),
            _sum_where(clicks, col("date") == previous_day).alias("clicks_before"),
            _sum_where(views, col("date") == day).alias("views"),
            _sum_where(clicks, col("date") == day).alias("clicks"),
        )
        # Reference the columns in the order above so the scalar subquery can reuse this aggregation's scan and shuffle.
        .withColumn(
            "growth", -col("views_before") - col("clicks_before") + views + clicks
        )
    )
    return growth_df.withColumn(
        "growth_share", try_divide("growth", growth_df.agg(F.sum("growth")).scalar())
    )


def compute_platform_stats(log: DataFrame) -> DataFrame:
    """Count views and clicks per platform, sorted by traffic in descending order."""
    platforms_df = roll_up(log, "platform").select("platform", "views", "clicks")
    return platforms_df.orderBy(*_traffic_sort_order(), asc_nulls_last("platform"))


def compute_platform_share(
    log: DataFrame, platforms: Sequence[str] = MAIN_PLATFORMS
) -> DataFrame:
    """Return one row with each listed platform's percentage of total views. The total includes unlisted platforms."""
    views = col("views")
    share_cols = (
        rounded_ratio(
            _sum_where(views, col("platform") == name) * 100, F.sum(views), 2
        ).alias(name)
        for name in platforms
    )
    return to_measures(log).agg(*share_cols)


def _traffic_sort_order() -> list[Column]:
    return [desc("views"), desc("clicks")]


def _sum_where(count: Column, condition: Column) -> Column:
    return F.sum(when(condition, count).otherwise(0))
