"""Data quality checks for the ad log: invalid values, clicks without views, out-of-order events and reporting lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    lit,
    map_from_arrays,
    when,
)

from tallyline.functions.advertising import (
    CLICK,
    PER_CLICK,
    PER_THOUSAND_VIEWS,
    VIEW,
    total_charges,
    has_excess_clicks,
)
from tallyline.operators.tallies import build_measure_aggs, roll_up, to_measures

STATUS_OK = "ok"


def with_validation_status(events: DataFrame) -> DataFrame:
    """Add a ``status`` column to raw events: ``ok``, or the first failed validation rule. Nulls fail validation."""
    rules = {
        "bad_event": col("event").isin(VIEW, CLICK),
        "bad_cost_type": col("ad_cost_type").isin(PER_CLICK, PER_THOUSAND_VIEWS),
        "bad_cost": col("ad_cost") >= 0,
        "bad_video": col("has_video").isin(0, 1),
    }
    violations = (
        when(~is_valid.eqNullSafe(True), status) for status, is_valid in rules.items()
    )
    return events.withColumn("status", coalesce(*violations, lit(STATUS_OK)))


def find_excess_clicks_by(log: DataFrame, *attributes: str) -> DataFrame:
    """Return view and click counts by ad and ``attributes`` for groups with more clicks than views."""
    counts_df = roll_up(log, "ad_id", *attributes)
    return counts_df.filter(has_excess_clicks()).select(
        "ad_id", *attributes, "views", "clicks"
    )


def count_excess_click_ads(log: DataFrame) -> DataFrame:
    """Count the ads with more clicks than views, and how many of those were never viewed."""
    return find_excess_clicks_by(log).agg(
        count("*").alias("ads"), count_if(col("views") == 0).alias("never_viewed")
    )


def find_excess_clicks_by_day_platform(log: DataFrame) -> DataFrame:
    """Return views minus clicks for each ad, event date and platform with more clicks than views."""
    return (
        find_excess_clicks_by(log, "event_date", "platform")
        .withColumn("views_minus_clicks", col("views") - col("clicks"))
        .drop("views", "clicks")
        .orderBy("ad_id", "event_date", "platform")
    )


def find_excess_click_ads(log: DataFrame, attribute: str) -> DataFrame:
    """Return the pairs of ad and ``attribute`` value that have more clicks than views."""
    return (
        find_excess_clicks_by(log, attribute)
        .select("ad_id", attribute)
        .orderBy("ad_id", attribute)
    )


def find_excess_clicks_per_attribute(
    log: DataFrame,
    attributes: Sequence[str] = (
        "campaign_union_id",
        "ad_cost",
        "target_audience_count",
    ),
) -> DataFrame:
    """Compute the result of ``find_excess_clicks_by`` for each attribute separately, in a single scan.

    The ``attribute`` column identifies the attribute each row was grouped by.
    """
    grouping_attribute = coalesce(
        *(when(grouping(name) == 0, name) for name in attributes)
    )
    return (
        roll_up(log, "ad_id", *attributes)
        .groupingSets([["ad_id", name] for name in attributes], "ad_id", *attributes)
        .agg(
            grouping_attribute.alias("attribute"),
            *build_measure_aggs("views", "clicks"),
        )
        .filter(has_excess_clicks())
        .select("attribute", "ad_id", *attributes, "views", "clicks")
    )


def summarize_excess_click_patterns(
    log: DataFrame,
    attributes: Sequence[str] = ("platform", "ad_cost_type", "has_video"),
) -> DataFrame:
    """Count the ads per attribute value and compute the share of them with excess clicks overall."""
    ad_window = Window.partitionBy("ad_id")
    is_flagged = F.sum("clicks").over(ad_window) > F.sum("views").over(ad_window)
    # Unlike unpivot, explode preserves the partitioning by ad, so the distinct needs no extra shuffle.
    values = map_from_arrays(
        lit(list(attributes)), array(*(col(name).cast("string") for name in attributes))
    )
    return (
        roll_up(log, "ad_id", *attributes)
        .withColumn("flagged", is_flagged)
        .select("ad_id", "flagged", explode(values).alias("attribute", "value"))
        .distinct()
        .groupBy("attribute", "value")
        .agg(count("*").alias("ads"), count_if("flagged").alias("flagged_ads"))
        .withColumn("flagged_share", col("flagged_ads") / col("ads"))
    )


def count_never_viewed_by_platform(log: DataFrame) -> DataFrame:
    """Count clicked ads and their clicks per platform, for ads with no views on any platform."""
    total_ad_views = F.sum("views").over(Window.partitionBy("ad_id"))
    return (
        roll_up(log, "ad_id", "platform")
        .withColumn("views", total_ad_views)
        .filter((col("views") == 0) & (col("clicks") > 0))
        .groupBy("platform")
        .agg(count("*").alias("ads"), *build_measure_aggs("clicks"))
    )


def summarize_duplicate_events(events: DataFrame) -> DataFrame:
    """Summarize exact duplicate rows and the revenue billed for them per reporting day.

    The log has no unique event key, so redelivered events are indistinguishable from simultaneous ones. The results
    are therefore an upper bound on the impact of redelivery.
    """
    distinct_df = events.groupBy(events.columns).agg((count("*") - 1).alias("repeats"))
    duplicates_df = to_measures(distinct_df).withColumns(
        {c: col(c) * col("repeats") for c in ("views", "clicks")}
    )
    return duplicates_df.groupBy("date").agg(
        F.sum(col("repeats") + 1).alias("events"),
        F.sum("repeats").alias("repeats"),
        F.sum("views").alias("repeated_views"),
        F.sum("clicks").alias("repeated_clicks"),
        total_charges().cast("double").alias("repeated_revenue"),
    )


def find_ads_clicked_before_view(log: DataFrame) -> DataFrame:
    """Return the viewed ads whose first click is strictly earlier than their first view."""
    ads_df = roll_up(log, "ad_id").filter(col("first_click") < col("first_view"))
    return ads_df.select("ad_id").orderBy("ad_id")


def find_ads_starting_with_click(log: DataFrame) -> DataFrame:
    """Return the ads with a click at their earliest event time, whether or not they were ever viewed."""
    ads_df = roll_up(log, "ad_id").filter(col("first_click") == col("first_time"))
    return ads_df.select("ad_id").orderBy("ad_id")


def find_suspicious_ads(ad_totals: DataFrame) -> DataFrame:
    """Filter per-ad aggregates to ads with ``excess_clicks`` or a click before any view (``click_first``)."""
    first_view = col("first_view")
    first_click = col("first_click")
    flagged_df = ad_totals.withColumns(
        {
            "excess_clicks": has_excess_clicks(),
            "click_first": first_click.isNotNull()
            & (first_view.isNull() | (first_click < first_view)),
        }
    )
    return flagged_df.filter(col("excess_clicks") | col("click_first"))


def compute_reporting_lag(log: DataFrame) -> DataFrame:
    """Count events and ads by reporting day and lag in days since the event date."""
    lag_df = (
        roll_up(log, "date", "event_date", "ad_id")
        .groupBy("date", datediff("date", "event_date").alias("lag_days"))
        .agg(*build_measure_aggs("events"), count("ad_id").alias("ads"))
    )
    return lag_df.withColumn(
        "share", col("events") / F.sum("events").over(Window.partitionBy("date"))
    )
