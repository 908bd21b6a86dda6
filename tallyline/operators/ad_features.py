"""Feature engineering for ads, with one row per ad and pricing model.

Features are derived from per-ad totals. Partial totals from separate batches of the log can be merged,
so a stored feature table can be updated incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from tallyline.functions.advertising import (
    PER_CLICK,
    PER_THOUSAND_VIEWS,
    click_through_rate,
)
from tallyline.operators.encoding import one_hot_encode
from tallyline.operators.tallies import build_measure_aggs, to_measures

AD_KEY = ("ad_id", "ad_cost_type")
FEATURES = (
    "target_audience_count",
    "has_video",
    "is_cpm",
    "is_cpc",
    "ad_cost",
    "day_count",
)
LABEL = "ctr"

TOTALS_SCHEMA = (
    "ad_id bigint, ad_cost_type string, target_audience_count decimal(10,0), has_video int, ad_cost double, "
    "first_date date, last_date date, views bigint, clicks bigint"
)


def build_totals_merge_aggs() -> list[Column]:
    """Build the aggregations that merge an ad's totals. If an attribute changed, its maximum value is kept."""
    return [
        *(
            F.max(name).alias(name)
            for name in ("target_audience_count", "has_video", "ad_cost")
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *build_measure_aggs("views", "clicks"),
    ]


def aggregate_ad_totals(log: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate totals by ad, pricing model and ``group_cols``."""
    measures_df = to_measures(log).withColumns(
        {"first_date": col("date"), "last_date": col("date")}
    )
    return measures_df.groupBy(*AD_KEY, *group_cols).agg(*build_totals_merge_aggs())


def build_features_from_totals(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ad key, features, observed CTR and ``extra_cols``. ``day_count`` is 0 for an ad shown on one day."""
    indicator_cols = {PER_THOUSAND_VIEWS: "is_cpm", PER_CLICK: "is_cpc"}
    return (
        one_hot_encode(totals, "ad_cost_type", indicator_cols)
        .withColumns(
            {
                "day_count": datediff("last_date", "first_date"),
                LABEL: click_through_rate(),
            }
        )
        .select(*AD_KEY, *FEATURES, LABEL, *extra_cols)
    )


def build_ad_features(log: DataFrame) -> DataFrame:
    """Compute the features and observed CTR of every ad in the log."""
    return build_features_from_totals(aggregate_ad_totals(log))


def build_daily_features(
    daily_totals: DataFrame, first_seen_dates: DataFrame | None = None
) -> DataFrame:
    """Compute each ad's point-in-time features and daily CTR from totals per ``date``.

    ``first_seen_dates`` holds the key and first ``date`` of any ads that predate these totals.
    """
    combined = daily_totals
    if first_seen_dates is not None:
        combined = combined.unionByName(
            first_seen_dates.withColumnRenamed("date", "first_date"),
            allowMissingColumns=True,
        )
    with_first_date_df = combined.withColumn(
        "first_date", F.min("first_date").over(Window.partitionBy(*AD_KEY))
    )
    return build_features_from_totals(
        with_first_date_df.filter(col("date").isNotNull()), "date"
    )
