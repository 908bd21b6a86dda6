"""Data quality checks for the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import ad_audit
from tallyline.plans.intake import load_ad_events
from tallyline.queries.sql_parts import EVENT_REVENUE, build_counts_subquery
from tallyline.sources.files import scratch_folder
from tallyline.sources.tables import AD_EVENTS


def ad_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid ad events partitioned by date, quarantine invalid ones, and return counts of both."""
    return load_ad_events(
        spark, AD_EVENTS.path_in(data_dir), scratch_folder(spark, "ad-events")
    )


AD_EVENTS_LOAD_SQL = """
SELECT date,
       CASE WHEN event IS NULL OR event NOT IN ('view', 'click') THEN 'bad_event'
            WHEN ad_cost_type IS NULL OR ad_cost_type NOT IN ('CPC', 'CPM') THEN 'bad_cost_type'
            WHEN ad_cost IS NULL OR ad_cost < 0 THEN 'bad_cost'
            WHEN has_video IS NULL OR has_video NOT IN (0, 1) THEN 'bad_video'
            ELSE 'ok' END AS status,
       count(*) AS events
FROM ad_events GROUP BY ALL
"""


def ads_excess_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads with more clicks than views, and the subset with no views."""
    return ad_audit.count_excess_click_ads(AD_EVENTS.load(spark, data_dir))


ADS_EXCESS_CLICK_COUNT_SQL = f"""
SELECT count(*) AS ads, count(*) FILTER (views = 0) AS never_viewed
FROM {build_counts_subquery("ad_id")} WHERE clicks > views
"""


def ads_excess_clicks_by_day_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with more clicks than views, grouped by event date and platform."""
    return ad_audit.find_excess_clicks_by_day_platform(AD_EVENTS.load(spark, data_dir))


ADS_EXCESS_CLICKS_BY_DAY_PLATFORM_SQL = f"""
SELECT ad_id, event_date, platform, views - clicks AS views_minus_clicks
FROM {build_counts_subquery("ad_id, time::DATE AS event_date, platform")} WHERE clicks > views
ORDER BY ad_id, event_date, platform NULLS FIRST
"""


def ads_excess_clicks_by_cost_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with more clicks than views, grouped by pricing model."""
    return ad_audit.find_excess_click_ads(
        AD_EVENTS.load(spark, data_dir), "ad_cost_type"
    )


ADS_EXCESS_CLICKS_BY_COST_TYPE_SQL = f"""
SELECT ad_id, ad_cost_type FROM {build_counts_subquery("ad_id, ad_cost_type")} WHERE clicks > views
ORDER BY ad_id, ad_cost_type NULLS FIRST
"""


def ads_excess_clicks_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with more clicks than views, grouped by video flag."""
    return ad_audit.find_excess_click_ads(AD_EVENTS.load(spark, data_dir), "has_video")


ADS_EXCESS_CLICKS_BY_VIDEO_SQL = f"""
SELECT ad_id, has_video FROM {build_counts_subquery("ad_id, has_video")} WHERE clicks > views
ORDER BY ad_id, has_video NULLS FIRST
"""


def ads_excess_clicks_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with more clicks than views, grouped separately by campaign, price and audience size."""
    return ad_audit.find_excess_clicks_per_attribute(AD_EVENTS.load(spark, data_dir))


ADS_EXCESS_CLICKS_BY_ATTRIBUTE_SQL = f"""
SELECT attribute, ad_id, campaign_union_id, ad_cost, target_audience_count, views, clicks
FROM (
    SELECT 'campaign_union_id' AS attribute, * FROM {build_counts_subquery("ad_id, campaign_union_id")}
    UNION ALL BY NAME
    SELECT 'ad_cost' AS attribute, * FROM {build_counts_subquery("ad_id, ad_cost")}
    UNION ALL BY NAME
    SELECT 'target_audience_count' AS attribute, * FROM {build_counts_subquery("ad_id, target_audience_count")}
) WHERE clicks > views
"""


def ads_excess_click_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ads with more clicks than views per platform, pricing model and video flag."""
    return ad_audit.summarize_excess_click_patterns(AD_EVENTS.load(spark, data_dir))


ADS_EXCESS_CLICK_PATTERNS_SQL = f"""
WITH seen AS (
    SELECT ad_id, 'platform' AS attribute, platform AS value FROM ad_events
    UNION SELECT ad_id, 'ad_cost_type', ad_cost_type FROM ad_events
    UNION SELECT ad_id, 'has_video', has_video::VARCHAR FROM ad_events
)
SELECT attribute, value, count(*) AS ads, count(*) FILTER (clicks > views) AS flagged_ads,
       flagged_ads / ads AS flagged_share
FROM seen JOIN {build_counts_subquery("ad_id")} USING (ad_id) GROUP BY attribute, value
"""


def ads_never_viewed_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicked ads and their clicks per platform, for ads with no logged views on any platform."""
    return ad_audit.count_never_viewed_by_platform(AD_EVENTS.load(spark, data_dir))


ADS_NEVER_VIEWED_BY_PLATFORM_SQL = """
SELECT platform, count(DISTINCT ad_id) AS ads, count(*) AS clicks FROM ad_events
WHERE event = 'click' AND ad_id NOT IN (SELECT ad_id FROM ad_events WHERE event = 'view') GROUP BY platform
"""


def ads_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate events per day and sum the revenue attributed to them."""
    return ad_audit.summarize_duplicate_events(AD_EVENTS.load(spark, data_dir))


ADS_REPEATED_EVENTS_SQL = f"""
SELECT date, count(*) AS events, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_repeat AND event = 'view') AS repeated_views,
       count(*) FILTER (is_repeat AND event = 'click') AS repeated_clicks,
       sum(if(is_repeat, {EVENT_REVENUE}, 0))::DOUBLE AS repeated_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(AD_EVENTS.schema.names)}) > 1 AS is_repeat FROM ad_events)
GROUP BY date
"""


def ads_click_before_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads clicked before their first view, excluding ads with no views."""
    return ad_audit.find_ads_clicked_before_view(AD_EVENTS.load(spark, data_dir))


ADS_CLICK_BEFORE_VIEW_SQL = """
SELECT ad_id FROM ad_events GROUP BY ad_id
HAVING min(time) FILTER (event = 'click') < min(time) FILTER (event = 'view') ORDER BY ad_id
"""


def ads_first_event_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose earliest event is a click."""
    return ad_audit.find_ads_starting_with_click(AD_EVENTS.load(spark, data_dir))


ADS_FIRST_EVENT_CLICK_SQL = """
SELECT DISTINCT ad_id FROM ad_events
QUALIFY rank() OVER (PARTITION BY ad_id ORDER BY time) = 1 AND event = 'click' ORDER BY ad_id
"""


def ads_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of reporting lag, in days since the event date, for each reporting date."""
    return ad_audit.compute_reporting_lag(AD_EVENTS.load(spark, data_dir))


ADS_REPORTING_LAG_SQL = """
SELECT date, (date - time::DATE)::INTEGER AS lag_days, count(*) AS events, count(DISTINCT ad_id) AS ads,
       count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM ad_events GROUP BY date, lag_days
"""
