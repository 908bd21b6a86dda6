"""Traffic, click-through rate (CTR) and revenue queries over the ad log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import ad_billing, ad_ctr, ad_estimates, ad_traffic
from tallyline.plans.reports import build_ad_report
from tallyline.queries.sql_parts import (
    EVENT_REVENUE,
    VALID_CTR_CONDITION,
    VIEWS_AND_CLICKS,
    build_counts_subquery,
)
from tallyline.sources.files import scratch_folder
from tallyline.sources.tables import AD_EVENTS

# Reporting dates used by the CTR quantile and spike attribution queries.
PERCENTILE_DAY = date(2019, 4, 4)
SPIKE_DAY = date(2019, 4, 5)


def ads_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of events, views, clicks, distinct ads and distinct campaigns per reporting date."""
    return ad_traffic.compute_daily_stats(AD_EVENTS.load(spark, data_dir))


ADS_DAILY_STATS_SQL = f"""
SELECT date, count(*) AS events, {VIEWS_AND_CLICKS},
       count(DISTINCT ad_id) AS unique_ads, count(DISTINCT campaign_union_id) AS unique_campaigns
FROM ad_events GROUP BY date
"""


def ads_top_ad_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (ad, date) pairs by views to identify the ads driving a traffic spike."""
    return ad_traffic.get_top_ad_days(AD_EVENTS.load(spark, data_dir))


ADS_TOP_AD_DAYS_SQL = f"""
SELECT * FROM {build_counts_subquery("ad_id, date")} ORDER BY views DESC, clicks DESC, ad_id, date LIMIT 10
"""


def ads_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with at least twice the median traffic of the previous seven days, and report each day's top ad."""
    return ad_traffic.detect_traffic_spikes(AD_EVENTS.load(spark, data_dir))


ADS_TRAFFIC_SPIKES_SQL = """
WITH ads AS (SELECT date, ad_id, count(*) AS n FROM ad_events GROUP BY ALL),
     days AS (
         SELECT date, sum(n)::BIGINT AS events, first(ad_id ORDER BY n DESC, ad_id) AS top_ad, max(n) AS most
         FROM ads GROUP BY date
     )
SELECT date, events, usual_events, coalesce(events >= 2 * usual_events, false) AS is_spike,
       top_ad, most / events AS top_ad_share
FROM (
    SELECT *, (SELECT median(events) FROM days AS earlier WHERE days.date - earlier.date BETWEEN 1 AND 7)
               AS usual_events
    FROM days
)
"""


def ads_spike_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad's day-over-day growth in views and clicks for the 2019-04-05 spike."""
    return ad_traffic.compute_spike_attribution(
        AD_EVENTS.load(spark, data_dir), SPIKE_DAY
    )


ADS_SPIKE_ATTRIBUTION_SQL = """
WITH ads AS (
    SELECT ad_id,
           count(*) FILTER (date = '2019-04-04' AND event = 'view') AS views_before,
           count(*) FILTER (date = '2019-04-04' AND event = 'click') AS clicks_before,
           count(*) FILTER (date = '2019-04-05' AND event = 'view') AS views,
           count(*) FILTER (date = '2019-04-05' AND event = 'click') AS clicks,
           views + clicks - views_before - clicks_before AS growth
    FROM ad_events WHERE date IN ('2019-04-04', '2019-04-05') AND event IN ('view', 'click') GROUP BY ad_id
)
SELECT *, growth / nullif(sum(growth) OVER (), 0) AS growth_share FROM ads
"""


def ads_platform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank platforms by views and clicks."""
    return ad_traffic.compute_platform_stats(AD_EVENTS.load(spark, data_dir))


ADS_PLATFORM_STATS_SQL = f"""
SELECT * FROM {build_counts_subquery("platform")} ORDER BY views DESC, clicks DESC, platform NULLS LAST
"""


def ads_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of total views on each of the three main platforms."""
    return ad_traffic.compute_platform_share(AD_EVENTS.load(spark, data_dir))


ADS_PLATFORM_SHARE_SQL = """
SELECT floor(10000 * count(*) FILTER (platform = 'ios') / nullif(count(*), 0) + 0.5) / 100 AS ios,
       floor(10000 * count(*) FILTER (platform = 'web') / nullif(count(*), 0) + 0.5) / 100 AS web,
       floor(10000 * count(*) FILTER (platform = 'android') / nullif(count(*), 0) + 0.5) / 100 AS android
FROM ad_events WHERE event = 'view'
"""


def ads_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ads with the highest valid CTR."""
    return ad_ctr.get_top_ads_by_ctr(AD_EVENTS.load(spark, data_dir))


ADS_TOP_CTR_SQL = f"""
SELECT ad_id, floor(1000 * clicks / views + 0.5) / 1000 AS ctr
FROM {build_counts_subquery("ad_id")} WHERE {VALID_CTR_CONDITION} ORDER BY ctr DESC, ad_id LIMIT 10
"""


def ads_ctr_summary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median CTR across all ads, including those with logging anomalies."""
    return ad_ctr.summarize_all_ctr(AD_EVENTS.load(spark, data_dir))


ADS_CTR_SUMMARY_ALL_SQL = f"""
SELECT round(avg(ctr), 5) AS mean_ctr, round(median(ctr), 5) AS median_ctr
FROM (SELECT if(views = 0, 0, clicks / views) AS ctr FROM {build_counts_subquery("ad_id")})
"""


def ads_ctr_summary_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median CTR across ads with valid view and click counts."""
    return ad_ctr.summarize_valid_ctr(AD_EVENTS.load(spark, data_dir))


ADS_CTR_SUMMARY_VALID_SQL = f"""
SELECT round(avg(clicks / views), 5) AS mean_ctr, round(median(clicks / views), 5) AS median_ctr
FROM {build_counts_subquery("ad_id")} WHERE {VALID_CTR_CONDITION}
"""


def ads_ctr_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and mean CTR for ads with and without video."""
    return ad_ctr.summarize_ctr_by_video(AD_EVENTS.load(spark, data_dir))


ADS_CTR_BY_VIDEO_SQL = f"""
SELECT median(clicks / views) FILTER (has_video = 0) AS median_without_video,
       avg(clicks / views) FILTER (has_video = 0) AS avg_without_video,
       median(clicks / views) FILTER (has_video = 1) AS median_with_video,
       avg(clicks / views) FILTER (has_video = 1) AS avg_with_video
FROM {build_counts_subquery("ad_id, has_video")} WHERE {VALID_CTR_CONDITION}
"""


def ads_ctr_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 95th percentile of per-ad CTR on 2019-04-04."""
    return ad_ctr.compute_ctr_quantile(AD_EVENTS.load(spark, data_dir), PERCENTILE_DAY)


ADS_CTR_QUANTILE_SQL = f"""
SELECT round(quantile_cont(clicks / views, 0.95), 3) AS ctr_quantile
FROM {build_counts_subquery("ad_id", where="date = '2019-04-04'")} WHERE {VALID_CTR_CONDITION}
"""


def ads_daily_uniques_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of ads, campaigns and advertisers, plus the cumulative distinct ad count."""
    return ad_estimates.estimate_daily_distinct_counts(AD_EVENTS.load(spark, data_dir))


def ads_daily_ctr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and 95th percentile of per-ad CTR."""
    return ad_estimates.estimate_daily_ctr_quantiles(AD_EVENTS.load(spark, data_dir))


def ads_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads that account for roughly 1% or more of a day's events, with estimated counts."""
    return ad_estimates.find_heavy_hitters(AD_EVENTS.load(spark, data_dir))


def ads_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per reporting date, sorted by revenue in descending order."""
    return ad_billing.compute_daily_revenue(AD_EVENTS.load(spark, data_dir))


ADS_DAILY_REVENUE_SQL = f"""
SELECT date, round(sum({EVENT_REVENUE}), 2)::DOUBLE AS revenue
FROM ad_events GROUP BY date ORDER BY revenue DESC, date
"""


def client_daily_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's daily charges by pricing model, with a running total."""
    return ad_billing.client_daily_billing(AD_EVENTS.load(spark, data_dir))


CLIENT_DAILY_BILLING_SQL = f"""
SELECT client_union_id, date,
       sum(if(event = 'click', earning, 0))::DOUBLE AS cpc_amount,
       sum(if(event = 'view', earning, 0))::DOUBLE AS cpm_amount,
       sum(earning)::DOUBLE AS amount,
       (sum(sum(earning)) OVER (PARTITION BY client_union_id ORDER BY date))::DOUBLE AS running_amount
FROM (SELECT *, {EVENT_REVENUE} AS earning FROM ad_events) GROUP BY client_union_id, date
"""


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, CTR, spend and cost per click for each campaign."""
    return ad_billing.campaign_performance(AD_EVENTS.load(spark, data_dir))


CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT campaign_union_id, count(DISTINCT ad_id) AS ads, {VIEWS_AND_CLICKS},
       clicks / nullif(views, 0) AS ctr, sum({EVENT_REVENUE})::DOUBLE AS spend,
       spend / nullif(clicks, 0) AS cost_per_click, min(date) AS first_date, max(date) AS last_date
FROM ad_events GROUP BY campaign_union_id
"""


def ads_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard ad log report and return its KPIs."""
    return build_ad_report(
        spark, AD_EVENTS.path_in(data_dir), scratch_folder(spark, "ad-report")
    )


ADS_LOG_REPORT_SQL = f"""
WITH days AS (SELECT date, count(*) AS events, sum({EVENT_REVENUE}) AS revenue FROM ad_events GROUP BY date),
     peak AS (SELECT date FROM days ORDER BY events DESC, date LIMIT 1),
     ads AS (
         SELECT {VIEWS_AND_CLICKS},
                min(time) FILTER (event = 'click') < min(time) FILTER (event = 'view') AS clicked_early
         FROM ad_events GROUP BY ad_id
     ),
     rates AS ({ADS_CTR_SUMMARY_VALID_SQL}),
     video AS ({ADS_CTR_BY_VIDEO_SQL})
SELECT (SELECT count(*) FROM ad_events) AS events,
       (FROM peak) AS peak_date,
       (SELECT ad_id FROM {build_counts_subquery("ad_id", where="date = (FROM peak)")}
        ORDER BY views DESC, ad_id LIMIT 1) AS peak_ad,
       (SELECT mean_ctr FROM rates) AS mean_ctr,
       (SELECT median_ctr FROM rates) AS median_ctr,
       (SELECT round(avg_with_video, 5) FROM video) AS video_ctr,
       (SELECT round(avg_without_video, 5) FROM video) AS plain_ctr,
       (SELECT count(*) FROM ads WHERE clicks > views) AS excess_click_ads,
       (SELECT date FROM days ORDER BY revenue DESC, date LIMIT 1) AS best_date,
       (SELECT date FROM days ORDER BY revenue, date LIMIT 1) AS worst_date,
       (SELECT platform FROM {build_counts_subquery("platform", where="platform IS NOT NULL")}
        ORDER BY views DESC, platform LIMIT 1) AS top_platform,
       (SELECT count(*) FROM ads WHERE clicked_early) AS early_click_ads
"""
