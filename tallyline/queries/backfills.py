"""Backfills that run the incremental and streaming jobs over an entire stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans.incremental import AdFeatureTable, EventDayRevenue
from tallyline.queries.ads import ADS_DAILY_STATS_SQL
from tallyline.queries.features import AD_FEATURES_SQL
from tallyline.queries.sql_parts import (
    EVENT_REVENUE,
    LOCAL_START,
    VIEWS_AND_CLICKS,
    build_counts_subquery,
)
from tallyline.sources.arrivals import split_by_date_range
from tallyline.sources.files import scratch_folder
from tallyline.sources.tables import AD_EVENTS, TAXI_CARS
from tallyline.streaming.ads import (
    CampaignSpend,
    ClickAudit,
    DailyLeaders,
    DailyStats,
    HourlyPlatform,
)
from tallyline.streaming.closed_hours import ClosedHours
from tallyline.streaming.ingest import IngestOnce
from tallyline.streaming.trips import CarModelUsage, SlidingDemand


def ad_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert features from the ad log in three incremental loads and return the feature table."""
    return _merge_all_loads(
        spark, data_dir, AdFeatureTable(spark, scratch_folder(spark, "ad-features"))
    )


AD_FEATURES_UPSERT_SQL = AD_FEATURES_SQL


def ads_revenue_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ad log in three incremental loads and return revenue by event date."""
    return _merge_all_loads(
        spark,
        data_dir,
        EventDayRevenue(spark, scratch_folder(spark, "event-day-revenue")),
    )


ADS_REVENUE_LATE_MERGE_SQL = f"""
SELECT event_day, count(*) AS events, sum(earning)::DOUBLE AS revenue,
       count(*) FILTER (date > event_day) AS late_events,
       sum(if(date > event_day, earning, 0))::DOUBLE AS late_revenue, max(date) AS last_booked
FROM (SELECT date, (time + INTERVAL 3 HOUR)::DATE AS event_day, {EVENT_REVENUE} AS earning FROM ad_events)
GROUP BY event_day
"""


def stream_ads_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic statistics from the ad event stream."""
    return DailyStats(spark, scratch_folder(spark, "daily-stats")).backfill(data_dir)


STREAM_ADS_DAILY_STATS_SQL = ADS_DAILY_STATS_SQL


def stream_ads_hourly_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, clicks and CTR per hour and platform from the ad event stream."""
    return HourlyPlatform(spark, scratch_folder(spark, "hourly-platform")).backfill(
        data_dir
    )


STREAM_ADS_HOURLY_PLATFORM_SQL = f"""
SELECT *, clicks / nullif(views, 0) AS ctr
FROM {build_counts_subquery("date_trunc('hour', time) AS hour_start, platform")}
"""


def stream_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend per campaign from the ad event stream."""
    return CampaignSpend(spark, scratch_folder(spark, "campaign-spend")).backfill(
        data_dir
    )


STREAM_CAMPAIGN_SPEND_SQL = f"""
SELECT campaign_union_id, count(*) AS events, sum({EVENT_REVENUE})::DOUBLE AS spend, max(time) AS last_time
FROM ad_events GROUP BY campaign_union_id
"""


def stream_ads_click_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads with logging anomalies in the ad event stream."""
    return ClickAudit(spark, scratch_folder(spark, "click-audit")).backfill(data_dir)


STREAM_ADS_CLICK_AUDIT_SQL = f"""
SELECT ad_id, {VIEWS_AND_CLICKS},
       min(time) FILTER (event = 'view') AS first_view, min(time) FILTER (event = 'click') AS first_click,
       clicks > views AS excess_clicks, clicks > 0 AND (views = 0 OR first_click < first_view) AS click_first
FROM ad_events GROUP BY ad_id HAVING excess_clicks OR click_first
"""


def stream_ads_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten ads by views from the ad event stream."""
    return DailyLeaders(spark, scratch_folder(spark, "daily-leaders")).backfill(
        data_dir
    )


STREAM_ADS_DAILY_LEADERS_SQL = f"""
SELECT date, ad_id,
       (row_number() OVER (PARTITION BY date ORDER BY views DESC, clicks DESC, ad_id))::INTEGER AS rank,
       views, clicks
FROM {build_counts_subquery("date, ad_id")} QUALIFY rank <= 10
"""


def stream_ads_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute watermarked hourly counts per ad, with a status of published, open or late.

    Lateness depends on arrival order, which stored files do not preserve. The log is therefore appended to an input
    folder in three loads by reporting date, and the stream resumes from its checkpoint for each load.
    """
    input_folder = scratch_folder(spark, "inbox")
    job = ClosedHours(spark, scratch_folder(spark, "closed-hours"))
    for events in split_by_date_range(AD_EVENTS.load(spark, data_dir)).values():
        events.write.parquet(input_folder, mode="append")
        job.follow(input_folder).awaitTermination()
    return job.read()


STREAM_ADS_CLOSED_HOURS_SQL = f"""
WITH delivered AS (
         SELECT *, date_trunc('hour', time) AS hour_start,
                (time + INTERVAL 3 HOUR)::DATE <= date AND epoch(time) <= epoch(now()) AS trusted,
                (date - min(date) OVER ()) // ((max(date) OVER () - min(date) OVER () + 3) // 3) AS batch
         FROM ad_events
     ),
     batches AS (SELECT batch, sum(count_if(trusted)) OVER (ORDER BY batch) AS so_far FROM delivered GROUP BY batch),
     reached AS (
         SELECT latest.batch, hour_start AS reached
         FROM batches AS latest
              JOIN batches AS recent ON recent.batch <= latest.batch AND latest.so_far - recent.so_far < 50
              JOIN delivered ON delivered.batch = recent.batch AND trusted
         QUALIFY row_number() OVER (PARTITION BY latest.batch ORDER BY hour_start DESC)
                 = greatest(5, ceil(count(*) OVER (PARTITION BY latest.batch) / 10))
     ),
     watermarks AS (
         SELECT batch, max(reached) OVER () - INTERVAL 24 HOUR AS at_the_end,
                max(reached) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 24 HOUR AS on_arrival
         FROM batches LEFT JOIN reached USING (batch)
     )
SELECT hour_start, ad_id,
       CASE WHEN hour_start < on_arrival THEN 'late'
            WHEN hour_start < at_the_end THEN 'published' ELSE 'open' END AS status,
       count(*) AS events, {VIEWS_AND_CLICKS}
FROM delivered JOIN watermarks USING (batch) GROUP BY ALL
"""


def stream_ads_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery stream into the ad log, deduplicating by event ID."""
    return IngestOnce(spark, scratch_folder(spark, "ingest")).backfill(data_dir)


STREAM_ADS_INGEST_ONCE_SQL = """
SELECT * FROM ad_deliveries
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, delivery_id) = 1
"""


def stream_trips_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi demand in one-hour sliding windows from the trip stream."""
    return SlidingDemand(spark, scratch_folder(spark, "sliding-demand")).backfill(
        data_dir
    )


STREAM_TRIPS_DEMAND_SQL = f"""
SELECT window_start, count(*) AS trips, coalesce(sum(trip_total), 0) AS revenue FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, {LOCAL_START}) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           trip_total
    FROM taxi_trips WHERE trip_start_timestamp IS NOT NULL
) GROUP BY window_start
"""


def stream_trips_by_car_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and total miles per car model from the trip stream."""
    job = CarModelUsage(
        spark, scratch_folder(spark, "car-model-usage"), TAXI_CARS.load(spark, data_dir)
    )
    return job.backfill(data_dir)


STREAM_TRIPS_BY_CAR_MODEL_SQL = """
SELECT car_model, count(*) AS trips, coalesce(sum(trip_miles), 0) AS miles
FROM taxi_trips JOIN taxi_cars USING (taxi_id) GROUP BY car_model
"""


def _merge_all_loads(
    spark: SparkSession, data_dir: str, table: AdFeatureTable | EventDayRevenue
) -> DataFrame:
    for load_id, events in split_by_date_range(AD_EVENTS.load(spark, data_dir)).items():
        table.apply(load_id, events)
    return table.read()
