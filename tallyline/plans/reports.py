"""Standard reports. Each writes a folder of result tables and returns a single row of KPIs.

Shared aggregations are materialized in ``roll_ups``, so they survive executor loss and remain available for
analysis. KPIs are derived from the written tables to keep the two consistent. A rerun overwrites every table.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, inline

from tallyline.functions.clock import LOCAL_ZONE, Zone
from tallyline.functions.numbers import coalesce_zero
from tallyline.operators import ad_audit, ad_billing, ad_ctr, ad_traffic, fleet
from tallyline.operators import trips as trip_questions
from tallyline.operators.tallies import roll_up
from tallyline.sources import files
from tallyline.sources.parquet import store, store_all
from tallyline.sources.tables import AD_EVENTS, TAXI_CARS, TAXI_TRIPS

_ROLL_UPS_FOLDER = "roll_ups"

_PRICING_COLUMNS = ("ad_id", "campaign_union_id", "ad_cost_type", "ad_cost")
_PLACEMENT_COLUMNS = ("platform", "has_video", "target_audience_count")
_AUDITED_ATTRIBUTES = (
    "ad_cost_type",
    "has_video",
    "campaign_union_id",
    "ad_cost",
    "target_audience_count",
)


def build_ad_report(
    spark: SparkSession, log_path: str, report_folder: str
) -> DataFrame:
    """Report on traffic, the peak day, CTR, logging anomalies, revenue and platforms in one scan of the ad log.

    The peak day is the reporting date with the most events. The CTR percentile is computed for the preceding day.
    """
    events = AD_EVENTS.read(spark, log_path)
    roll_ups_folder = files.join(report_folder, _ROLL_UPS_FOLDER)
    detail = store(
        roll_up(events, *_PRICING_COLUMNS, *_PLACEMENT_COLUMNS, "date", "event_date"),
        files.join(roll_ups_folder, "detail"),
    )
    roll_ups = {
        "ads": roll_up(detail, *_PRICING_COLUMNS, *_PLACEMENT_COLUMNS),
        "ad_days": roll_up(detail, *_PRICING_COLUMNS, "date"),
    }
    ads, ad_days = store_all(spark, roll_ups, roll_ups_folder).values()
    results = {
        **_build_ad_tables(ads),
        **_build_daily_tables(ad_days),
        "excess_clicks_by_day_platform": ad_audit.find_excess_clicks_by_day_platform(
            detail
        ),
    }
    tables = store_all(spark, results, report_folder)
    return _store_kpis(spark, _build_ad_kpis(tables), report_folder)


def build_trip_report(
    spark: SparkSession,
    trips_path: str,
    cars_path: str,
    report_folder: str,
    zone: Zone = LOCAL_ZONE,
) -> DataFrame:
    """Report on prices, payments, taxis, demand, tips and cars in three scans of the trips table.

    KPIs exclude groups with a null key.
    """
    trips = TAXI_TRIPS.read(spark, trips_path)
    cars = TAXI_CARS.read(spark, cars_path)
    roll_ups = {
        "taxis": fleet.aggregate_taxi_totals(trips),
        "groups": trip_questions.aggregate_grouping_sets(trips, zone),
        "overall": trip_questions.compute_global_aggregates(trips),
    }
    taxi_totals, grouping_sets, global_aggs = store_all(
        spark, roll_ups, files.join(report_folder, _ROLL_UPS_FOLDER)
    ).values()
    results = {
        **{name: global_aggs.select(inline(name)) for name in global_aggs.columns},
        **trip_questions.split_grouping_sets(grouping_sets),
        "top_taxis": fleet.get_top_taxis(taxi_totals),
        "taxis_over_mileage": fleet.count_taxis_over_mileage(taxi_totals),
        "mean_revenue": fleet.compute_mean_revenue(taxi_totals),
        "cars_by_make": fleet.cars_by_make(cars),
        "trips_by_car_model": fleet.count_trips_by_car_model(taxi_totals, cars),
    }
    tables = store_all(spark, results, report_folder)
    return _store_kpis(spark, _build_trip_kpis(tables), report_folder)


def _build_ad_tables(ads: DataFrame) -> dict[str, DataFrame]:
    return {
        "ctr_summary_all": ad_ctr.summarize_all_ctr(ads),
        "ctr_summary_valid": ad_ctr.summarize_valid_ctr(ads),
        "ctr_by_video": ad_ctr.summarize_ctr_by_video(ads),
        "top_ctr": ad_ctr.get_top_ads_by_ctr(ads),
        "platform_stats": ad_traffic.compute_platform_stats(ads),
        "platform_share": ad_traffic.compute_platform_share(ads),
        "excess_click_count": ad_audit.count_excess_click_ads(ads),
        "excess_clicks_by_attribute": ad_audit.find_excess_clicks_per_attribute(
            ads, _AUDITED_ATTRIBUTES
        ),
        "excess_click_patterns": ad_audit.summarize_excess_click_patterns(ads),
        "click_before_view": ad_audit.find_ads_clicked_before_view(ads),
        "first_event_click": ad_audit.find_ads_starting_with_click(ads),
    }


def _build_daily_tables(ad_days: DataFrame) -> dict[str, DataFrame]:
    peak_row = (
        roll_up(ad_days, "date").orderBy(desc("events"), "date").select("date").first()
    )
    # An empty log has no peak date. Any fallback date produces the same empty tables.
    peak_date = peak_row.date if peak_row else date.today()
    peak_day_ads = roll_up(ad_days.filter(col("date") == peak_date), "ad_id")
    return {
        "ctr_quantile_before_peak": ad_ctr.compute_ctr_quantile(
            ad_days, peak_date - timedelta(days=1)
        ),
        "daily_stats": ad_traffic.compute_daily_stats_from_ad_days(ad_days),
        "top_ad_days": ad_traffic.get_top_ad_days(ad_days),
        "peak_day_ads": peak_day_ads.select("ad_id", "events", "views", "clicks"),
        "peak_day_growth": ad_traffic.compute_spike_attribution(ad_days, peak_date),
        "daily_revenue": ad_billing.compute_exact_daily_revenue(ad_days),
    }


def _build_ad_kpis(tables: Mapping[str, DataFrame]) -> dict[str, Column]:
    ctr_summary = tables["ctr_summary_valid"]
    ctr_by_video = tables["ctr_by_video"]
    revenue = tables["daily_revenue"]
    return {
        "events": coalesce_zero(tables["daily_stats"].agg(F.sum("events")).scalar()),
        "peak_date": _get_top_key(tables["daily_stats"], "date", desc("events")),
        "peak_ad": _get_top_key(tables["peak_day_ads"], "ad_id", desc("views")),
        "mean_ctr": ctr_summary.select("mean_ctr").scalar(),
        "median_ctr": ctr_summary.select("median_ctr").scalar(),
        "video_ctr": F.round(ctr_by_video.select("avg_with_video").scalar(), 5),
        "plain_ctr": F.round(ctr_by_video.select("avg_without_video").scalar(), 5),
        "excess_click_ads": tables["excess_click_count"].select("ads").scalar(),
        "best_date": _get_top_key(revenue, "date", desc("revenue")),
        "worst_date": _get_top_key(revenue, "date", asc("revenue")),
        "top_platform": _get_top_key(
            tables["platform_stats"], "platform", desc("views")
        ),
        "early_click_ads": tables["click_before_view"].agg(count("*")).scalar(),
    }


def _build_trip_kpis(tables: Mapping[str, DataFrame]) -> dict[str, Column]:
    def get_scalar(
        table_name: str, column: str, condition: Column | None = None
    ) -> Column:
        df = (
            tables[table_name]
            if condition is None
            else tables[table_name].filter(condition)
        )
        return df.select(column).scalar()

    def get_max_trips(table_name: str, period_column: str) -> Column:
        return (
            tables[table_name]
            .filter(col(period_column).isNotNull())
            .agg(F.max("trips"))
            .scalar()
        )

    return {
        **{
            name: get_scalar("price_against_distance", name)
            for name in ("trips", "correlation", "covariance")
        },
        "mean_miles": F.round(
            get_scalar("profile", "mean", col("column_name") == "trip_miles"), 5
        ),
        "rarest_payment": _get_top_key(
            tables["payment_types"], "payment_type", asc("trips")
        ),
        "top_taxi": _get_top_key(tables["top_taxis"], "taxi_id", desc("trips")),
        "cash_mean": get_scalar("mean_cash_total", "mean_total"),
        "taxis_over_1000": get_scalar("taxis_over_mileage", "taxis"),
        "longest_miles": F.round(
            get_scalar("longest_trip", "trip_miles", col("trip_seconds").isNotNull()), 5
        ),
        "mean_revenue": get_scalar("mean_revenue", "mean_revenue"),
        "peak_hour_trips": get_max_trips("demand_by_hour", "hour"),
        "peak_date_trips": get_max_trips("demand_by_date", "date"),
        "second_quarter_trips": coalesce_zero(
            get_scalar("demand_by_day_quarter", "trips", col("day_quarter") == 1)
        ),
        "top_tip_date": _get_top_key(tables["top_tip_dates"], "date", desc("tips")),
        "top_make": _get_top_key(tables["cars_by_make"], "make", desc("cars")),
        "top_model": _get_top_key(
            tables["trips_by_car_model"], "car_model", desc("trips")
        ),
    }


def _get_top_key(df: DataFrame, key: str, order_by: Column) -> Column:
    """Return the first non-null ``key`` when sorted by ``order_by``, breaking ties by the smallest key."""
    return (
        df.filter(col(key).isNotNull())
        .orderBy(order_by, key)
        .select(key)
        .limit(1)
        .scalar()
    )


def _store_kpis(
    spark: SparkSession, kpis: Mapping[str, Column], report_folder: str
) -> DataFrame:
    kpi_df = spark.range(1, numPartitions=1).select(
        *(expr.alias(name) for name, expr in kpis.items())
    )
    return store(kpi_df, files.join(report_folder, "headlines"))
