"""Mergeable measures: the representation of the ad log that all ad operators use.

Each row summarizes one or more events with the same dimensions. It holds their counts and earliest
timestamps, all of which can be re-aggregated. An operator therefore returns the same result on the raw log as
on any rollup that retains the dimensions it needs, and a job with many queries scans the log only once.
Partial aggregation runs before the shuffle, so even an ad with a third of all events yields one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyline.functions.advertising import CLICK, VIEW

_MEASURE_AGG_FUNCTIONS = {
    "events": F.sum,
    "views": F.sum,
    "clicks": F.sum,
    "first_time": F.min,
    "first_view": F.min,
    "first_click": F.min,
}


def to_measures(ad_log: DataFrame) -> DataFrame:
    """Convert each raw event to a row of measures. A rollup (no ``event`` column) is returned unchanged.

    Events with a ``time`` column also get the ``event_date`` dimension: the date of that timestamp as stored,
    which may differ from the reporting date in ``date``.
    """
    if "event" not in ad_log.columns:
        return ad_log
    event_time = col("time")
    is_view = col("event") == VIEW
    is_click = col("event") == CLICK
    derived_cols = {
        "events": lit(1).cast("long"),
        "views": when(is_view, 1).otherwise(0).cast("long"),
        "clicks": when(is_click, 1).otherwise(0).cast("long"),
    }
    if "time" in ad_log.columns:
        derived_cols |= {
            "event_date": event_time.cast("date"),
            "first_time": event_time,
            "first_view": when(is_view, event_time),
            "first_click": when(is_click, event_time),
        }
    return ad_log.withColumns(derived_cols).drop("event")


def build_measure_aggs(*measures: str) -> list[Column]:
    """Build the aggregate expressions that merge the named measures within a group."""
    return [
        _MEASURE_AGG_FUNCTIONS[measure](measure).alias(measure) for measure in measures
    ]


def roll_up(ad_log: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the measures by ``keys``. Spark prunes any that are unused downstream."""
    measures_df = to_measures(ad_log)
    return measures_df.groupBy(*keys).agg(
        *build_measure_aggs(
            *(name for name in measures_df.columns if name in _MEASURE_AGG_FUNCTIONS)
        )
    )
