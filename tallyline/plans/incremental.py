"""Tables updated incrementally from the ad log, reading only each new batch's events.

A batch is any named set of events that overlaps no other batch. Applying a batch is idempotent and atomic:
reapplying it is a no-op, and an interrupted batch leaves no partial state, so it can simply be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyline.functions.clock import LOCAL_ZONE, Zone
from tallyline.operators.ad_billing import compute_revenue_by_event_day
from tallyline.operators.ad_features import (
    AD_KEY,
    TOTALS_SCHEMA,
    aggregate_ad_totals,
    build_features_from_totals,
    build_totals_merge_aggs,
)
from tallyline.sources.merge_table import MergeOnReadTable, PartitionedTable


class AdFeatureTable:
    """Cumulative features for every ad. Stores counts and dates, because rates and durations are not mergeable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = MergeOnReadTable(
            spark, folder, TOTALS_SCHEMA, AD_KEY, build_totals_merge_aggs()
        )

    def apply(self, batch_id: str, events: DataFrame) -> bool:
        """Upsert the batch's per-ad totals. Return False if the batch was already applied."""
        return self.table.add(batch_id, aggregate_ad_totals(events))

    def read(self) -> DataFrame:
        """Return one row of features per ad and pricing model."""
        return build_features_from_totals(self.table.read())


class EventDayRevenue:
    """Revenue by local event date. Late-arriving rows restate the totals for their event date."""

    _SCHEMA = (
        "event_day date, events bigint, revenue decimal(38,15), late_events bigint, "
        "late_revenue decimal(38,15), last_booked date"
    )

    def __init__(self, spark: SparkSession, folder: str, zone: Zone = LOCAL_ZONE):
        self.table = PartitionedTable(
            spark, folder, self._SCHEMA, ["event_day"], partition_by="event_day"
        )
        self._zone = zone

    def apply(self, batch_id: str, events: DataFrame) -> bool:
        """Merge the batch, rewriting only the affected partitions. Return False if it was already applied."""
        sums = [
            F.sum(name).alias(name)
            for name in ("events", "revenue", "late_events", "late_revenue")
        ]
        aggregates = [*sums, F.max("last_booked").alias("last_booked")]
        return self.table.accumulate(
            batch_id, compute_revenue_by_event_day(events, self._zone), aggregates
        )

    def read(self) -> DataFrame:
        """Return one row per day, including the portion of its events and revenue booked on a later day."""
        amounts = {
            name: col(name).cast("double") for name in ("revenue", "late_revenue")
        }
        return self.table.read().withColumns(amounts)
