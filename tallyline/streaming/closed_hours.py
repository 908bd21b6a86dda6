"""Hourly counts per ad that are published once and never updated. Per-batch cost does not grow with history.

Layout under the job directory::

    published/batch=N/        final counts for the hourly windows closed by batch N
    late/batch=N/             raw events in batch N that arrived after their window closed
    partial/day=D/batch=N/    batch N's partial counts for open windows; not read again once the day is closed
    progress/N.json           watermark state after batch N

Each batch only appends its partial counts, which are merged once, when their window closes. The job tracks its own
watermark because Spark's would silently drop late events, and clock skew on a single device could advance it past
on-time events. Each batch overwrites only its own directories, so retries are idempotent.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyline.functions.clock import (
    LOCAL_ZONE,
    Zone,
    hour_start,
    local_date,
    to_utc_timestamp_ntz,
)
from tallyline.operators.tallies import roll_up
from tallyline.session import create_summary_df
from tallyline.sources import files
from tallyline.sources.parquet import read_or_empty, store_all
from tallyline.sources.tables import AD_EVENTS
from tallyline.streaming.job import StreamingJob

DEFAULT_WATERMARK_DELAY = timedelta(hours=24)
DEFAULT_QUORUM = 5

_QUORUM_DIVISOR = 10
_COUNTS = ("events", "views", "clicks")
_HOURS_SCHEMA = (
    "hour_start timestamp_ntz, ad_id bigint, events bigint, views bigint, clicks bigint"
)


class _WatermarkState(NamedTuple):
    """The earliest open hour and each recent batch's hourly row counts, newest first. Hours are ISO 8601 strings."""

    first_open_hour: str
    recent: list[dict[str, int]]


class ClosedHours(StreamingJob):
    """Closes an hourly window once event time has advanced ``wait`` past its end.

    Event time advances to the latest hour reached by 10% of recent rows and by at least ``quorum`` rows, so a few
    skewed clocks can't close a window. Recent rows come from the latest batches that total at least ten times the
    quorum. Rows timestamped after their reporting day, or in the future, are counted in their event-time hour but
    don't affect the watermark.
    """

    source = AD_EVENTS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait: timedelta = DEFAULT_WATERMARK_DELAY,
        zone: Zone = LOCAL_ZONE,
        quorum: int = DEFAULT_QUORUM,
    ):
        super().__init__(spark, folder)
        self._wait = wait
        self._zone = zone
        self._quorum = quorum
        self._partial = files.join(folder, "partial")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.take_batch)

    def published(self) -> DataFrame:
        """Return the final counts for closed windows."""
        return read_or_empty(
            self.spark,
            files.join(self.folder, "published"),
            StructType.fromDDL(_HOURS_SCHEMA),
        )

    def late_events(self) -> DataFrame:
        """Return the events that arrived after their window closed."""
        return read_or_empty(
            self.spark, files.join(self.folder, "late"), AD_EVENTS.schema
        )

    def read(self) -> DataFrame:
        """Return counts of all processed events by hour, ad and ``status`` (``published``, ``open`` or ``late``)."""
        num_batches = sum(
            name.endswith(".json")
            for name in files.list_names(
                self.spark, files.join(self.folder, "progress")
            )
        )
        counts_by_status = {
            "published": self.published(),
            "open": self._merged_hours(
                self._progress(num_batches - 1).first_open_hour,
                datetime.max.isoformat(),
            ),
            "late": _aggregate_hourly(self.late_events()),
        }
        labelled_dfs = (
            counts_df.select(
                "hour_start", "ad_id", lit(status).alias("status"), *_COUNTS
            )
            for status, counts_df in counts_by_status.items()
        )
        return reduce(DataFrame.unionByName, labelled_dfs)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch of events and publish the windows it closes. Batch IDs start at 0."""
        if files.exists(self.spark, self._progress_path(batch_id)):
            return
        prev_state = self._progress(batch_id - 1)
        is_late = col("time") < _timestamp_literal(prev_state.first_open_hour)
        counts_df = _aggregate_hourly(batch_df.filter(~is_late))
        partial_df = counts_df.withColumns(
            {"day": counts_df.hour_start.cast("date"), "batch": lit(batch_id)}
        )
        sorted_df = partial_df.hint("rebalance", "day").sortWithinPartitions(
            "day", "batch", "hour_start"
        )
        writer = sorted_df.write.partitionBy("day", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._partial, mode="overwrite")

        new_state = self._advanced(prev_state, batch_df)
        outputs = {
            f"published/batch={batch_id}": self._merged_hours(
                prev_state.first_open_hour, new_state.first_open_hour
            ),
            f"late/batch={batch_id}": batch_df.filter(is_late).hint("rebalance"),
        }
        store_all(self.spark, outputs, self.folder)
        files.create_text(
            self.spark, self._progress_path(batch_id), json.dumps(new_state._asdict())
        )

    def _advanced(
        self, prev_state: _WatermarkState, batch_df: DataFrame
    ) -> _WatermarkState:
        now = to_utc_timestamp_ntz(current_timestamp())
        valid_df = batch_df.filter(
            (local_date("time", self._zone) <= col("date")) & (col("time") <= now)
        )
        batch_counts = {
            hour.isoformat(): count
            for hour, count in valid_df.groupBy(hour_start(col("time")))
            .count()
            .collect()
        }
        recent, total_rows = [], 0
        for hourly_counts in filter(None, [batch_counts, *prev_state.recent]):
            if total_rows < self._quorum * _QUORUM_DIVISOR:
                recent.append(hourly_counts)
                total_rows += sum(hourly_counts.values())

        rows_needed = max(self._quorum, math.ceil(total_rows / _QUORUM_DIVISOR))
        for hour, count in sorted(
            (entry for hourly_counts in recent for entry in hourly_counts.items()),
            reverse=True,
        ):
            rows_needed -= count
            if rows_needed <= 0:
                event_time = max(
                    datetime.fromisoformat(hour),
                    datetime.fromisoformat(prev_state.first_open_hour) + self._wait,
                )
                return _WatermarkState(
                    (event_time - self._wait)
                    .replace(minute=0, second=0, microsecond=0)
                    .isoformat(),
                    recent,
                )
        return _WatermarkState(prev_state.first_open_hour, recent)

    def _merged_hours(self, start: str, end: str) -> DataFrame:
        """Merge the partial counts for hours in ``[start, end)``, reading only the matching day partitions."""
        start_day, end_day = (f"day={hour.partition('T')[0]}" for hour in (start, end))
        partitions = [
            name
            for name in files.list_names(self.spark, self._partial)
            if start_day <= name <= end_day
        ]
        if start == end or not partitions:
            return create_summary_df(self.spark, [], _HOURS_SCHEMA)
        reader = self.spark.read.schema(_HOURS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        partial_df = reader.parquet(
            *(files.join(self._partial, partition) for partition in partitions)
        )
        hour = col("hour_start")
        return roll_up(
            partial_df.filter(
                (hour >= _timestamp_literal(start)) & (hour < _timestamp_literal(end))
            ),
            "hour_start",
            "ad_id",
        )

    def _progress(self, batch_id: int) -> _WatermarkState:
        text = files.read_text(self.spark, self._progress_path(batch_id))
        return (
            _WatermarkState(**json.loads(text))
            if text
            else _WatermarkState(datetime.min.isoformat(), [])
        )

    def _progress_path(self, batch_id: int) -> str:
        return files.join(self.folder, "progress", f"{batch_id}.json")


def _aggregate_hourly(events_df: DataFrame) -> DataFrame:
    return roll_up(
        events_df, hour_start(col("time")).alias("hour_start"), "ad_id"
    ).select("hour_start", "ad_id", *_COUNTS)


def _timestamp_literal(iso_timestamp: str) -> Column:
    return lit(iso_timestamp).cast("timestamp_ntz")
