"""Build the ad event log by deduplicating an at-least-once feed.

Layout under the job directory::

    log/batch=N/      deduplicated deliveries from batch N; the batch ad jobs read ``log`` directly
    resent/batch=N/   duplicate deliveries from batch N, unmodified

Each batch overwrites only its own directories, so retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyline.session import persisted
from tallyline.sources import files
from tallyline.sources.arrivals import read_file_stream, split_by_time_range
from tallyline.sources.parquet import read_or_empty, store_all
from tallyline.sources.tables import AD_DELIVERIES
from tallyline.streaming.job import StreamingJob


class IngestOnce(StreamingJob):
    """Keeps the first delivery of each event ID, and all deliveries with a null event ID.

    Deliveries are ordered by batch, then arrival time, then delivery ID. Spark keeps a small state row per event ID
    and never evicts it, so duplicates are detected however late they arrive, without scanning the log. Duplicates
    are pre-aggregated before the shuffle, and the join key is the unique delivery ID.
    """

    source = AD_DELIVERIES

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # In a streaming query, current_timestamp() is the batch start time and is stable across retries.
        keyed_df = stream_df.filter(col("event_id").isNotNull()).withColumn(
            "batch", current_timestamp()
        )
        event_state_df = keyed_df.groupBy("event_id").agg(
            min_by("delivery_id", struct("arrival_time", "delivery_id")).alias(
                "delivery_id"
            ),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        combined_df = stream_df.unionByName(event_state_df, allowMissingColumns=True)
        return combined_df.writeStream.outputMode("update").foreachBatch(
            self._take_batch
        )

    def read(self) -> DataFrame:
        """Return the deduplicated event log."""
        return read_or_empty(
            self.spark, files.join(self.folder, "log"), self.source.schema
        )

    def resent(self) -> DataFrame:
        """Return the duplicate deliveries excluded from the log."""
        return read_or_empty(
            self.spark, files.join(self.folder, "resent"), self.source.schema
        )

    def backfill(self, data_dir: str) -> DataFrame:
        """Replay historical deliveries in arrival order, restaging them because their files aren't in that order."""
        staging_dir = files.scratch_folder(self.spark, "deliveries")
        for deliveries_df in split_by_time_range(
            self.source.load(self.spark, data_dir), "arrival_time"
        ):
            deliveries_df.write.parquet(staging_dir, mode="append")
            self.catch_up(read_file_stream(self.spark, self.source, staging_dir))
        return self.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's deduplicated deliveries to ``log`` and its duplicates to ``resent``.

        ``batch_df`` contains the deliveries plus one row per event ID with an ``is_new`` flag. It is repartitioned
        by delivery ID and cached, so one shuffle serves both sides of the join and both outputs.
        """
        with persisted(
            batch_df.filter("is_new IS NOT FALSE").repartition("delivery_id")
        ) as cached_df:
            first_seen_df = cached_df.filter("is_new").select("delivery_id", "is_new")
            deliveries_df = (
                cached_df.filter(col("is_new").isNull())
                .drop("is_new")
                .join(first_seen_df, "delivery_id", "left")
            )
            should_keep = col("event_id").isNull() | col("is_new").isNotNull()
            outputs = {
                f"{name}/batch={batch_id}": deliveries_df.filter(condition)
                .select(self.source.schema.names)
                .hint("rebalance")
                for name, condition in {
                    "log": should_keep,
                    "resent": ~should_keep,
                }.items()
            }
            # Write sequentially so the second write reuses the cache. Concurrent writes would each compute it.
            store_all(self.spark, outputs, self.folder, threads=1)
