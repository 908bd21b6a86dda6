"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyline.sources import files
from tallyline.sources.arrivals import (
    validate_source_schema,
    read_file_stream,
    replay_as_stream,
)
from tallyline.sources.tables import Table


class StreamingJob(ABC):
    """A job that keeps its output and checkpoint in one directory and resumes from it on restart.

    Output and checkpoint are linked by batch ID, so always move or delete them together. ``source`` declares the
    job's input table and required columns.
    """

    source: ClassVar[Table]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream_df`` and configure the sink, without starting the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored output of all batches processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger interval such as ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = files.join(self.folder, "checkpoint")
        return (
            self.writer(stream_df)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def follow(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Validate the schema of ``input_dir``, then ``start`` the job on the Parquet files arriving there."""
        validate_source_schema(self.spark, self.source, input_dir)
        return self.start(
            read_file_stream(self.spark, self.source, input_dir, files_per_batch), every
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the stored output."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def backfill(self, data_dir: str) -> DataFrame:
        """Backfill the job's tables from historical data in ``data_dir`` and return the stored output."""
        return self.catch_up(replay_as_stream(self.spark, self.source, data_dir))


class MergingJob(StreamingJob):
    """A job that merges each micro-batch into a table, using the batch ID as the idempotency key.

    On restart, Spark replays the last batch if it was not committed to the checkpoint, and the table skips it if
    it was already applied. There is no watermark, so late data is never dropped.
    """

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream that feeds ``merge``: new rows, or the updated rows of a streaming aggregation."""
        return stream_df

    @abstractmethod
    def merge(self, load: str, batch_df: DataFrame) -> bool:
        """Merge one micro-batch of ``changes``. Return False if ``load`` was already applied."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.merge(f"batch-{batch_id}", batch_df):
            # Aggregation state is committed only if the batch is fully consumed, even when the merge is skipped.
            batch_df.write.format("noop").mode("append").save()
