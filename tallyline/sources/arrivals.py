"""Incremental ingestion: file streams, and stored tables split into batches for backfills."""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyline.sources import files
from tallyline.sources.tables import Table

BACKFILL_STEPS = 3

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder`` using the table's declared schema.

    Each file is processed once regardless of age, so the list of seen files grows without bound.
    """
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def validate_source_schema(spark: SparkSession, table: Table, folder: str) -> None:
    """Raise ``SchemaError`` if the files in ``folder`` don't match the table's schema, as a stream would read nulls."""
    try:
        table.read(spark, folder)
    except AnalysisException as exc:
        is_source_empty = exc.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise


def replay_as_stream(
    spark: SparkSession, table: Table, data_dir: str, num_batches: int = BACKFILL_STEPS
) -> DataFrame:
    """Replay a stored table as ``num_batches`` micro-batches to backfill a streaming job's tables.

    File streams consume whole files. A table that has enough files and matches its declared types is streamed
    in place. Otherwise, all of its rows are first copied into smaller files, without a shuffle.
    """
    folder = table.path_in(data_dir)
    raw = spark.read.parquet(folder)
    conformed = table.conform(raw)
    file_count = len(raw.inputFiles())
    min_files = max(num_batches * num_batches, 2)
    if file_count < min_files or not set(conformed.dtypes) <= set(raw.dtypes):
        folder = files.scratch_folder(spark, "replay")
        conformed.write.option(
            "maxRecordsPerFile", math.ceil(conformed.count() / min_files)
        ).parquet(folder)
        file_count = len(spark.read.schema(table.schema).parquet(folder).inputFiles())
    return read_file_stream(spark, table, folder, math.ceil(file_count / num_batches))


def split_by_date_range(
    events: DataFrame, num_batches: int = BACKFILL_STEPS
) -> dict[str, DataFrame]:
    """Split ``events`` into ``num_batches`` equal reporting date ranges, oldest first, keyed by range.

    The filters are pushed down to the scan, so each batch of a date-partitioned log reads only its own files.
    """
    min_date, max_date = events.agg(F.min("date"), F.max("date")).first()
    if min_date is None:
        return {}
    days_per_batch = math.ceil(((max_date - min_date).days + 1) / num_batches)
    starts = [min_date + timedelta(days_per_batch * i) for i in range(num_batches)]
    ranges = [(start, start + timedelta(days_per_batch - 1)) for start in starts]
    return {
        f"{start}_{end}": events.filter(col("date").between(start, end))
        for start, end in ranges
    }


def split_by_time_range(
    df: DataFrame, column: str, num_batches: int = BACKFILL_STEPS
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal ranges of a non-null ``timestamp_ntz`` column, oldest first."""
    timestamp = col(column)
    min_time, max_time = df.agg(F.min(timestamp), F.max(timestamp)).first()
    if min_time is None:
        return []
    step = (max_time - min_time) / num_batches + timedelta(seconds=1)
    boundaries = (
        lit((min_time + step * i).isoformat()).cast("timestamp_ntz")
        for i in range(num_batches + 1)
    )
    return [
        df.filter((timestamp >= start) & (timestamp < end))
        for start, end in pairwise(boundaries)
    ]
