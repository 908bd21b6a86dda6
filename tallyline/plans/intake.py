"""Raw data ingestion: write valid rows to a table and quarantine invalid rows with the rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallyline.operators import ad_audit
from tallyline.session import in_parallel, repartition_to_cores
from tallyline.sources import csv_lines, files
from tallyline.sources.parquet import (
    truncate_partitions,
    read_or_empty,
    overwrite_partitions,
    store,
    store_all,
)
from tallyline.sources.tables import AD_EVENTS, TAXI_TRIPS


def load_ad_events(spark: SparkSession, log_path: str, target_folder: str) -> DataFrame:
    """Write valid ad events to ``events`` and invalid ones to ``quarantine``, partitioned by reporting date.

    Every date in the input is overwritten in both folders, even if one of them receives no rows for that date.
    Other partitions are preserved. Returns stored row counts by ``date`` and ``status`` for the loaded dates.
    """
    files.check_no_overlap(spark, log_path, target_folder, ["events", "quarantine"])
    validated = ad_audit.with_validation_status(AD_EVENTS.read(spark, log_path))
    is_valid = col("status") == ad_audit.STATUS_OK
    outputs = {
        files.join(target_folder, "events"): validated.filter(is_valid).drop("status"),
        files.join(target_folder, "quarantine"): validated.filter(~is_valid),
    }
    written_partitions = in_parallel(
        spark,
        lambda folder: overwrite_partitions(outputs[folder], folder, "date"),
        outputs,
    )
    loaded_dates = set().union(*written_partitions)
    for (folder, df), written_dates in zip(outputs.items(), written_partitions):
        truncate_partitions(df, folder, "date", loaded_dates - written_dates)

    events, quarantine = (
        read_or_empty(spark, folder, df.schema).filter(col("date").isin(loaded_dates))
        for folder, df in outputs.items()
    )
    stored = events.withColumn("status", lit(ad_audit.STATUS_OK)).unionByName(
        quarantine
    )
    return stored.groupBy("date", "status").agg(count("*").alias("events"))


def import_trip_files(
    spark: SparkSession, csv_path: str, target_folder: str
) -> DataFrame:
    """Run ``import_trips`` on a headerless CSV file or a folder of such files."""
    files.check_no_overlap(
        spark, csv_path, target_folder, ["lines", "trips", "quarantine"]
    )
    return import_trips(csv_lines.read_lines(spark, csv_path), target_folder)


def import_trips(lines: DataFrame, target_folder: str) -> DataFrame:
    """Parse CSV lines into the Parquet folder ``trips`` and write malformed lines to ``quarantine``.

    Lines are parsed once and staged in the ``lines`` folder, which links each trip to its source line. All three
    folders are overwritten. Returns each ``line_id`` with its ``status`` and, for valid lines, the parsed trip.
    """
    trip_columns = TAXI_TRIPS.schema.names
    is_valid = col("status") == csv_lines.OK
    parsed = csv_lines.parse_lines(repartition_to_cores(lines), TAXI_TRIPS.schema)
    staged = store(
        parsed.withColumn("line", when(~is_valid, col("line"))),
        files.join(target_folder, "lines"),
    )
    outputs = {
        "trips": staged.filter(is_valid).select(trip_columns),
        "quarantine": staged.filter(~is_valid).select(
            "line_id", "file_name", "line", "status"
        ),
    }
    store_all(lines.sparkSession, outputs, target_folder)
    return staged.select("line_id", "status", *trip_columns)
