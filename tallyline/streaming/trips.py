"""Streaming aggregations over uploaded taxi trips. Results are independent of batching and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from tallyline.functions.clock import LOCAL_ZONE, Zone, local_time
from tallyline.functions.numbers import exact_sum, coalesce_zero
from tallyline.operators import fleet
from tallyline.sources.merge_table import (
    MergeOnReadTable,
    PartitionedTable,
    truncate_to_month,
)
from tallyline.sources.tables import TAXI_TRIPS
from tallyline.streaming.job import MergingJob


class SlidingDemand(MergingJob):
    """Trip count and revenue over one-hour local-time windows that slide every 15 minutes."""

    source = TAXI_TRIPS.only("trip_start_timestamp", "trip_total")

    def __init__(self, spark: SparkSession, folder: str, zone: Zone = LOCAL_ZONE):
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, trips bigint, revenue double, month date"
        self._table = PartitionedTable(
            spark, folder, schema, keys=["window_start"], partition_by="month"
        )
        self._zone = zone

    def changes(self, stream_df: DataFrame) -> DataFrame:
        revenue = coalesce_zero(exact_sum(col("trip_total"))).cast("double")
        return (
            stream_df.withColumn(
                "local_start", local_time("trip_start_timestamp", self._zone)
            )
            .groupBy(window("local_start", "60 minutes", "15 minutes"))
            .agg(count("*").alias("trips"), revenue.alias("revenue"))
            .select(col("window.start").alias("window_start"), "trips", "revenue")
        )

    def merge(self, load: str, batch_df: DataFrame) -> bool:
        return self._table.upsert(
            load, batch_df.withColumn("month", truncate_to_month("window_start"))
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("month")


class CarModelUsage(MergingJob):
    """Trip count and miles per car model, computed by joining to a static car lookup table.

    Each batch is aggregated by taxi before the join. Joining the raw stream would cause fan-out, pairing every
    trip of a busy taxi with each of its rows in the lookup table.
    """

    source = TAXI_TRIPS.only("taxi_id", "trip_miles", "trip_total")

    def __init__(self, spark: SparkSession, folder: str, cars: DataFrame):
        super().__init__(spark, folder)
        schema = "car_model string, trips bigint, miles decimal(38,12)"
        sum_aggs = [F.sum(name).alias(name) for name in ("trips", "miles")]
        self._table = MergeOnReadTable(
            spark, folder, schema, keys=["car_model"], aggregates=sum_aggs
        )
        self._cars = cars

    def merge(self, load: str, batch_df: DataFrame) -> bool:
        return self._table.add(
            load,
            fleet.compute_car_model_usage(
                fleet.aggregate_taxi_totals(batch_df), self._cars
            ),
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "car_model", "trips", col("miles").cast("double")
        )
