"""Streaming aggregations over the ad event log. Results are independent of batching and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, when

from tallyline.functions.advertising import total_charges, click_through_rate
from tallyline.functions.clock import hour_start
from tallyline.operators import ad_audit, ad_traffic
from tallyline.operators.tallies import build_measure_aggs, to_measures
from tallyline.session import persisted
from tallyline.sources.merge_table import (
    MergeOnReadTable,
    PartitionedTable,
    truncate_to_month,
)
from tallyline.sources.tables import AD_EVENTS
from tallyline.streaming.job import MergingJob


class DailyStats(MergingJob):
    """Events, views, clicks and exact distinct counts of ads and campaigns per reporting day.

    Streaming aggregations don't support distinct counts, and a per-day set of IDs would grow within a single task.
    Instead, each ID has a small state row per day that tracks the first and latest batch it appeared in. If the
    two are equal, the ID is new and the day's stored count is incremented.
    """

    source = AD_EVENTS.only("date", "event", "ad_id", "campaign_union_id")

    _COUNTS = ("events", "views", "clicks")
    _IDS = {"unique_ads": "ad_id", "unique_campaigns": "campaign_union_id"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = ", ".join(
            [
                "date date",
                *(f"{name} bigint" for name in (*self._COUNTS, *self._IDS)),
                "month date",
            ]
        )
        self._table = PartitionedTable(
            spark, folder, schema, keys=["date"], partition_by="month"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch start time and is stable across retries.
        measures_df = to_measures(stream_df).withColumn("batch", current_timestamp())
        id_cols = self._IDS.values()
        grouped = measures_df.groupingSets(
            [["date"], *(["date", column] for column in id_cols)], "date", *id_cols
        )
        return grouped.agg(
            *build_measure_aggs(*self._COUNTS),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )

    def merge(self, load: str, batch_df: DataFrame) -> bool:
        # Counts are running totals, so the maximum is the day-level total as of the latest batch.
        count_aggs = [F.max(name).alias(name) for name in self._COUNTS]
        new_id_aggs = (
            count(when(col("is_new"), col(column))).alias(name)
            for name, column in self._IDS.items()
        )
        daily_df = (
            batch_df.groupBy("date")
            .agg(*count_aggs, *new_id_aggs)
            .withColumn("month", truncate_to_month("date"))
        )
        return self._table.accumulate(
            load,
            daily_df,
            [*count_aggs, *(F.sum(name).alias(name) for name in self._IDS)],
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("month")


class HourlyPlatform(MergingJob):
    """Views, clicks and click-through rate per platform and event-time hour. Late events update their hour."""

    source = AD_EVENTS.only("time", "event", "platform")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_start timestamp_ntz, platform string, views bigint, clicks bigint, ctr double, month date"
        self._table = PartitionedTable(
            spark, folder, schema, keys=["hour_start", "platform"], partition_by="month"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        grouped = to_measures(stream_df).groupBy(
            hour_start(col("time")).alias("hour_start"), "platform"
        )
        return grouped.agg(*build_measure_aggs("views", "clicks")).withColumn(
            "ctr", click_through_rate()
        )

    def merge(self, load: str, batch_df: DataFrame) -> bool:
        return self._table.upsert(
            load, batch_df.withColumn("month", truncate_to_month("hour_start"))
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("month")


class CampaignSpend(MergingJob):
    """Event count, spend and latest event time per campaign, with each row charged exactly once."""

    source = AD_EVENTS.only(
        "time", "event", "campaign_union_id", "ad_cost_type", "ad_cost"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "campaign_union_id bigint, events bigint, spend double, last_time timestamp_ntz"
        self._table = MergeOnReadTable(
            spark, folder, schema, keys=["campaign_union_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        spend = total_charges().cast("double").alias("spend")
        last_time = F.max("time").alias("last_time")
        return (
            to_measures(stream_df)
            .groupBy("campaign_union_id")
            .agg(*build_measure_aggs("events"), spend, last_time)
        )

    def merge(self, load: str, batch_df: DataFrame) -> bool:
        return self._table.add(load, batch_df.hint("rebalance"))

    def read(self) -> DataFrame:
        return self._table.read()


class ClickAudit(MergingJob):
    """Flags ads with more clicks than views, or a click before any view. Later events can clear the flag."""

    source = AD_EVENTS.only("time", "event", "ad_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "ad_id bigint, views bigint, clicks bigint, first_view timestamp_ntz, first_click timestamp_ntz"
        self._table = MergeOnReadTable(spark, folder, schema, keys=["ad_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            to_measures(stream_df)
            .groupBy("ad_id")
            .agg(*build_measure_aggs("views", "clicks", "first_view", "first_click"))
        )

    def merge(self, load: str, batch_df: DataFrame) -> bool:
        """Upsert only the updated ads that are suspicious now or were before this batch."""
        with persisted(batch_df):
            flagged_df = (
                ad_audit.find_suspicious_ads(batch_df)
                .union(self.read())
                .select("ad_id")
            )
            return self._table.add(
                load, batch_df.join(flagged_df, "ad_id", "left_semi").hint("rebalance")
            )

    def read(self) -> DataFrame:
        return ad_audit.find_suspicious_ads(self._table.read())


class DailyLeaders(MergingJob):
    """The top ten ads by traffic per reporting day.

    Counts only increase, so an ad can enter the top ten only in a batch that updates its counts. It is therefore
    enough to rank the stored top ten together with the updated ads, whose running totals Spark keeps in state.
    """

    source = AD_EVENTS.only("date", "event", "ad_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "date date, ad_id bigint, rank int, views bigint, clicks bigint"
        self._table = PartitionedTable(
            spark, folder, schema, keys=["date", "ad_id"], partition_by="date"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return (
            to_measures(stream_df)
            .groupBy("date", "ad_id")
            .agg(*build_measure_aggs("views", "clicks"))
        )

    def merge(self, load: str, batch_df: DataFrame) -> bool:
        return self._table.upsert(load, batch_df, keep=ad_traffic.daily_leaders)

    def read(self) -> DataFrame:
        return self._table.read()
