"""Encoders that convert categorical and skewed numeric columns to integer model features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnan,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyline.operators.joins import salted_left_join
from tallyline.session import create_summary_df
from tallyline.sources import files

MAX_BROADCAST_LABELS = 10_000


def one_hot_encode(
    df: DataFrame, column: str, names_by_value: Mapping[object, str]
) -> DataFrame:
    """Add an indicator column per listed value: 1 where ``column`` matches it (null-safe), otherwise 0."""
    return df.withColumns(
        {
            name: col(column).eqNullSafe(value).cast("int")
            for value, name in names_by_value.items()
        }
    )


def index_labels(
    df: DataFrame,
    column: str,
    output_col: str,
    max_broadcast_labels: int = MAX_BROADCAST_LABELS,
) -> DataFrame:
    """Add a zero-based index for string labels, ordered by descending frequency, then by code point.

    Null labels get a null index. Up to ``max_broadcast_labels`` distinct labels are broadcast to avoid
    shuffling ``df``. Larger label sets are indexed on the cluster and joined with the hot keys salted.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("_rows"))
    )
    labels = counts.orderBy(desc("_rows"), column)
    top_labels = labels.take(max_broadcast_labels + 1)
    if len(top_labels) <= max_broadcast_labels:
        indexed_labels = [(label, index) for index, (label, _) in enumerate(top_labels)]
        lookup_df = create_summary_df(
            df.sparkSession, indexed_labels, f"`{column}` string, `{output_col}` int"
        )
        joined = df.join(broadcast(lookup_df), column, "left")
    else:
        joined = salted_left_join(
            df, with_row_index(labels, output_col), column, "_rows"
        )
    return joined.select(*df.columns, output_col)


def with_quantile_bucket(
    df: DataFrame,
    column: str,
    num_buckets: int = 10,
    output_col: str = "bucket",
    relative_error: float = 0.001,
) -> DataFrame:
    """Assign each value to one of ``num_buckets`` roughly equal-frequency buckets. Null and NaN map to null.

    Equal values share a bucket. If one value spans several quantiles, the buckets it covers stay empty,
    so a bucket index always denotes the same rank range. ``QuantileDiscretizer`` would renumber them.
    """
    if num_buckets < 2:
        raise ValueError(f"at least two buckets are needed, not {num_buckets}")
    value = col(column).cast("double")
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = df.select(value.alias("value")).approxQuantile(
        "value", probabilities, relative_error
    )
    bucket_index = sum(
        ((value > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return df.withColumn(
        output_col, when(value.isNotNull() & ~isnan(value), bucket_index)
    )


def with_row_index(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index to a sorted DataFrame without moving it to a single partition.

    The index is the row's position in its partition plus the sizes of all preceding partitions. Positions are
    materialized first, because recomputing the sort could produce different partition boundaries.
    """
    spark = sorted_df.sparkSession
    folder = files.scratch_folder(spark, "numbering")
    position_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df.withColumns(position_cols).write.parquet(folder)
    staged_df = spark.read.parquet(folder)
    partition_stats = staged_df.groupBy("_part").agg(
        count("*").alias("size"), F.min("_place").alias("first_place")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_part")) - col("size")
    offsets = partition_stats.select(
        "_part", (preceding_rows - col("first_place")).alias("_offset")
    )
    row_index = (col("_place") + col("_offset")).cast("int")
    return staged_df.join(offsets, "_part").select(
        *sorted_df.columns, row_index.alias(output_col)
    )
