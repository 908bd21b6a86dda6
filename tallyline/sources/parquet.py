"""Helpers for reading Parquet and overwriting it idempotently."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from tallyline.session import in_parallel, create_summary_df
from tallyline.sources import files


def read_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``folder`` with the given schema, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, folder):
        return create_summary_df(spark, [], schema.toDDL())
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in schema.names)
    return spark.read.schema(schema).parquet(folder).select(*quoted_cols)


def store(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and read it back, truncating the lineage."""
    df.write.partitionBy(*partition_by).parquet(folder, mode="overwrite")
    return read_or_empty(df.sparkSession, folder, df.schema)


def store_all(
    spark: SparkSession, dfs: Mapping[str, DataFrame], folder: str, threads: int = 8
) -> dict[str, DataFrame]:
    """``store`` each DataFrame in a subdirectory named after its key, with up to ``threads`` concurrent writes."""
    stored_dfs = in_parallel(
        spark, lambda name: store(dfs[name], files.join(folder, name)), dfs, threads
    )
    return dict(zip(dfs, stored_dfs))


def overwrite_partitions(df: DataFrame, folder: str, column: str) -> set[date | int]:
    """Overwrite only the partitions present in ``df`` and return their partition values.

    Rows are first rebalanced on the partition column to avoid small files. Large partitions still span multiple tasks.
    """
    observation = Observation()
    rebalanced_df = df.hint("rebalance", column).observe(
        observation, collect_set(column).alias("values")
    )
    rebalanced_df.write.partitionBy(column).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(folder, "overwrite")
    return set(observation.get["values"])


def truncate_partitions(
    template_df: DataFrame, folder: str, column: str, values: Iterable[object]
) -> None:
    """Remove all rows from the given partitions. ``template_df`` supplies the table's schema."""
    for value in values:
        partition_path = files.join(folder, f"{column}={value}")
        if files.exists(template_df.sparkSession, partition_path):
            template_df.drop(column).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )
