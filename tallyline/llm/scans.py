"""Join wide file-backed rows to a narrow table of any size, without shuffling the rows or broadcasting the table.

A file scan returns the same rows in the same order on every run. The first pass records each key's row position
and joins the table to those positions. The second pass zips the scan with the join result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from tallyline.llm.frames import materialize
from tallyline.session import persisted


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` is a file scan with only deterministic filters and projections."""
    plan = node = df._jdf.queryExecution().sparkPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return (
        plan.deterministic() and node.getClass().getSimpleName() == "FileSourceScanExec"
    )


@contextmanager
def joined_in_place(rows: DataFrame, table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the equivalent of ``rows.dropDuplicates([key]).join(table, key)`` without shuffling ``rows``.

    ``rows`` must be a file scan, and ``table`` must have one row per join key.
    """
    if not is_file_scan(rows):
        raise ValueError(
            "only the rows of a file scan keep their places from one read to the next"
        )
    # Reuse one RDD for both passes: a new plan may split the files differently if executors are added or removed.
    spark = rows.sparkSession
    scan_rdd = rows._jdf.javaRDD()
    encoder = rows._jdf.encoder()
    matches = _align_matches(
        _jvm_rdd_to_dataframe(spark, scan_rdd, encoder),
        scan_rdd.getNumPartitions(),
        table,
        key,
    )
    # count() materializes the sorted matches on disk, so the tasks that process the rows need no sort memory.
    with persisted(matches, StorageLevel.DISK_ONLY):
        if matches.count():
            pair_encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
                encoder, matches._jdf.encoder()
            )
            pairs = _jvm_rdd_to_dataframe(
                spark, scan_rdd.zip(matches._jdf.javaRDD()), pair_encoder
            ).toDF("row", "match")
            table_columns = (
                pairs["match"][name].alias(name)
                for name in table.columns
                if name != key
            )
            yield _filter_matched_pairs(pairs, key).select("row.*", *table_columns)
        else:
            # An empty result has no partitions, so it cannot be zipped.
            yield rows.limit(0).join(table, key)


def _align_matches(
    rows: DataFrame, num_partitions: int, table: DataFrame, key: str
) -> DataFrame:
    """Return one row per input row, with the same partitioning and order as ``rows``.

    The first occurrence of each key gets the matching ``table`` row, and all others get nulls.
    """
    position_columns = spark_partition_id().alias(
        "_part"
    ), monotonically_increasing_id().alias("_place")
    positions = materialize(rows.select(key, *position_columns), "places")
    first_positions = materialize(
        positions.groupBy(key).agg(F.min("_place").alias("_place")), "first-places"
    )
    matches = positions.drop(key).join(
        first_positions.join(table, key), "_place", "left"
    )
    return matches.repartitionById(
        max(num_partitions, 1), "_part"
    ).sortWithinPartitions("_place")


def _filter_matched_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Keep pairs whose ``row`` has a ``match``, failing the query if their join keys differ."""
    actual_key = pairs["row"][key]
    expected_key = pairs["match"][key]
    is_misaligned = expected_key.isNotNull() & ~actual_key.eqNullSafe(expected_key)
    error = raise_error("the input files changed between two reads")
    return pairs.filter(when(is_misaligned, error).otherwise(expected_key.isNotNull()))


def _jvm_rdd_to_dataframe(
    spark: SparkSession, rdd: JavaObject, encoder: JavaObject
) -> DataFrame:
    """Wrap a JVM RDD in a DataFrame, avoiding the per-row pickling of a PySpark RDD."""
    return DataFrame(
        spark._jsparkSession.createDataset(rdd.rdd(), encoder).toDF(), spark
    )
