"""Tests for DataFrame materialization and salted joins."""

import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, rpad

from tallyline.llm import frames
from tests.comparing import assert_rows
from tests.llm.made_up import table


def list_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for path in disk_block_manager.getAllFiles().mkString("\n").splitlines()
        if "/shuffle_" in path
    }


def test_materialize_preserves_rows_and_cleans_up_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    materialized_df = frames.materialize(spark.range(100).repartition(3), "numbers")
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert_rows(materialized_df, [(i,) for i in range(100)])


def test_materialize_restores_session_config_on_failure(spark):
    original_value = spark.conf.get(frames._FREE_SHUFFLE_FILES)
    with pytest.raises(Exception, match="no such luck"):
        frames.materialize(
            spark.range(1).select(raise_error("no such luck").cast("long").alias("id")),
            "broken",
        )
    assert spark.conf.get(frames._FREE_SHUFFLE_FILES) == original_value


def test_materialize_limits_arrow_batch_size_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    original_conf = spark.conf.getAll
    texts_df = spark.range(0, 2000, 1, 1).select(
        rpad(col("id").cast("string"), 10_000, "x").alias("text")
    )
    batch_stats_df = frames.materialize(
        texts_df.mapInArrow(measure_batches, "rows long, bytes long"), "batches"
    )
    row_count, max_batch_bytes = batch_stats_df.agg(
        F.sum("rows"), F.max("bytes")
    ).first()
    assert row_count == 2000 and max_batch_bytes < 5_000_000
    assert spark.conf.getAll == original_conf


def test_salted_left_join_preserves_hot_unmatched_and_null_keys(spark):
    rows = [
        *(("hot", i) for i in range(50)),
        ("hot", 0),
        ("hot", None),
        ("unknown", 1),
        (None, 2),
    ]
    lookup_df = table(spark, [("hot", 7), ("unused", 8)], "key string, value long")
    result = frames.salted_left_join(
        table(spark, rows, "key string, id long"), lookup_df, "key", "id"
    )
    assert_rows(
        result, [(key, row_id, 7 if key == "hot" else None) for key, row_id in rows]
    )
