"""Tests for joining a table to a file scan without shuffling the scanned rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import rand, upper

from tallyline.llm.frames import materialize
from tallyline.llm.scans import is_file_scan, joined_in_place
from tests.comparing import assert_rows
from tests.llm.made_up import table
from tests.test_lost_executor import lose_executor_data

TEXTS = "key long, text string"
VALUES = "key long, value double"


@pytest.mark.parametrize(("files", "adaptive"), [(1, True), (5, True), (5, False)])
def test_joins_each_key_once_even_after_executor_data_loss(spark, files, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    texts = [
        *((key, f"text {key}") for key in range(300)),
        *[(-1, "hot")] * 100,
        (-2, None),
        (-3, ""),
        (None, "x"),
    ]
    values = {
        **{key: key / 2 for key in range(0, 400, 3)},
        -1: 1.0,
        -2: 2.0,
        -3: None,
        None: 4.0,
    }
    texts_df = materialize(table(session, texts, TEXTS).repartition(files), "texts")
    expected = [
        (key, text, values[key])
        for key, text in set(texts)
        if key is not None and key in values
    ]
    with joined_in_place(
        texts_df, table(session, values.items(), VALUES), "key"
    ) as joined_df:
        assert_rows(joined_df, expected)
        session.conf.set("spark.sql.files.minPartitionNum", "1")
        assert lose_executor_data(session)
        assert_rows(joined_df, expected)


def test_join_handles_empty_partitions_files_directories_and_tables(spark, tmp_path):
    texts_df = materialize(
        table(spark, [(key, "text") for key in range(20)], TEXTS).repartition(4),
        "texts",
    )
    empty_df = materialize(table(spark, [], TEXTS), "texts")
    no_files_df = spark.read.schema(TEXTS).parquet(str(tmp_path))
    cases = [
        (texts_df.filter("key = 7"), [(7, 0.5)], [(7, "text", 0.5)]),
        (texts_df, [], []),
        (empty_df, [(7, 0.5)], []),
        (no_files_df, [(7, 0.5)], []),
    ]
    for scan_df, values, expected in cases:
        with joined_in_place(scan_df, table(spark, values, VALUES), "key") as joined_df:
            assert joined_df.columns == ["key", "text", "value"]
            assert_rows(joined_df, expected)


def test_rejects_inputs_without_deterministic_row_order(spark):
    texts_df = materialize(table(spark, [(1, "a"), (2, "b")], TEXTS), "texts")
    values_df = table(spark, [(1, 0.5)], VALUES)
    assert is_file_scan(texts_df.filter("key > 0").withColumn("text", upper("text")))
    for invalid_df in (
        texts_df.repartition(2),
        texts_df.distinct(),
        texts_df.limit(1),
        texts_df.filter(rand() < 0.5),
        values_df,
    ):
        with pytest.raises(ValueError, match="file scan"), joined_in_place(
            invalid_df, values_df, "key"
        ):
            pass


def test_raises_when_file_is_rewritten_between_reads(spark, tmp_path):
    def write_parquet(keys):
        pq.write_table(
            pa.table({"key": keys, "text": ["a", "b"]}),
            tmp_path / "texts.parquet",
            compression="none",
        )

    write_parquet([1, 2])
    with joined_in_place(
        spark.read.parquet(str(tmp_path)), table(spark, [(1, 0.5)], VALUES), "key"
    ) as joined_df:
        write_parquet([2, 1])
        with pytest.raises(Exception, match="changed between two reads"):
            joined_df.collect()
