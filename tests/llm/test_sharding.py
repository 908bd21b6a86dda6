"""Tests for the two-pass shuffle: lossless round trip and uniformly random ordering."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, create_map, lit, transform

from tallyline.llm import queries, sharding
from tallyline.llm.tables import DOCUMENTS
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns, table


def assert_balanced_and_contiguous(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert {shard_sizes[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        len(rows) // num_shards + 1,
    }
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]


def test_fisher_yates_matches_sequential_reference(spark):
    rng = random.Random(1)
    cases = [
        [rng.randint(0, step) for step in range(size)] for size in [*range(30), 3000]
    ]
    cases += [[0] * 40, list(range(40)), [0, *range(200)]]
    swaps_df = table(spark, [(case,) for case in cases], "picks array<int>")
    items = transform("picks", lambda _, i: i)
    for swap_indices, result in swaps_df.select(
        "picks", sharding.fisher_yates(items, col("picks"))
    ).collect():
        expected = list(range(len(swap_indices)))
        for step in reversed(range(len(swap_indices))):
            expected[step], expected[swap_indices[step]] = (
                expected[swap_indices[step]],
                expected[step],
            )
        assert result == expected


def test_written_shards_contain_each_sample_document_exactly_once(spark, sample_dir):
    result = queries.training_shards(spark, sample_dir).collect()
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in DOCUMENTS.load(spark, sample_dir).collect()
    }
    assert sorted(row[:3] for row in result) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {(row.law, row.grown_shard) for row in result} == {("rows", None)}
    assert_balanced_and_contiguous(result, 24)


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        sharded_df = sharding.shuffle_into_shards(
            spark.range(0, 3000, 1, num_partitions), 5, seed, bucket_bytes=20_000
        )
        return [row.id for row in sharded_df.orderBy("shard", "slot").collect()]

    baseline_order = get_shuffled_ids(1, seed=1)
    reseeded_order = get_shuffled_ids(1, seed=2)
    assert get_shuffled_ids(7, seed=1) == baseline_order
    for other_order in (range(3000), reseeded_order, np.roll(baseline_order, 1)):
        assert abs(np.corrcoef(baseline_order, other_order)[0, 1]) < 0.06


def test_edge_case_rows_round_trip_and_duplicates_spread_across_shards(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_COPIES_PER_RUN", 70)
    monkeypatch.setattr(sharding, "_BUCKETS_PER_SECTION", 3)
    rows = [
        (None, None),
        (1, ""),
        (2, "long " * 200_000),
        *[(3, "repeated")] * 200,
        *((doc_id, "same") for doc_id in range(400)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows)).withColumn(
        "map", create_map(lit("id"), "doc_id")
    )
    sharded_df = sharding.shuffle_into_shards(docs_df, 4, bucket_bytes=100_000)
    written_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows(written_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    result = written_df.collect()
    assert_balanced_and_contiguous(result, 4)
    assert (
        max(Counter(row.shard for row in result if row.text == "repeated").values())
        < 70
    )
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    result = sharding.write_shards(
        sharding.shuffle_into_shards(spark.range(count), 24), str(tmp_path / "out")
    ).collect()
    assert sorted(row.id for row in result) == list(range(count))
    assert_balanced_and_contiguous(result, 24)
