"""Tests for nearest-neighbour search, checked against exact brute-force distances."""

import math

import numpy as np
import pytest

from tallyline.llm import queries
from tallyline.llm.neighbours import find_nearest_neighbours
from tallyline.llm.tables import EMBEDDINGS
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours, vectors, query_ids):
    """Return recall@10, also asserting that ranks and scores are correct for the returned vectors."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            distances[[row.vec_id for row in rows]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(distances.argsort(kind="stable")[:10])
        )
    assert len(neighbours) == 10 * len(query_ids)
    return hits / len(neighbours)


def test_query_reaches_90_percent_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [row.embedding for row in sorted(EMBEDDINGS.load(spark, sample_dir).collect())]
    )
    result = queries.nearest_vectors(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(result.collect(), vectors, range(0, len(vectors), 100)) >= 0.9


@pytest.mark.parametrize("sizes", [{}, {"segment_rows": 500, "block_rows": 30}])
def test_high_recall_with_mixed_scale_clusters_and_duplicate_vectors(spark, sizes):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(centre, stddev, (500, 16))
        for centre, stddev in ((0, 1), (5, 1e-4), (-900, 70))
    ]
    vectors = rng.permutation(np.vstack([*clusters, np.full((700, 16), 0.3)]))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = find_nearest_neighbours(
        vectors_df.filter("vec_id % 25 = 0"), vectors_df, **sizes
    ).collect()
    assert recall(result, vectors, range(0, len(vectors), 25)) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (5, [1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    result = find_nearest_neighbours(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT BETWEEN 2 AND 5"), vectors_df
    )
    assert_rows(
        result, [(1, 1, 3, 0.0), (1, 2, 2, 2.0), (1, 3, 4, 2.0), (1, 4, 5, 1e30)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert find_nearest_neighbours(
        table(spark, rows, VECTORS_SCHEMA), table(spark, rows, VECTORS_SCHEMA)
    ).isEmpty()
