"""Approximate nearest neighbours by collision counting on random projections (query-aware LSH).

Every vector is indexed in one segment of bounded size. A segment's index is one sorted array per random
projection. A query searches a window centred on its projected value in each array, and widens the windows as
the radius grows without rebuilding the index (virtual rehashing). Vectors that reach the collision threshold are
verified by exact distance, and the search stops when the k nearest verified candidates are within the radius.

Each (query block, segment) pair is searched in its own task, and the per-segment results are merged per query.
Vectors are hash-partitioned into segments by id, so duplicate embeddings do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    forall,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from tallyline.functions.sampling import SEED
from tallyline.llm.frames import explode_range, get_shuffle_partitions, materialize

_QUERY_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """Parameters for query-aware LSH.

    At radius r, each window has half-width ``reach * r``, and the next radius is at most ``growth * r``.
    The collision threshold is chosen so that a vector within the radius is missed with probability at most
    ``miss_chance``, for any data distribution. More ``projections`` mean fewer false positives to verify.
    """

    projections: int = 96
    reach: float = 1.3
    growth: float = 1.5
    miss_chance: float = 0.04
    seed: int = SEED

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        collision_prob = math.erf(self.reach / math.sqrt(2))
        n = self.projections
        binomial_pmf = (
            math.comb(n, hits)
            * collision_prob**hits
            * (1 - collision_prob) ** (n - hits)
            for hits in range(n)
        )
        return max(
            1,
            sum(
                cumulative_prob <= self.miss_chance
                for cumulative_prob in accumulate(binomial_pmf)
            ),
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    lsh_config: LshConfig = LshConfig(),
    segment_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (Euclidean distance).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query is compared with vectors of
    the same dimension and a different id, and all of them are returned if there are at most ``k``. Ties are
    broken by the smaller id. Rows with a null id are dropped, as are vectors that are null, empty, all zero, or
    contain a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    segment_counts = vectors.groupBy("length").agg(
        ceil(count("*") / segment_rows).alias("segments")
    )
    block_counts = queries.groupBy("length").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    grid = materialize(segment_counts.join(block_counts, "length"), "search-grid")

    def partition_by_tile(
        rows: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        bucketed = rows.join(grid, "length").withColumn(
            hash_axis, pmod(xxhash64("vec_id"), f"{hash_axis}s")
        )
        replicated = bucketed.withColumn(
            replicate_axis, explode_range(col(f"{replicate_axis}s"))
        )
        tile_key = struct("length", "segment", "block").alias("tile")
        # Tiles are small but compute-heavy, so set the partition count to stop Spark from coalescing them.
        return replicated.select(tile_key, "vec_id", "embedding").repartition(
            get_shuffle_partitions(rows), "tile"
        )

    def search_tile(block: pa.Table, segment: pa.Table) -> pa.Table:
        batches = (
            _SegmentIndex(segment, lsh_config).search(block, k)
            if len(block) and len(segment)
            else []
        )
        return pa.Table.from_batches(batches, _NEIGHBOUR_SCHEMA).combine_chunks()

    candidates = (
        partition_by_tile(queries, "block", "segment")
        .groupBy("tile")
        .cogroup(partition_by_tile(vectors, "segment", "block").groupBy("tile"))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return materialize(deduplicated.withColumn("length", size("embedding")), "vectors")


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


class _SegmentIndex:
    """Sorted projections of one segment's vectors. Not persisted, since sorting is far cheaper than searching."""

    def __init__(self, rows: pa.Table, lsh_config: LshConfig) -> None:
        rows = rows.sort_by("vec_id")
        self.hashing = lsh_config
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_embedding_matrix(rows)
        self.directions = np.random.default_rng(lsh_config.seed).normal(
            size=(lsh_config.projections, self.vectors.shape[1])
        )
        projected = self.directions @ self.vectors.T
        self.holders = projected.argsort(axis=1)
        self.values = np.take_along_axis(projected, self.holders, axis=1)
        # Start at a small fraction of the projections' interquartile range, but above their rounding error.
        median_iqr = np.median(
            self.values[:, len(rows) * 3 // 4] - self.values[:, len(rows) // 4]
        )
        self.first_radius = max(
            median_iqr / 32, 1e-9 * np.median(np.abs(self.values)), np.finfo(float).tiny
        )

    def search(self, queries: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            yield from self._search(
                batch["vec_id"].to_numpy(), _to_embedding_matrix(batch), k
            )

    def _search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        centres = queries @ self.directions.T
        threshold = self.hashing.threshold
        lows = self._places(centres, "left")
        highs = lows.copy()
        collisions = np.zeros((len(queries), len(self.ids)), np.int32)
        distances = np.full(collisions.shape, np.nan)
        radii = np.full(len(queries), self.first_radius)
        is_active = np.ones(len(queries), bool)
        vector_indices = self.holders.ravel()

        while is_active.any():
            half_widths = self.hashing.reach * radii[:, None]
            new_lows = self._places(centres - half_widths, "left")
            new_highs = self._places(centres + half_widths, "right")
            starts, ends = np.hstack([new_lows, highs]), np.hstack([lows, new_highs])
            lows, highs = new_lows, new_highs
            for query_idx in np.flatnonzero(is_active):
                new_hits = [
                    vector_indices[start:end]
                    for start, end in zip(
                        starts[query_idx].tolist(), ends[query_idx].tolist()
                    )
                ]
                collisions[query_idx] += np.bincount(
                    np.concatenate(new_hits), minlength=len(self.ids)
                )
                query_distances = distances[query_idx]
                new_candidates = np.flatnonzero(
                    (collisions[query_idx] >= threshold)
                    & np.isnan(query_distances)
                    & (self.ids != query_ids[query_idx])
                )
                query_distances[new_candidates] = np.sqrt(
                    np.square(self.vectors[new_candidates] - queries[query_idx]).sum(
                        axis=1
                    )
                )

                verified = np.flatnonzero(~np.isnan(query_distances))
                top_k = verified[query_distances[verified].argsort(kind="stable")[:k]]
                kth_distance = (
                    query_distances[top_k[-1]] if len(top_k) == k else math.inf
                )
                if (
                    kth_distance > radii[query_idx]
                    and collisions[query_idx].min() < threshold
                ):
                    radii[query_idx] = min(
                        radii[query_idx] * self.hashing.growth, kth_distance
                    )
                else:
                    is_active[query_idx] = False
                    yield pa.record_batch(
                        [
                            np.full(len(top_k), query_ids[query_idx]),
                            self.ids[top_k],
                            query_distances[top_k],
                        ],
                        schema=_NEIGHBOUR_SCHEMA,
                    )

    def _places(self, bounds: np.ndarray, side: str) -> np.ndarray:
        """Return each query bound's insertion point in each sorted projection, as an index into the flattened arrays."""
        insertion_points = [
            values.searchsorted(column, side)
            for values, column in zip(self.values, bounds.T)
        ]
        return np.column_stack(insertion_points) + len(self.ids) * np.arange(
            len(self.values)
        )
