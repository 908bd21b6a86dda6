"""Connected components of arbitrarily large graphs, computed by iterative star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    min_by,
    size,
    struct,
)

from tallyline.llm.frames import materialize
from tallyline.llm.shingles import mix64


def connected_components(links: DataFrame, links_at_once: int = 500_000) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node id.

    Each task contracts its partition's edges into stars, about ``links_at_once`` edges at a time. A node in
    several stars connects their centres, producing a smaller graph for the next level. A node's edges never
    need to be collected in one task, so node degree is unbounded.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, _buffer_batches(batches, links_at_once))

    levels = []
    links = links.select("a", "b", least("a", "b").alias("least"))
    while not levels or not links.isEmpty():
        stars = links.mapInArrow(
            contract_partition, "node long, rank long, centre long, least long"
        )
        nodes = stars.groupBy("node").agg(
            min_by("centre", "rank").alias("parent"),
            F.min("least").alias("least"),
            collect_set(struct("centre", "least")).alias("stars"),
        )
        levels.append(materialize(nodes, "components"))
        links = (
            levels[-1]
            .filter(size("stars") > 1)
            .select(
                explode("stars.centre").alias("a"), col("parent").alias("b"), "least"
            )
        )

    components = levels.pop().select("node", col("least").alias("component"))
    for level in reversed(levels):
        parent_components = components.withColumnRenamed("node", "parent")
        components = level.join(parent_components, "parent", "left").select(
            "node", coalesce("component", "least").alias("component")
        )
    return components


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            buffer.append(batch.slice(start, target_rows))
            if sum(map(len, buffer)) >= target_rows:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Contract a batch of edges into stars, choosing centres by pseudo-random rank.

    Choosing by id would shrink a chain of increasing ids by only one node per level.
    """
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    endpoint_ranks = mix64(mix64(endpoints.view(np.uint64))).view(np.int64)
    ranks, first_indices, inverse_indices = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_indices], inverse_indices.reshape(2, -1)

    centres = np.arange(len(nodes))
    while (centres[a] != centres[b]).any():
        np.minimum.at(
            centres,
            np.maximum(centres[a], centres[b]),
            np.minimum(centres[a], centres[b]),
        )
        while (centres[centres] != centres).any():
            centres = centres[centres]

    min_ids = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, centres[a], links["least"].to_numpy())
    return pa.record_batch(
        {
            "node": nodes,
            "rank": ranks[centres],
            "centre": nodes[centres],
            "least": min_ids[centres],
        }
    )
