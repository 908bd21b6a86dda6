"""Seeded assignment of rows to dataset splits."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

SEED = 42

_RANDOM_BITS = 53


def uniform_random(seed: int = SEED, key: Column | str | None = None) -> Column:
    """Return a pseudo-random number in [0, 1) for each row.

    With a ``key``, the value depends only on the key and seed, so equal keys get the same value on any cluster
    and file layout. Without one, rows are sampled independently, and results are reproducible as long as
    partitioning and row order stay the same, as they do when reading stored files.
    """
    if key is None:
        return F.rand(seed)
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - _RANDOM_BITS) / float(
        2**_RANDOM_BITS
    )


def assign_split(weights: Mapping[str, float], rand: Column) -> Column:
    """Map ``rand`` to a split name by dividing [0, 1) into intervals proportional to ``weights``."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative, and at least one must be positive: {dict(weights)}"
        )
    *leading_splits, last_split = weights
    bounds = accumulate(weights[name] / total for name in leading_splits)
    return coalesce(
        *(when(rand < bound, name) for name, bound in zip(leading_splits, bounds)),
        lit(last_split),
    )
