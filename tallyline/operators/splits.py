"""Split a dataset into named, disjoint subsets that together cover every row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyline.functions.sampling import SEED, assign_split, uniform_random

# Split weights for the ad feature sets and for a classifier's holdout evaluation, respectively.
TRAIN_TEST_VALIDATE_WEIGHTS = {"train": 0.5, "test": 0.25, "validate": 0.25}
TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}


def with_split(
    df: DataFrame, weights: Mapping[str, float], key: str, seed: int = SEED
) -> DataFrame:
    """Add a deterministic ``split`` column that depends only on ``key`` and the seed.

    Rows with the same key share a split, and adding, removing or reordering rows never reassigns other rows.
    """
    return df.withColumn("split", assign_split(weights, uniform_random(seed, key)))


def split_dataset(
    df: DataFrame,
    weights: Mapping[str, float],
    seed: int = SEED,
    key: str | None = None,
) -> dict[str, DataFrame]:
    """Return one DataFrame per split name in ``weights``.

    With a ``key``, the splits match those of ``with_split``. Without one, rows are sampled independently, and
    the splits depend on the partitioning.
    """
    if key is None:
        return dict(
            zip(
                weights,
                df.randomSplit([float(weight) for weight in weights.values()], seed),
            )
        )
    split = assign_split(weights, uniform_random(seed, key))
    return {name: df.filter(split == lit(name)) for name in weights}
