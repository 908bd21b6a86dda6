"""Salted joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

_NUM_SALT_BUCKETS = 1024


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has one row per key and the key's frequency in ``count_col``.

    A hot key's rows are spread across 1024 salt buckets, and its lookup row is replicated to each. A key
    needs at least 1/1024 of all rows to be hot, which keeps the broadcast list of hot keys small.
    """
    threshold = max(
        _NUM_SALT_BUCKETS,
        (lookup_df.agg(F.sum(count_col)).first()[0] or 0) // _NUM_SALT_BUCKETS,
    )
    salt_counts = lookup_df.withColumn(
        "_salts", when(col(count_col) >= threshold, _NUM_SALT_BUCKETS).otherwise(1)
    )
    hot_keys = broadcast(
        salt_counts.filter(col("_salts") > 1).select(join_key, "_salts")
    )
    replicated = salt_counts.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    ).drop("_salts", count_col)
    salted = (
        df.join(hot_keys, join_key, "left")
        .withColumn("_salt", _salt(col(join_key)))
        .drop("_salts")
    )
    return salted.join(replicated, [join_key, "_salt"], "left").drop("_salt")


def _salt(join_key: Column) -> Column:
    """Compute each row's salt bucket. Null keys never match, so they are salted as well."""
    num_salts = when(join_key.isNull(), _NUM_SALT_BUCKETS).otherwise(
        coalesce("_salts", lit(1))
    )
    return pmod(xxhash64(struct("*").cast("string")), num_salts).cast("int")
