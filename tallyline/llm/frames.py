"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tallyline.sources import files
from tallyline.sources.parquet import store

_SALTS = 4096
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once, has no lineage and survives executor loss.

    Upstream shuffle files are not read again once the table is written, so Spark is configured to delete them
    immediately. Local disk then only has to fit the job's largest step rather than all steps combined.

    Arrow batches sent to Python are capped at about 4 MB. A task holds several copies of each batch off-heap,
    so Spark's default of 10,000 rows of full texts would use hundreds of MB per executor.
    """
    spark = df.sparkSession
    with _temporary_spark_conf(
        spark, {_FREE_SHUFFLE_FILES: "true", _ARROW_BATCH_BYTES: "4000000"}
    ):
        return store(df, files.scratch_folder(spark, name))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` with one row per key, salting the join key to handle skew.

    Each key's rows are distributed across thousands of salts by hashing ``salt_by``. Lookup rows are replicated
    only for the salts that occur, so rare keys add no overhead.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(_SALTS)))
    salted_lookup = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def text_fingerprint() -> Column:
    """Return a 128-bit hash of the ``text`` column, treating null as an empty string."""
    return substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, 16).alias(
        "fingerprint"
    )


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count`` - 1. ``count`` must be at least 1."""
    return explode(sequence(lit(0).cast("long"), lit(count) - 1))


def unpack_row_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``extra_columns``, overwriting any with the same name."""
    row = col("row")
    for name, column in extra_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if a nested lambda uses it repeatedly."""
    return transform(array(value), body)[0]


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
