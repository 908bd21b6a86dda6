"""Data preparation for MLlib, which rejects missing values and requires one feature vector per row."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    get,
    isnan,
    least,
    lit,
    pmod,
    sequence,
)

from tallyline.session import persisted

FEATURES_COL = "features"

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of ``columns`` is null or NaN."""
    dtypes = dict(df.dtypes)
    not_null_checks = [col(name).isNotNull() for name in columns]
    not_nan_checks = [
        ~isnan(name) for name in columns if dtypes.get(name) in ("double", "float")
    ]
    return reduce(operator.and_, not_null_checks + not_nan_checks)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.filter(is_complete(df, columns))


def cache_training_rows(
    df: DataFrame, columns: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the complete rows of ``columns`` for iterative estimators.

    MLlib's random sampling depends on partitioning and row order. Both are derived only from the row values and row
    count, so models are reproducible across file layouts, core counts and executor failures. Duplicate rows are
    counted and then distributed round-robin across partitions to avoid skew.
    """
    complete_df = drop_incomplete_rows(df.select(*columns), columns)
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(complete_df.count() / _ROWS_PER_PARTITION)
    )
    num_copies = col("_copies")
    salt = col("_share")
    repartitioned_df = (
        complete_df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_share",
            explode(sequence(lit(0), least(num_copies, lit(num_partitions)) - 1)),
        )
        .repartitionById(
            num_partitions, pmod(F.hash(*columns) + salt, num_partitions).cast("int")
        )
        .sortWithinPartitions(*columns)
        .withColumn(
            "_copy", explode(sequence(salt, num_copies - 1, lit(num_partitions)))
        )
    )
    return persisted(repartitioned_df.select(*columns))


def assembler_stage(features: Sequence[str]) -> VectorAssembler:
    """Build a stage that assembles numeric columns into an unscaled feature vector. Missing values become NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="keep"
    )


def drop_columns_stage(columns: Sequence[str]) -> SQLTransformer:
    """Build a stage that drops ``columns`` and can be saved and loaded with the pipeline."""
    quoted_names = ", ".join(f"`{name.replace('`', '``')}`" for name in columns)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({quoted_names}) FROM __THIS__")


def vectorisation_stage(features: Sequence[str]) -> PipelineModel:
    """Build a stage that replaces the feature columns with a feature vector and drops incomplete rows."""
    return PipelineModel(
        [
            assembler_stage(features).setHandleInvalid("skip"),
            drop_columns_stage(features),
        ]
    )


def unpack_array(df: DataFrame, column: str, size: int) -> tuple[DataFrame, list[str]]:
    """Expand an array into one column per element, keeping only rows with exactly ``size`` elements.

    Returns the DataFrame and the names of the new columns.
    """
    element_cols = {
        f"{column}_{index + 1}": get(column, index) for index in range(size)
    }
    return df.filter(array_size(column) == size).withColumns(element_cols), list(
        element_cols
    )
