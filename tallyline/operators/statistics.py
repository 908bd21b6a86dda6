"""Column profiling for any table. Each profile takes a single scan, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyline.functions.numbers import coalesce_zero
from tallyline.operators.quantiles import estimate_quantiles


def compute_correlation_covariance(
    df: DataFrame, x_col: str, y_col: str, nulls: Literal["zero", "skip"] = "zero"
) -> DataFrame:
    """Compute ``rows``, Pearson ``correlation`` and sample ``covariance`` of two columns, to five decimal places.

    Nulls are treated as 0, as in ``DataFrame.corr``, unless ``nulls="skip"`` drops their rows. The correlation
    is null if either column is constant.
    """
    if nulls not in ("zero", "skip"):
        raise ValueError(f"nulls must be 'zero' or 'skip', not {nulls!r}")
    pairs = df.dropna(subset=[x_col, y_col]) if nulls == "skip" else df
    return pairs.agg(*build_correlation_covariance_aggs(x_col, y_col))


def build_correlation_covariance_aggs(x_col: str, y_col: str) -> list[Column]:
    """Build the aggregate expressions for ``compute_correlation_covariance``, treating nulls as 0."""
    x = coalesce_zero(col(x_col))
    y = coalesce_zero(col(y_col))
    # Rounding error can give a constant column a nonzero standard deviation, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    covariance = covar_samp(x, y)
    correlation = when(
        both_vary, try_divide(covariance, stddev_samp(x) * stddev_samp(y))
    )
    return [
        count("*").alias("rows"),
        F.round(correlation, 5).alias("correlation"),
        F.round(covariance, 5).alias("covariance"),
    ]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each numeric column."""
    return df.agg(build_describe_agg(columns).alias("profiles")).select(
        inline("profiles")
    )


def build_describe_agg(columns: Sequence[str]) -> Column:
    """Build an aggregate expression that returns the rows of ``describe`` as an array."""
    agg_functions = {
        "count": count,
        "mean": avg,
        "stddev": stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    profiles = (
        struct(
            lit(column).alias("column_name"),
            *(
                agg_fn(col(column).cast("double")).alias(name)
                for name, agg_fn in agg_functions.items()
            ),
        )
        for column in columns
    )
    return array(*profiles)


def compute_quantile_profile(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.95, 0.99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return the non-null count and approximate quantile for each numeric column and probability."""
    profiles = (
        struct(
            lit(column).alias("column_name"),
            count(column).alias("value_count"),
            estimate_quantiles(col(column), probabilities, relative_error).alias(
                "estimates"
            ),
        )
        for column in columns
    )
    return (
        df.agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
        .select("column_name", "value_count", inline("estimates"))
        .select("column_name", "quantile", "value_count", "estimate")
    )


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every distinct ``value`` of each string column, including null, with its ``column_name``."""
    combinations = df.select(*columns).distinct()
    return combinations.unpivot([], list(columns), "column_name", "value").distinct()
