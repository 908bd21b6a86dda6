"""Distributed quantile computation that avoids collecting all values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    log,
    percentile_approx,
    shiftright,
    struct,
    when,
)

# Doubles are divided into equal-width bins on a logarithmic scale. There are 3 million coarse bins in
# total, 2 million fine bins per coarse bin, and at most 4 million distinct doubles per fine bin.
_LOG_OF_SMALLEST_DOUBLE = -746.0
_FINE_BINS_PER_LOG_UNIT = float(2**31)
_FINE_BITS_PER_COARSE_BIN = 21


def compute_mean_and_quantile(
    df: DataFrame,
    column: str,
    fraction: float,
    groups: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Compute the ``mean`` and the exact, linearly interpolated ``quantile`` of a column's finite values.

    ``groups`` maps each grouping column to the values to include, which bounds the number of groups.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function keeps them
    distributed: a coarse histogram locates the bin containing the target rank, a fine histogram narrows
    it down, and only the values in that fine bin are sorted. At each step, the number of rows per task is
    bounded by the double-precision format, regardless of input size.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    value = col("value")
    group_cols = list(groups or {})
    for key in group_cols:
        df = df.filter(col(key).isin(*groups[key]))
    value_counts = (
        df.select(*group_cols, col(column).cast("double").alias("value"))
        .filter(F.abs(value) < float("inf"))
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("rows"))
    )
    fine_bin = _compute_fine_bin(value)
    coarse_bin = shiftright(fine_bin, _FINE_BITS_PER_COARSE_BIN)

    group_window = Window.partitionBy(*group_cols)
    total_rows = F.sum("rows").over(group_window)
    bins = value_counts.groupBy(*group_cols, coarse_bin.alias("cell")).agg(
        F.sum("rows").alias("rows"), F.sum(value * col("rows")).alias("total")
    )
    bins = bins.withColumns(
        {
            "mean": F.sum("total").over(group_window) / total_rows,
            "rank": (total_rows - 1) * fraction,
            "below": lit(0),
        }
    )
    for parent_bin, child_bin in ((coarse_bin, fine_bin), (fine_bin, value)):
        bins = _subdivide_bins(
            _find_bins_at_rank(bins, group_cols),
            value_counts,
            parent_bin,
            child_bin,
            group_cols,
        )

    low = F.min("cell")
    high = F.max("cell")
    rank = F.max("rank")
    return (
        _find_bins_at_rank(bins, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max("mean").alias("mean"),
            (low + (rank - floor(rank)) * (high - low)).alias("quantile"),
        )
    )


def estimate_quantiles(
    value: Column, probabilities: Sequence[float], relative_error: float
) -> Column:
    """Aggregate to an array of ``(quantile, estimate)``, with rank error at most ``relative_error`` * count."""
    estimates = percentile_approx(
        value.cast("double"), list(probabilities), round(1 / relative_error)
    )
    return array(
        *(
            struct(
                lit(float(probability)).alias("quantile"),
                estimates[i].alias("estimate"),
            )
            for i, probability in enumerate(probabilities)
        )
    )


def _compute_fine_bin(value: Column) -> Column:
    """Return a fine bin index that is monotonically non-decreasing in ``value``."""
    magnitude = floor(
        (log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * _FINE_BINS_PER_LOG_UNIT
    )
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _find_bins_at_rank(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the one or two bins per group whose rows bracket ``rank``; ``below`` counts preceding rows."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_below = col("below")
    row_count = col("rows")
    rank = col("rank")
    ranked_bins = bins.withColumn(
        "below",
        F.min(rows_below).over(window) + F.sum(row_count).over(window) - row_count,
    )
    return ranked_bins.filter(
        (rows_below <= ceil(rank)) & (rows_below + row_count > floor(rank))
    ).select(*group_cols, "cell", "below", "rank", "mean")


def _subdivide_bins(
    bins: DataFrame,
    value_counts: DataFrame,
    parent_bin: Column,
    child_bin: Column,
    group_cols: Sequence[str],
) -> DataFrame:
    """Split the given parent bins, at most two per listed group, into their child bins."""
    # Null-safe comparisons stop Spark from inferring filters on ``value_counts``, so all steps reuse its shuffle.
    same_group = [
        col(f"counts.{key}").eqNullSafe(col(f"cells.{key}")) for key in group_cols
    ]
    same_bin = parent_bin.eqNullSafe(col("cell"))
    joined = value_counts.alias("counts").join(
        broadcast(bins.alias("cells")), [same_bin, *same_group]
    )
    return joined.groupBy(
        *(f"counts.{key}" for key in group_cols), child_bin.alias("cell")
    ).agg(
        F.sum("rows").alias("rows"),
        *(F.min(name).alias(name) for name in ("below", "rank", "mean")),
    )
