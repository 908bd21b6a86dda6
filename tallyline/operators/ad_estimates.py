"""Approximate daily metrics from fixed-size sketches, which accept a known error to avoid shuffling every ad."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from tallyline.operators.ad_ctr import compute_valid_ctr
from tallyline.operators.quantiles import estimate_quantiles

# Each scan task produces one sketch per day. These are first merged in this many buckets, so that a skewed day
# with most of the log's files isn't merged by a single task.
_NUM_MERGE_BUCKETS = 64

# The count error of a frequent-items sketch that tracks m items is at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def estimate_daily_distinct_counts(
    events: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct ads, campaigns and advertisers per reporting day, plus cumulative distinct ads.

    The HyperLogLog sketches have ``2 ** precision_bits`` registers; 14 bits give a standard error of 0.8%.
    """
    id_cols = {
        "ads": "ad_id",
        "campaigns": "campaign_union_id",
        "advertisers": "client_union_id",
    }
    buckets_df = (
        _with_merge_bucket(events)
        .groupBy("date", "lane")
        .agg(
            count("*").alias("events"),
            *(
                hll_sketch_agg(column, precision_bits).alias(name)
                for name, column in id_cols.items()
            ),
        )
    )
    daily_df = buckets_df.groupBy("date").agg(
        F.sum("events").alias("events"),
        *(hll_union_agg(name).alias(name) for name in id_cols),
    )
    daily_df = daily_df.withColumn(
        "ads_to_date", hll_union_agg("ads").over(Window.orderBy("date"))
    )
    return daily_df.withColumns(
        {name: _estimate_distinct_count(name) for name in (*id_cols, "ads_to_date")}
    )


def estimate_daily_ctr_quantiles(
    log: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of the valid per-ad CTRs, returning one row per reporting day and probability."""
    daily_df = (
        compute_valid_ctr(log, "date")
        .groupBy("date")
        .agg(
            count("*").alias("ads"),
            estimate_quantiles(col("ctr"), probabilities, rank_error).alias(
                "estimates"
            ),
        )
    )
    return daily_df.select("date", "ads", inline("estimates")).select(
        "date", "quantile", "ads", "estimate"
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every ad with at least ``share`` of a reporting day's events, and none with less than ``share / 2``.

    The count error is at most ``share / 4`` of the day's events, so a threshold of ``0.75 * share`` satisfies
    both guarantees.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    max_error = share / 4
    max_items_tracked = lit(math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / max_error))
    max_candidates = lit(math.ceil(2 / share))
    buckets_df = (
        _with_merge_bucket(events)
        .groupBy("date", "lane")
        .agg(
            count("*").alias("events"),
            call_function(
                "approx_top_k_accumulate", col("ad_id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    daily_df = buckets_df.groupBy("date").agg(
        F.sum("events").alias("day_events"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_ads = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    candidates_df = daily_df.select(
        "date", inline(top_ads).alias("ad_id", "events"), "day_events"
    )
    return candidates_df.filter(
        col("events") >= col("day_events") * (share - max_error)
    )


def _with_merge_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("lane", spark_partition_id() % _NUM_MERGE_BUCKETS)


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Return a HyperLogLog estimate that depends only on the set of input values.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself forces it to use
    only its registers, so neither duplicate rows nor partitioning affect the result.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
