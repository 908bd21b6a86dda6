"""Click-through rates (CTR). All statistics are computed over per-ad rates, so ads are weighted equally."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile_approx, when

from tallyline.functions.advertising import click_through_rate, has_valid_counts
from tallyline.functions.numbers import coalesce_zero, rounded_ratio
from tallyline.operators.quantiles import compute_mean_and_quantile
from tallyline.operators.tallies import roll_up


def compute_valid_ctr(log: DataFrame, *group_cols: str) -> DataFrame:
    """Compute views, clicks and CTR by ad and ``group_cols``, keeping groups with views and no excess clicks."""
    valid_df = roll_up(log, "ad_id", *group_cols).filter(has_valid_counts())
    return valid_df.select(
        "ad_id", *group_cols, "views", "clicks", click_through_rate().alias("ctr")
    )


def get_top_ads_by_ctr(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ads with valid counts, ranked by CTR rounded to three decimals."""
    ctr = rounded_ratio(col("clicks"), col("views"), 3)
    return (
        compute_valid_ctr(log)
        .select("ad_id", ctr.alias("ctr"))
        .orderBy(desc("ctr"), "ad_id")
        .limit(k)
    )


def summarize_all_ctr(log: DataFrame) -> DataFrame:
    """Compute the mean and median CTR of all ads. Ads without views count as 0, and rates above 1 are included."""
    return _compute_mean_and_median(
        roll_up(log, "ad_id").select(coalesce_zero(click_through_rate()).alias("ctr"))
    )


def summarize_valid_ctr(log: DataFrame) -> DataFrame:
    """Compute the mean and median CTR of ads with valid counts."""
    return _compute_mean_and_median(compute_valid_ctr(log))


def summarize_ctr_by_video(log: DataFrame) -> DataFrame:
    """Return one row with the median and mean valid CTR for ads with and without video."""
    flags = {"without_video": 0, "with_video": 1}
    stats = compute_mean_and_quantile(
        compute_valid_ctr(log, "has_video"),
        "ctr",
        0.5,
        {"has_video": [*flags.values()]},
    )
    return stats.agg(
        *(
            F.max(when(col("has_video") == flag, col(statistic))).alias(
                f"{name}_{segment}"
            )
            for segment, flag in flags.items()
            for name, statistic in (("median", "quantile"), ("avg", "mean"))
        )
    )


def compute_ctr_quantile(
    log: DataFrame, day: date, probability: float = 0.95, approximate: bool = False
) -> DataFrame:
    """Compute a quantile of the valid CTRs on one reporting day, rounded to three decimals.

    If ``approximate`` is true, use a sketch, which takes fewer steps and does not interpolate between values.
    """
    ctr_df = compute_valid_ctr(log.filter(col("date") == day))
    if approximate:
        quantile_df = ctr_df.agg(
            percentile_approx("ctr", probability).alias("quantile")
        )
    else:
        quantile_df = compute_mean_and_quantile(ctr_df, "ctr", probability)
    return quantile_df.select(F.round("quantile", 3).alias("ctr_quantile"))


def _compute_mean_and_median(ctr_df: DataFrame) -> DataFrame:
    return compute_mean_and_quantile(ctr_df, "ctr", 0.5).select(
        F.round("mean", 5).alias("mean_ctr"), F.round("quantile", 5).alias("median_ctr")
    )
