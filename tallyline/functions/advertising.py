"""Advertising business rules, as column expressions over rows with ``views`` and ``clicks`` counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_divide, when

from tallyline.functions.numbers import exact_sum, coalesce_zero

# Documented values of the log's event, ad_cost_type and platform columns. Matching is exact.
VIEW, CLICK = "view", "click"
PER_CLICK, PER_THOUSAND_VIEWS = "CPC", "CPM"
MAIN_PLATFORMS = ("ios", "web", "android")


def click_through_rate() -> Column:
    """Return clicks per view, or null if there are no views."""
    return try_divide("clicks", "views")


def has_valid_counts() -> Column:
    """Check that the counts give a valid CTR: at least one view, and no more clicks than views."""
    return (col("views") > 0) & (col("clicks") <= col("views"))


def has_excess_clicks() -> Column:
    """Check whether clicks exceed views, which suggests missing view events."""
    return col("clicks") > col("views")


def click_charges() -> Column:
    """Sum the click charges for CPC ads as a decimal, or return 0 if there are none."""
    return _sum_charges(PER_CLICK, "clicks")


def view_charges() -> Column:
    """Sum the view charges for CPM ads as a decimal, or return 0 if there are none."""
    return _sum_charges(PER_THOUSAND_VIEWS, "views") * lit(Decimal("0.001"))


def total_charges() -> Column:
    """Sum the CPC and CPM charges as a decimal. Each row is billed at its own price."""
    return click_charges() + view_charges()


def _sum_charges(cost_type: str, count_column: str) -> Column:
    price = when(col("ad_cost_type") == cost_type, col("ad_cost"))
    return coalesce_zero(exact_sum(price, times=col(count_column)))
