"""Sums and ratios that are deterministic regardless of row order and partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, when

_MILLION = 1_000_000.0
_CHUNK_SIZE = 2**32


def exact_sum(value: Column, times: Column | int = 1) -> Column:
    """Sum the double column ``value``, weighted by ``times``, as a decimal. Return null if there are no values.

    Floating-point sums depend on row order, and casting every row to a decimal goes through a string and more
    than doubles the cost of a scan. Instead, whole units and millionths are summed as two integers and converted to
    a decimal once per group. Amounts below a billion with up to six decimal places are exact; others keep double
    precision. Multiples of 2^32 are summed separately, so only a total beyond 10^22 raises an overflow error.
    """
    chunks = rint(value / _CHUNK_SIZE)
    remainder = value - chunks * _CHUNK_SIZE
    micros = rint(remainder * _MILLION)
    whole_units = (micros / _MILLION).cast("long")
    frac_micros = (micros - whole_units * _MILLION).cast("long")
    residual = remainder - micros / _MILLION
    total = (
        F.sum(chunks * times).cast("decimal(13,0)") * lit(Decimal(_CHUNK_SIZE))
        + F.sum(whole_units * times)
        + (
            F.sum(frac_micros * times) * lit(Decimal("0.000001"))
            + F.sum(residual * times).cast("decimal(20,12)")
        )
    )
    return total.cast("decimal(34,12)")


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return ``numerator / denominator`` as a double, rounded half away from zero to ``digits`` decimal places.

    The numerator must be an integer or a decimal. A zero denominator gives null. Rounding uses integer
    division, so floating-point error cannot round an exact half in the wrong direction.
    """
    scale = 10**digits
    scaled_abs = call_function(
        "div",
        F.abs(numerator) * (2 * scale) + denominator,
        when(denominator != 0, denominator * 2),
    )
    return when(numerator < 0, -scaled_abs).otherwise(scaled_abs) / float(scale)


def coalesce_zero(value: Column) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))
