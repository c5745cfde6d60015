"""Compute ratios of counts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_divide


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 when the denominator is 0 or null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two count columns, rounded half up, or 0 when the denominator is 0.

    Rounding uses integer arithmetic, because floating-point error can put an exact half just below
    the rounding boundary.
    """
    scale = 10**decimals
    scaled_numerator = f"CAST({numerator} AS DECIMAL(20)) * {2 * scale} + {denominator}"
    return expr(
        f"if({denominator} > 0, (({scaled_numerator}) div {denominator} div 2) / {scale}, 0D)"
    )
