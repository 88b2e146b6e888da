"""Percentages and confidence scores."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, least, lit, try_divide

# Email count required for full confidence; lower volumes scale the score down.
FULL_CONFIDENCE_VOLUME = 100


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, unrounded, or null if `denominator` is 0."""
    return try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals.

    Rounding uses integer arithmetic so that floating-point error cannot round an exact tie in the
    wrong direction.
    """
    return (
        call_function("div", numerator * 20_000 + denominator, denominator * 2) / 100.0
    )


def confidence_score(share_pct: Column, volume: Column) -> Column:
    """Discount an address's share for low email volume, e.g. 80% of 50 emails scores 40."""
    return share_pct * least(volume / FULL_CONFIDENCE_VOLUME, lit(1.0))
