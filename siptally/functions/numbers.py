"""Strict number parsing and helpers for computing shares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siptally.functions.columns import ColumnOrName, as_column

# Counts from external collectors are treated as malformed beyond 10 digits; a bigint has up to 19.
DELIVERED_DIGITS, ALL_DIGITS = 10, 19


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Perform true division, returning null instead of raising on a zero denominator."""
    return F.try_divide(numerator, denominator)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def strict_int(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer; null if invalid.

    A plain cast also accepts padding and a plus sign, so it would parse ``+0000`` (UTC) as an hour.
    """
    return F.when(
        F.rlike(text, F.lit(r"\A-?[0-9]+\z")), as_column(text).try_cast("int")
    )


def positive_count(text: ColumnOrName, max_digits: int = DELIVERED_DIGITS) -> Column:
    """Parse a positive 64-bit integer of at most ``max_digits`` digits; null if invalid."""
    number = F.nullif(as_column(text).try_cast("bigint"), F.lit(0))
    return F.when(F.rlike(text, F.lit(rf"\A[0-9]{{1,{max_digits:d}}}\z")), number)


def wilson_interval(
    share: ColumnOrName, trials: ColumnOrName, z: float
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval, which remains reliable for shares near 0."""
    p = as_column(share)
    weight = z * z / as_column(trials)
    centre = p + weight / 2
    margin = F.sqrt(weight * (p * (1 - p) + weight / 4))
    return (centre - margin) / (1 + weight), (centre + margin) / (1 + weight)
