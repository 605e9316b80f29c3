"""Monthly and daily share trends, and spike detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.numbers import ratio
from siptally.lexicon import Lexicon
from siptally.operators.cube import sum_counts
from siptally.operators.shares import fill_missing_categories
from siptally.sources.scratch import materialize_with_metrics


def compute_monthly_share_trend(cube: DataFrame) -> DataFrame:
    """Compute category shares per language and ``cube_month``, with month-over-month growth.

    The share is 0 for months in which the language has volume but no mentions of the category.
    """
    monthly_shares = fill_missing_categories(
        cube, ["lang", "cube_month"], within=["lang"]
    ).selectExpr(
        "lang",
        "drink_type",
        "cube_month",
        "mentions",
        "mentions / volume AS percentage",
    )
    previous = F.expr(
        "lag(percentage) OVER (PARTITION BY lang, drink_type ORDER BY cube_month)"
    )
    return monthly_shares.withColumn("previous_percentage", previous).withColumn(
        "growth", ratio("percentage", "previous_percentage")
    )


def compute_daily_share_trend(
    daily_cube: DataFrame, lexicon: Lexicon, window_days: int = 7
) -> DataFrame:
    """Compute a gap-filled daily time series of shares per lexicon language and category.

    ``moving_percentage`` is total mentions over total volume for the trailing ``window_days``
    calendar days, including the current day. Shares are null where there is no volume.
    """
    counts, (first_day, last_day) = materialize_with_metrics(
        sum_counts(daily_cube, ["lang", "day", "drink_type"]),
        "daily-cube",
        F.min("day"),
        F.max("day"),
    )
    date_range = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    series = (
        lexicon.entries.select("lang", "drink_type")
        .distinct()
        .withColumn("day", F.explode(date_range))
        .join(
            counts.withColumnRenamed("count", "mentions"),
            ["lang", "day", "drink_type"],
            "left",
        )
        .join(sum_counts(counts, ["lang", "day"], "volume"), ["lang", "day"], "left")
        .fillna(0, ["mentions", "volume"])
    )
    window_sql = f"OVER (PARTITION BY lang, drink_type ORDER BY day ROWS {window_days - 1} PRECEDING)"
    return series.selectExpr(
        "lang",
        "drink_type",
        "day",
        "mentions",
        "volume",
        "try_divide(mentions, volume) AS percentage",
        f"try_divide(sum(mentions) {window_sql}, sum(volume) {window_sql}) AS moving_percentage",
    )


def detect_mention_spikes(
    daily_cube: DataFrame,
    baseline_days: int = 28,
    factor: int = 2,
    min_mentions: int = 3,
) -> DataFrame:
    """Find the days on which a category's share exceeds ``factor`` times its baseline.

    The baseline is its share across all languages in the preceding ``baseline_days`` calendar days.
    """
    window_sql = f"""OVER (
        PARTITION BY drink_type ORDER BY unix_date(day)
        RANGE BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING
    )"""
    daily_counts = fill_missing_categories(daily_cube, ["day"]).selectExpr(
        "*",
        f"sum(mentions) {window_sql} AS past_mentions",
        f"sum(volume) {window_sql} AS past_volume",
    )
    # Cross-multiply as decimals so that a share exactly at the threshold is never a spike.
    above_threshold = f"""
        CAST(mentions AS decimal(19)) * past_volume
        > CAST(past_mentions AS decimal(19)) * volume * {factor:d}
    """
    return (
        daily_counts.filter(
            f"mentions >= {min_mentions:d} AND past_mentions > 0 AND {above_threshold}"
        )
        .selectExpr(
            "drink_type",
            "day",
            "mentions",
            "mentions / volume AS percentage",
            "past_mentions / past_volume AS baseline",
        )
        .withColumn("ratio", ratio("percentage", "baseline"))
    )
