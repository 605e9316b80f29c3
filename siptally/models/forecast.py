"""Daily mention forecasts: a smoothed level per series times a weekday factor per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.operators.cube import sum_counts
from siptally.sources.scratch import materialize

SERIES_KEYS = ["lang", "drink_type"]

# Candidate smoothing half-lives in days: long for small, noisy series, short for high-volume ones.
HALF_LIVES = (3, 7, 14, 28, 84)

# Pseudo-count, in mentions, that shrinks each weekday factor towards 1.
_WEEKDAY_SMOOTHING = 50


def _build_daily_history(training: DataFrame) -> DataFrame:
    """Zero-fill each series over the days with any posts. Other days are skipped as outages."""
    days = training.selectExpr("collect_set(day)").scalar()
    return (
        training.filter("drink_type IS NOT NULL")
        .select(*SERIES_KEYS)
        .distinct()
        .withColumn("days", days)
        .select(*SERIES_KEYS, F.explode("days").alias("day"))
        .join(training, [*SERIES_KEYS, "day"], "left")
        .selectExpr(
            *SERIES_KEYS, "day", "weekday(day) AS weekday", "nvl(count, 0) AS count"
        )
    )


def _cap_outliers(history: DataFrame) -> DataFrame:
    """Cap one-off spikes at the rolling median for the same weekday plus a tolerance."""
    rolling_median = """percentile(count, 0.5) OVER (
        PARTITION BY lang, drink_type, weekday ORDER BY day ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING
    )"""
    residual_p95 = (
        "percentile(count - usual, 0.95) OVER (PARTITION BY lang, drink_type)"
    )
    min_tolerance = "0.1 * usual + 3 * sqrt(usual + 1)"
    capped = F.expr(f"least(count, usual + greatest({residual_p95}, {min_tolerance}))")
    return (
        history.withColumn("usual", F.expr(rolling_median))
        .withColumn("count", capped)
        .drop("usual")
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    by_weekday = history.groupBy("drink_type", "weekday").agg(
        F.expr("sum(count) AS observed"), F.expr("count(*) AS days")
    )
    category_window = "OVER (PARTITION BY drink_type)"
    expected = f"days * sum(observed) {category_window} / sum(days) {category_window}"
    factor = f"(observed + {_WEEKDAY_SMOOTHING}) / ({expected} + {_WEEKDAY_SMOOTHING}) AS factor"
    return by_weekday.selectExpr("drink_type", "weekday", factor)


def _levels(history: DataFrame) -> DataFrame:
    """Return each series' latest level, using the half-life with the lowest week-ahead error."""
    series_partition = "PARTITION BY lang, drink_type"

    def level_expr(lag_days: int) -> str:
        frame = f"""OVER (
            {series_partition}, half_life ORDER BY -age
            RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_days} PRECEDING
        )"""
        return f"try_divide(sum(weight * count) {frame}, sum(weight * factor) {frame})"

    return (
        history.withColumn(
            "age", F.expr(f"datediff(max(day) OVER ({series_partition}), day)")
        )
        .withColumn("half_life", F.explode(F.lit(list(HALF_LIVES))))
        .withColumn("weight", F.expr("pow(0.5, age / half_life)"))
        .selectExpr(
            "*", f"{level_expr(0)} AS level", f"{level_expr(7)} AS earlier_level"
        )
        .groupBy(*SERIES_KEYS, "half_life")
        .agg(
            F.expr("min_by(level, age) AS level"),
            F.expr("sum(pow(count - earlier_level * factor, 2)) AS error"),
        )
        .groupBy(*SERIES_KEYS)
        .agg(F.expr("min_by(level, struct(error, -half_life)) AS level"))
    )


def forecast_mentions(daily: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast ``days`` days starting at ``first_day`` for each series with earlier mentions.

    Trains only on daily cube rows before ``first_day``. The remaining rows supply ``actual``.
    """
    counts = materialize(sum_counts(daily, [*SERIES_KEYS, "day"]), "daily-cube")
    history = materialize(
        _cap_outliers(_build_daily_history(counts.filter(F.col("day") < first_day))),
        "history",
    )
    factors = _compute_weekday_factors(history)
    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days - 1)))
    return (
        _levels(history.join(factors, ["drink_type", "weekday"]))
        .withColumn("day", F.explode(horizon))
        .withColumn("weekday", F.weekday("day"))
        .join(factors, ["drink_type", "weekday"], "left")
        .join(counts, [*SERIES_KEYS, "day"], "left")
        .selectExpr(
            *SERIES_KEYS,
            "day",
            "nvl(count, 0) AS actual",
            "level * nvl(factor, 1) AS forecast",
        )
    )
