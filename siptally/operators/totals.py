"""Cube totals: overall and by category, language and local hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siptally.functions.clock import local_hour
from siptally.functions.numbers import ratio
from siptally.operators.cube import CUBE_SCHEMA, filter_matched_cells, sum_counts
from siptally.operators.posts import filter_known_offset, with_non_null_column
from siptally.sources.tables import create_local_table


def compute_overall_totals(cube: DataFrame) -> DataFrame:
    """Return one row with total volume, mentions and mention rate, plus known-offset totals."""
    is_matched = "drink_type IS NOT NULL"
    has_offset = "utc_offset IS NOT NULL"
    filters = {
        "volume": "true",
        "mentions": is_matched,
        "known_offset_volume": has_offset,
        "known_offset_mentions": f"{has_offset} AND {is_matched}",
    }
    sums = [
        f"coalesce(sum(count) FILTER (WHERE {condition}), 0) AS {name}"
        for name, condition in filters.items()
    ]
    return cube.selectExpr(*sums).select(
        "volume",
        "mentions",
        ratio("mentions", "volume").alias("percentage"),
        "known_offset_volume",
        "known_offset_mentions",
    )


def total_volume(cube: DataFrame) -> DataFrame:
    """Return one row with the total ``volume``, including posts without mentions."""
    return compute_overall_totals(cube).select("volume")


def total_mentions(cube: DataFrame) -> DataFrame:
    """Return one row with the total ``mentions``."""
    return compute_overall_totals(cube).select("mentions")


def overall_mention_rate(cube: DataFrame) -> DataFrame:
    """Return one row with ``mentions``, ``volume`` and their ratio as ``percentage`` (0 to 1)."""
    return compute_overall_totals(cube).select("mentions", "volume", "percentage")


def known_offset_totals(cube: DataFrame) -> DataFrame:
    """Return one row with the ``mentions`` and ``volume`` of cells that have a UTC offset."""
    return compute_overall_totals(cube).selectExpr(
        "known_offset_mentions AS mentions", "known_offset_volume AS volume"
    )


def sum_mentions_by_category(cube: DataFrame) -> DataFrame:
    """Sum mentions per ``drink_type`` as ``count``."""
    return sum_counts(filter_matched_cells(cube), ["drink_type"])


def sum_volume_by_language(cube: DataFrame) -> DataFrame:
    """Sum volume per ``lang`` as ``num``."""
    return sum_counts(cube, ["lang"], "num")


def sum_mentions_by_language(cube: DataFrame) -> DataFrame:
    """Sum mentions per ``lang`` as ``lang_num``."""
    return sum_counts(filter_matched_cells(cube), ["lang"], "lang_num")


def sum_mentions_by_language_category(cube: DataFrame) -> DataFrame:
    """Sum mentions per ``lang`` and ``drink_type`` as ``count``."""
    return sum_counts(filter_matched_cells(cube), ["lang", "drink_type"])


def get_local_hour_cells(cube: DataFrame) -> DataFrame:
    """Add the local ``true_hour``, dropping cells where it cannot be derived."""
    return with_non_null_column(
        filter_known_offset(cube), "true_hour", local_hour("hour", "utc_offset")
    )


def sum_mentions_by_hour_category(cube: DataFrame) -> DataFrame:
    """Sum mentions per ``drink_type`` and ``true_hour`` as ``count``."""
    return sum_counts(
        filter_matched_cells(get_local_hour_cells(cube)), ["drink_type", "true_hour"]
    )


def sum_volume_by_hour(cube: DataFrame) -> DataFrame:
    """Sum volume per ``true_hour`` as ``count``."""
    return sum_counts(get_local_hour_cells(cube), ["true_hour"])


def compute_summaries(cube: DataFrame) -> DataFrame:
    """Compute mentions and shares in ``total``, by ``category``, by ``language`` and by both.

    ``report`` identifies the grouping level. The grand total is always included; other groups are
    included only if they have mentions.
    """
    keys = ["lang", "drink_type"]
    zero_row = create_local_table(
        cube.sparkSession, [(None, "", None, None, 0)], CUBE_SCHEMA
    )
    report_sql = "array('language_category', 'language', 'category', 'total')[int(grouping_id())]"
    groups = (
        sum_counts(zero_row.unionByName(cube, allowMissingColumns=True), keys)
        .cube(*keys)
        .agg(
            F.expr(f"{report_sql} AS report"),
            F.expr("sum(if(drink_type IS NULL, 0, count)) AS mentions"),
            F.expr("sum(count) AS volume"),
        )
    )
    return (
        groups.withColumn("volume", F.max("volume").over(Window.partitionBy("lang")))
        .filter("mentions > 0 OR report = 'total'")
        .select("report", *keys, "mentions", "volume")
        .withColumn("percentage", ratio("mentions", "volume"))
    )


def compute_subtotals(cube: DataFrame, period_col: str = "cube_month") -> DataFrame:
    """Compute mentions and shares for every grouping set of ``period_col``, language and category.

    A null key means "all". ``volume`` is the period and language total across all categories.
    """
    keys = [period_col, "lang", "drink_type"]
    groups = (
        sum_counts(cube, keys)
        .cube(*keys)
        .agg(
            F.expr("sum(count) FILTER (WHERE drink_type IS NOT NULL) AS mentions"),
            F.expr("sum(count) AS volume"),
        )
    )
    return (
        groups.withColumn(
            "volume", F.max("volume").over(Window.partitionBy(period_col, "lang"))
        )
        .filter("mentions > 0")
        .withColumn("percentage", ratio("mentions", "volume"))
    )
