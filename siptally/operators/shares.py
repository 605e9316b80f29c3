"""Shares of volume by language, local hour or arbitrary grouping keys.

``percentage`` is always a fraction between 0 and 1. Groups without mentions are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siptally.functions.numbers import ratio
from siptally.operators import totals
from siptally.operators.cube import filter_matched_cells, sum_counts


def compute_category_share(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each category's ``count`` and ``percentage`` of the total ``volume`` per ``keys``.

    The volume comes from a window over the aggregated cells, so the input is read only once.
    """
    counts = sum_counts(cube, [*keys, "drink_type"])
    with_volume = counts.withColumn(
        "volume", F.sum("count").over(Window.partitionBy(*keys))
    )
    return filter_matched_cells(with_volume).withColumn(
        "percentage", ratio("count", "volume")
    )


def language_category_share(cube: DataFrame) -> DataFrame:
    """Compute each category's mentions (``count``) as a share of language volume (``num``)."""
    return compute_category_share(cube, ["lang"]).withColumnRenamed("volume", "num")


def hour_category_share(cube: DataFrame) -> DataFrame:
    """Compute each category's share of volume per local hour.

    Cells without a local hour are excluded from both numerator and denominator.
    """
    shares = compute_category_share(totals.get_local_hour_cells(cube), ["true_hour"])
    return shares.select("drink_type", "true_hour", "count", "volume", "percentage")


def compute_language_mention_rate(cube: DataFrame) -> DataFrame:
    """Compute each language's total mentions (``lang_num``) as a share of its volume (``num``)."""
    return (
        cube.groupBy("lang")
        .agg(
            F.expr("sum(count) FILTER (WHERE drink_type IS NOT NULL) AS lang_num"),
            F.expr("sum(count) AS num"),
        )
        .filter("lang_num > 0")
        .withColumn("percentage", ratio("lang_num", "num"))
    )


def fill_missing_categories(
    cube: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return ``mentions`` and ``volume`` per ``keys`` and ``drink_type``, zero-filling mentions.

    Every group of ``keys`` gets a row for each category mentioned in rows with the same values of
    the ``within`` columns, or anywhere in the cube by default.
    """
    seen_categories = F.collect_set("drink_type").over(Window.partitionBy(*within))
    counts_sql = """
        map_from_entries(collect_list(struct(drink_type, count)) FILTER (
            WHERE drink_type IS NOT NULL
        )) AS by_category
    """
    return (
        sum_counts(cube, [*keys, "drink_type"])
        .withColumn("seen", seen_categories)
        .groupBy(*keys)
        .agg(
            F.expr("sum(count) AS volume"),
            F.expr("first(seen) AS seen"),
            F.expr(counts_sql),
        )
        .withColumn("drink_type", F.explode("seen"))
        .selectExpr(
            *keys, "drink_type", "nvl(by_category[drink_type], 0) AS mentions", "volume"
        )
    )


def join_language_totals(mentions: DataFrame, volume: DataFrame) -> DataFrame:
    """Inner-join mention totals (``lang_num``) and volume totals (``num``) on language."""
    return mentions.join(volume, "lang")


def join_language_categories(
    language_totals: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join language totals onto category counts, keeping counts that have no matching totals."""
    return language_totals.join(counts, "lang", "right")


def join_hour_totals(counts: DataFrame, volume: DataFrame) -> DataFrame:
    """Join category counts with the total ``volume`` of their local hour."""
    return counts.join(volume.withColumnRenamed("count", "volume"), "true_hour")


def compute_language_share_with_baseline(
    cube: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute language shares with mentions from ``cube`` and the denominator from ``baseline``.

    This supports cubes that contain only mentions. Languages missing from the baseline keep their
    counts and get null totals and shares.
    """
    language_totals = join_language_totals(
        totals.sum_mentions_by_language(cube), totals.sum_volume_by_language(baseline)
    )
    return join_language_categories(
        language_totals, totals.sum_mentions_by_language_category(cube)
    ).select(
        "lang",
        "drink_type",
        "count",
        "lang_num",
        "num",
        ratio("count", "num").alias("percentage"),
    )


def compute_hour_share_with_baseline(cube: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute local-hour shares with mentions from ``cube`` and volume from ``baseline``."""
    return join_hour_totals(
        totals.sum_mentions_by_hour_category(cube), totals.sum_volume_by_hour(baseline)
    ).select(
        "drink_type",
        "true_hour",
        "count",
        "volume",
        ratio("count", "volume").alias("percentage"),
    )
