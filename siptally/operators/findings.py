"""Rank and compare a cube's drink categories by language and hour.

Each operator first aggregates the cube to one row per category and language or hour, so window
functions run over only a small number of rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.functions.clock import HOURS_PER_DAY
from siptally.functions.numbers import ratio, sum_or_zero
from siptally.operators.cube import filter_matched_cells, sum_counts
from siptally.operators.ordering import top_ranked
from siptally.operators.shares import (
    compute_category_share,
    fill_missing_categories,
    hour_category_share,
    language_category_share,
)
from siptally.operators.totals import (
    sum_mentions_by_category,
    sum_mentions_by_language_category,
    get_local_hour_cells,
)


def rank_categories(cube: DataFrame) -> DataFrame:
    """Rank categories by mentions, with their share, ratio to the top and gap to the next."""
    return sum_mentions_by_category(cube).selectExpr(
        "drink_type",
        "count",
        "count / sum(count) OVER () AS share",
        "rank() OVER (ORDER BY count DESC) AS rank",
        "count / max(count) OVER () AS ratio_to_top",
        "count - lead(count) OVER (ORDER BY count DESC, drink_type) AS gap_to_next",
    )


def rank_languages(
    cube: DataFrame, top: int | None = None, bottom: int = 0
) -> DataFrame:
    """Return the ``top`` and ``bottom`` languages by share per category, or all by default.

    Tied languages have the same rank and are included or excluded together.
    """
    ranked = language_category_share(cube).selectExpr(
        "drink_type",
        "lang",
        "percentage",
        "rank() OVER (PARTITION BY drink_type ORDER BY percentage DESC) AS top_rank",
        "rank() OVER (PARTITION BY drink_type ORDER BY percentage) AS bottom_rank",
    )
    if top is None:
        return ranked
    return ranked.where(f"top_rank <= {top:d} OR bottom_rank <= {bottom:d}")


def compare_categories(cube: DataFrame, type_a: str, type_b: str) -> DataFrame:
    """Return ``share_a``, ``share_b`` and the ``preferred`` of two categories per language.

    ``preferred`` is null on a tie. Languages that mention neither category are omitted.
    """

    def sum_mentions(category: str) -> Column:
        return sum_or_zero(F.when(F.col("drink_type") == category, F.col("count")))

    counts = cube.groupBy("lang").agg(
        sum_mentions(type_a).alias("a"),
        sum_mentions(type_b).alias("b"),
        F.expr("sum(count) AS volume"),
    )
    return counts.where("a + b > 0").select(
        "lang",
        F.expr("a / volume AS share_a"),
        F.expr("b / volume AS share_b"),
        F.when(F.expr("a > b"), type_a)
        .when(F.expr("b > a"), type_b)
        .alias("preferred"),
    )


def find_top_category(cube: DataFrame) -> DataFrame:
    """Return each language's top category, its mention share and its margin over the runner-up."""
    rank_window = "OVER (PARTITION BY lang ORDER BY count DESC, drink_type)"
    ranked = sum_mentions_by_language_category(cube).selectExpr(
        "lang",
        "drink_type AS favourite",
        "count AS mentions",
        "count / sum(count) OVER (PARTITION BY lang) AS share",
        f"lead(drink_type) {rank_window} AS runner_up",
        f"count - lead(count) {rank_window} AS margin",
        f"row_number() {rank_window} AS place",
    )
    return ranked.where("place = 1").drop("place")


def find_peak_hours(cube: DataFrame) -> DataFrame:
    """Find each category's peak local hour and the ratio of its highest to lowest hourly share.

    Only hours with mentions of the category are considered. Ties go to the earliest hour.
    """
    return (
        hour_category_share(cube)
        .groupBy("drink_type")
        .agg(
            F.expr("max_by(true_hour, struct(percentage, -true_hour)) AS peak_hour"),
            F.expr("max(percentage) AS peak"),
            F.expr("min(percentage) AS trough"),
        )
        .withColumn("peak_to_trough", ratio("peak", "trough"))
    )


def find_best_hour_windows(cube: DataFrame, hours: int = 3) -> DataFrame:
    """Find the window of ``hours`` local hours with the highest share per language and category.

    Windows may wrap past midnight. Ties go to the earliest start hour.
    """
    if not 1 <= hours <= HOURS_PER_DAY:
        raise ValueError(f"a slot lasts 1 to {HOURS_PER_DAY} hours, not {hours}")
    windowed_cells = (
        sum_counts(get_local_hour_cells(cube), ["lang", "true_hour", "drink_type"])
        .withColumn("elapsed", F.expr(f"explode(sequence(0, {hours - 1}))"))
        .withColumn("start_hour", F.expr(f"pmod(true_hour - elapsed, {HOURS_PER_DAY})"))
    )
    shares = compute_category_share(windowed_cells, ["lang", "start_hour"])
    best = top_ranked(
        shares, ["lang", "drink_type"], [F.desc("percentage"), "start_hour"], 1
    )
    return best.selectExpr(
        "lang", "drink_type", "start_hour", "count AS mentions", "volume", "percentage"
    )


def with_language_names(report: DataFrame, language_names: DataFrame) -> DataFrame:
    """Add ``lang_name`` after ``lang``, falling back to the language code if it has no name."""
    other_columns = [column for column in report.columns if column != "lang"]
    joined = report.join(language_names, "lang", "left")
    return joined.select(
        "lang", F.expr("coalesce(lang_name, lang) AS lang_name"), *other_columns
    )


def compute_language_category_association(cube: DataFrame) -> DataFrame:
    """Compare observed mentions with those expected if language and category were independent.

    ``residual`` is the Pearson residual, so its squares sum to the chi-square statistic.
    """
    category_total = "double(sum(mentions) OVER (PARTITION BY drink_type))"
    contingency_table = fill_missing_categories(
        filter_matched_cells(cube), ["lang"]
    ).selectExpr(
        "lang",
        "drink_type",
        "mentions AS observed",
        f"volume * {category_total} / sum(mentions) OVER () AS expected",
    )
    return contingency_table.selectExpr(
        "*",
        "observed / expected AS lift",
        "(observed - expected) / sqrt(expected) AS residual",
    )


def fit_hour_effects(cube: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate the effect of each local hour on a category, controlling for language mix.

    Fits ``mentions = volume * language factor * hour factor`` by iterative proportional fitting.
    Spark aggregates the cube by language and hour, and one task fits each category's small matrix.
    """

    def safe_divide(totals: np.ndarray, exposure: np.ndarray) -> np.ndarray:
        return np.divide(
            totals, exposure, out=np.zeros(len(totals)), where=exposure > 0
        )

    def fit_category(pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = pdf.pivot_table(
            ["mentions", "volume"], "lang", "true_hour", "sum", fill_value=0
        )
        mentions = matrix["mentions"].to_numpy()
        volume = matrix["volume"].to_numpy(float)
        hour_factors = np.ones(volume.shape[1])
        for _ in range(iterations):
            language_factors = safe_divide(mentions.sum(axis=1), volume @ hour_factors)
            hour_factors = safe_divide(mentions.sum(axis=0), language_factors @ volume)
        return pd.DataFrame(
            {
                "drink_type": pdf["drink_type"].iloc[0],
                "true_hour": matrix["volume"].columns,
                "mentions": mentions.sum(axis=0),
                "hour_effect": hour_factors,
            }
        )

    schema = "drink_type string, true_hour int, mentions bigint, hour_effect double"
    cells = fill_missing_categories(get_local_hour_cells(cube), ["lang", "true_hour"])
    return (
        cells.groupBy("drink_type")
        .applyInPandas(fit_category, schema)
        .where("mentions > 0")
    )
