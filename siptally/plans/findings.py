"""Analytical queries on the monthly cubes by drink category, language and time."""

from pyspark.sql import DataFrame, SparkSession

from siptally.operators import findings, trends
from siptally.operators.ordering import select_report_columns
from siptally.operators.shares import language_category_share
from siptally.plans import sql
from siptally.plans.inputs import load_monthly_cube
from siptally.sources.tables import read_table


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by mentions, with share, ratio to the top category and gap to the next."""
    return findings.rank_categories(load_monthly_cube(spark, data_dir))


CATEGORY_MIX_SQL = f"""
    WITH {sql.CELLS},
    totals AS (
        SELECT drink_type, sum(count)::BIGINT AS count FROM cells
        WHERE drink_type IS NOT NULL GROUP BY ALL
    )
    SELECT *, count / (SELECT sum(count) FROM totals) AS share,
        (SELECT 1 + count(*) FROM totals AS other WHERE other.count > totals.count)::INT AS rank,
        count / (SELECT max(count) FROM totals) AS ratio_to_top,
        count - lead(count) OVER (ORDER BY count DESC, drink_type) AS gap_to_next
    FROM totals
"""


def language_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four and bottom three languages by mention share for each category."""
    return findings.rank_languages(load_monthly_cube(spark, data_dir), top=4, bottom=3)


LANGUAGE_RANKING_SQL = f"""
    WITH {sql.CELLS}
    SELECT drink_type, lang, percentage,
        rank() OVER (PARTITION BY drink_type ORDER BY percentage DESC)::INT AS top_rank,
        rank() OVER (PARTITION BY drink_type ORDER BY percentage)::INT AS bottom_rank
    FROM {sql.LANGUAGE_SHARES}
    QUALIFY top_rank <= 4 OR bottom_rank <= 3
"""


def coffee_versus_tea(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coffee and tea shares in each language and report which is higher."""
    return select_report_columns(
        findings.compare_categories(
            load_monthly_cube(spark, data_dir), "coffee", "tea"
        ),
        ["lang", "coffee_share", "tea_share", "preferred"],
        rename={"share_a": "coffee_share", "share_b": "tea_share"},
    )


COFFEE_VERSUS_TEA_SQL = f"""
    WITH {sql.CELLS}
    SELECT lang,
        coalesce(max(percentage) FILTER (drink_type = 'coffee'), 0) AS coffee_share,
        coalesce(max(percentage) FILTER (drink_type = 'tea'), 0) AS tea_share,
        CASE WHEN coffee_share > tea_share THEN 'coffee'
            WHEN tea_share > coffee_share THEN 'tea' END AS preferred
    FROM {sql.LANGUAGE_SHARES} WHERE drink_type IN ('coffee', 'tea') GROUP BY lang
"""


def hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each category's peak local hour and peak-to-trough ratio."""
    return findings.find_peak_hours(load_monthly_cube(spark, data_dir))


HOURLY_PEAKS_SQL = f"""
    WITH {sql.CELLS}
    SELECT drink_type, first(true_hour ORDER BY percentage DESC, true_hour) AS peak_hour,
        max(percentage) AS peak, min(percentage) AS trough, peak / trough AS peak_to_trough
    FROM {sql.HOUR_SHARES} GROUP BY drink_type
"""


def named_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language report with display names from ``language_names``."""
    report = language_category_share(load_monthly_cube(spark, data_dir))
    return findings.with_language_names(
        report, read_table(spark, data_dir, "language_names")
    )


NAMED_LANGUAGE_REPORT_SQL = f"""
    WITH {sql.CELLS}
    SELECT lang, coalesce(lang_name, lang) AS lang_name, drink_type, count, num, percentage
    FROM {sql.LANGUAGE_SHARES} LEFT JOIN language_names USING (lang)
"""


def favourite_drink_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most mentioned category per language and its margin over the runner-up."""
    return findings.find_top_category(load_monthly_cube(spark, data_dir))


FAVOURITE_DRINK_BY_LANGUAGE_SQL = f"""
    WITH {sql.CELLS}
    SELECT lang, types[1] AS favourite, counts[1] AS mentions, counts[1] / total AS share,
        types[2] AS runner_up, counts[1] - counts[2] AS margin
    FROM (
        SELECT lang, list(drink_type ORDER BY count DESC, drink_type) AS types,
            list(count ORDER BY count DESC) AS counts, sum(count) AS total
        FROM {sql.LANGUAGE_SHARES} GROUP BY lang
    )
"""


def best_advertising_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-hour local window with the highest mention share per language and category."""
    return findings.find_best_hour_windows(load_monthly_cube(spark, data_dir), hours=3)


BEST_ADVERTISING_HOURS_SQL = f"""
    WITH {sql.CELLS},
    slots AS (
        SELECT lang, drink_type, start_hour::INT AS start_hour, count
        FROM cells JOIN range(24) AS starts(start_hour) ON (true_hour - start_hour + 24) % 24 < 3
    )
    SELECT lang, drink_type, start_hour, mentions, volume, mentions / volume AS percentage
    FROM (
        SELECT lang, drink_type, start_hour, sum(count)::BIGINT AS mentions FROM slots
        WHERE drink_type IS NOT NULL GROUP BY ALL
    ) JOIN (
        SELECT lang, start_hour, sum(count)::BIGINT AS volume FROM slots GROUP BY ALL
    ) USING (lang, start_hour)
    QUALIFY row_number() OVER (
        PARTITION BY lang, drink_type ORDER BY percentage DESC, start_hour
    ) = 1
"""


def monthly_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month share trend for each language and category."""
    return trends.compute_monthly_share_trend(load_monthly_cube(spark, data_dir))


MONTHLY_SHARE_TREND_SQL = f"""
    WITH {sql.CELLS},
    months AS (
        SELECT lang, pairs.drink_type, cube_month,
            sum(if(cells.drink_type = pairs.drink_type, count, 0))::BIGINT AS mentions,
            mentions / sum(count) AS percentage
        FROM (SELECT DISTINCT lang, drink_type FROM cells WHERE drink_type IS NOT NULL) AS pairs
        JOIN cells USING (lang)
        GROUP BY lang, pairs.drink_type, cube_month
    )
    SELECT *,
        lag(percentage) OVER (PARTITION BY lang, drink_type ORDER BY cube_month)
            AS previous_percentage,
        percentage / nullif(previous_percentage, 0) AS growth
    FROM months
"""


def language_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed mentions per language and category to those expected under independence."""
    return findings.compute_language_category_association(
        load_monthly_cube(spark, data_dir)
    )


LANGUAGE_CATEGORY_ASSOCIATION_SQL = f"""
    WITH {sql.CELLS}, counts AS (SELECT lang, drink_type, count FROM {sql.LANGUAGE_SHARES})
    SELECT lang, drink_type, coalesce(count, 0) AS observed,
        of_lang * of_type / total AS expected,
        observed / expected AS lift, (observed - expected) / sqrt(expected) AS residual
    FROM (SELECT lang, sum(count) AS of_lang FROM counts GROUP BY ALL)
    CROSS JOIN (SELECT drink_type, sum(count) AS of_type FROM counts GROUP BY ALL)
    CROSS JOIN (SELECT sum(count) AS total FROM counts)
    LEFT JOIN counts USING (lang, drink_type)
"""


def language_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of local hour on each category, controlling for language."""
    return findings.fit_hour_effects(load_monthly_cube(spark, data_dir), iterations=20)
