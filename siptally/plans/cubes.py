"""Queries that validate, merge and aggregate the source cubes in ``monthly_counts``."""

from pyspark.sql import DataFrame, SparkSession

from siptally.jobs import intake, reports, study
from siptally.operators import feeds, shares, totals
from siptally.operators.cube import count_non_empty_values, merge_cubes
from siptally.operators.ordering import sort_by_rate, with_position
from siptally.plans import sql
from siptally.plans.inputs import load_monthly_cube, export_cubes
from siptally.sources.cubes import CUBE_HEADER
from siptally.sources.scratch import make_scratch_path
from siptally.sources.stored import write_table
from siptally.sources.tables import read_table


def language_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted language report from the monthly CSV cubes and read it back."""
    report_dir = make_scratch_path(spark, "report")
    file_name = reports.LANGUAGE_REPORT
    study.write_language_report(
        spark, export_cubes(spark, data_dir), f"{report_dir}/{file_name}"
    )
    return reports.read_report(spark, report_dir, file_name)


LANGUAGE_SHARE_REPORT_SQL = f"""
    WITH {sql.CELLS}
    SELECT *, row_number() OVER (ORDER BY drink_type DESC, percentage DESC, lang)::INT AS position
    FROM {sql.LANGUAGE_SHARES}
"""


def hour_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted local-hour report from the monthly CSV cubes and read it back."""
    report_dir = make_scratch_path(spark, "report")
    file_name = reports.HOUR_REPORT
    study.write_hour_report(
        spark, export_cubes(spark, data_dir), f"{report_dir}/{file_name}"
    )
    return reports.read_report(spark, report_dir, file_name)


HOUR_SHARE_REPORT_SQL = f"""
    WITH {sql.CELLS}
    SELECT drink_type, true_hour, percentage,
        row_number() OVER (ORDER BY drink_type DESC, true_hour)::INT AS position
    FROM {sql.HOUR_SHARES}
"""


def merged_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly CSV cubes from all feeds into one typed table."""
    cube = merge_cubes(study.read_cubes(spark, export_cubes(spark, data_dir)))
    return write_table(cube, make_scratch_path(spark, "merged-cube"))


MERGED_CUBE_SQL = f"WITH {sql.CELLS} {sql.CUBE}"


def cube_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty values per column and month, before cleaning."""
    return count_non_empty_values(
        read_table(spark, data_dir, "monthly_counts"), CUBE_HEADER, ["cube_month"]
    )


CUBE_COLUMN_COUNTS_SQL = """
    SELECT cube_month, count(*) AS n_rows, count(nullif(col, '')) AS n_col,
        count(nullif(lang, '')) AS n_lang, count(nullif(utc_offset, '')) AS n_utc_offset,
        count(nullif(hour, '')) AS n_hour, count(nullif(count, '')) AS n_count
    FROM monthly_counts GROUP BY cube_month
"""


def cube_cell_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return row counts and volume per feed, month and verdict."""
    monthly_counts = read_table(spark, data_dir, "monthly_counts")
    return intake.validate_cube_rows(
        monthly_counts, make_scratch_path(spark, "validated-cubes")
    )


CUBE_CELL_VALIDATION_SQL = f"""
    SELECT feed_id, cube_month,
        CASE WHEN col = 'col' AND count = 'count' THEN 'header'
            WHEN n IS NULL THEN 'bad_count'
            WHEN coalesce(lang, '') = '' THEN 'no_lang'
            WHEN utc_offset <> '' AND {sql.try_cast_int("utc_offset")} IS NULL THEN 'bad_offset'
            WHEN hour <> '' AND {sql.try_cast_int("hour")} IS NULL THEN 'bad_hour'
            ELSE 'ok' END AS verdict,
        count(*) AS n_rows, sum(n)::BIGINT AS volume
    FROM (
        SELECT *, CASE WHEN regexp_full_match(count, '[0-9]{{1,10}}')
            THEN nullif(TRY_CAST(count AS BIGINT), 0) END AS n
        FROM monthly_counts
    )
    GROUP BY ALL
"""


def cube_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall volume, mentions and mention rate, plus totals with a known UTC offset."""
    return totals.compute_overall_totals(load_monthly_cube(spark, data_dir))


CUBE_TOTALS_SQL = f"""
    WITH {sql.CELLS}
    SELECT coalesce(sum(count), 0)::BIGINT AS volume,
        coalesce(sum(count) FILTER (drink_type IS NOT NULL), 0)::BIGINT AS mentions,
        mentions / nullif(volume, 0) AS percentage,
        coalesce(sum(count) FILTER (utc_offset IS NOT NULL), 0)::BIGINT AS known_offset_volume,
        coalesce(sum(count) FILTER (utc_offset IS NOT NULL AND drink_type IS NOT NULL), 0)::BIGINT
            AS known_offset_mentions
    FROM cells
"""


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume across all cubes."""
    return totals.total_volume(load_monthly_cube(spark, data_dir))


TOTAL_VOLUME_SQL = f"SELECT volume FROM ({CUBE_TOTALS_SQL})"


def total_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mentions across all cubes."""
    return totals.total_mentions(load_monthly_cube(spark, data_dir))


TOTAL_MENTIONS_SQL = f"SELECT mentions FROM ({CUBE_TOTALS_SQL})"


def overall_mention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mentions as a fraction of total volume."""
    return totals.overall_mention_rate(load_monthly_cube(spark, data_dir))


OVERALL_MENTION_RATE_SQL = (
    f"SELECT mentions, volume, percentage FROM ({CUBE_TOTALS_SQL})"
)


def known_offset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mentions and volume for rows with a known UTC offset."""
    return totals.known_offset_totals(load_monthly_cube(spark, data_dir))


KNOWN_OFFSET_TOTALS_SQL = f"""
    SELECT known_offset_mentions AS mentions, known_offset_volume AS volume FROM ({CUBE_TOTALS_SQL})
"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mentions by category."""
    return totals.sum_mentions_by_category(load_monthly_cube(spark, data_dir))


CATEGORY_TOTALS_SQL = f"""
    WITH {sql.CELLS}
    SELECT drink_type, sum(count)::BIGINT AS count FROM cells
    WHERE drink_type IS NOT NULL GROUP BY ALL
"""


def language_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume by language."""
    return totals.sum_volume_by_language(load_monthly_cube(spark, data_dir))


LANGUAGE_VOLUME_SQL = f"""
    WITH {sql.CELLS} SELECT lang, sum(count)::BIGINT AS num FROM cells GROUP BY ALL
"""


def language_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mentions by language."""
    return totals.sum_mentions_by_language(load_monthly_cube(spark, data_dir))


LANGUAGE_MENTIONS_SQL = f"""
    WITH {sql.CELLS}
    SELECT lang, sum(count)::BIGINT AS lang_num FROM cells WHERE drink_type IS NOT NULL GROUP BY ALL
"""


def language_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mentions by language and category."""
    return totals.sum_mentions_by_language_category(load_monthly_cube(spark, data_dir))


LANGUAGE_CATEGORY_COUNTS_SQL = f"""
    WITH {sql.CELLS} SELECT lang, drink_type, count FROM {sql.LANGUAGE_SHARES}
"""


def hour_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum mentions by category and local hour."""
    return totals.sum_mentions_by_hour_category(load_monthly_cube(spark, data_dir))


HOUR_CATEGORY_COUNTS_SQL = f"""
    WITH {sql.CELLS} SELECT drink_type, true_hour, count FROM {sql.HOUR_SHARES}
"""


def hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume by local hour."""
    return totals.sum_volume_by_hour(load_monthly_cube(spark, data_dir))


HOUR_VOLUME_SQL = f"""
    WITH {sql.CELLS}
    SELECT true_hour, sum(count)::BIGINT AS count FROM cells
    WHERE true_hour IS NOT NULL GROUP BY ALL
"""


def language_mention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by drink mentions as a fraction of their volume."""
    rates = shares.compute_language_mention_rate(load_monthly_cube(spark, data_dir))
    return with_position(sort_by_rate(rates))


LANGUAGE_MENTION_RATE_SQL = f"""
    SELECT *, lang_num / num AS percentage,
        row_number() OVER (ORDER BY lang_num / num DESC, lang)::INT AS position
    FROM ({LANGUAGE_MENTIONS_SQL}) JOIN ({LANGUAGE_VOLUME_SQL}) USING (lang)
"""


def cube_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mentions and shares at every subtotal of month, language and category, for charts."""
    return totals.compute_subtotals(load_monthly_cube(spark, data_dir))


CUBE_SUBTOTALS_SQL = f"""
    WITH {sql.CELLS}
    SELECT m.*, volume, mentions / volume AS percentage
    FROM (
        SELECT cube_month, lang, drink_type, sum(count)::BIGINT AS mentions FROM cells
        WHERE drink_type IS NOT NULL GROUP BY CUBE (cube_month, lang, drink_type)
    ) AS m JOIN (
        SELECT cube_month, lang, sum(count)::BIGINT AS volume FROM cells
        GROUP BY CUBE (cube_month, lang)
    ) AS v ON m.cube_month IS NOT DISTINCT FROM v.cube_month AND m.lang IS NOT DISTINCT FROM v.lang
    WHERE mentions > 0
"""


def feed_category_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feeds that never report a category even though their volume predicts mentions."""
    return feeds.detect_category_gaps(load_monthly_cube(spark, data_dir))


FEED_CATEGORY_GAPS_SQL = f"""
    WITH {sql.CELLS},
    volumes AS (SELECT feed_id, lang, sum(count) AS volume FROM cells GROUP BY ALL),
    matched AS (
        SELECT feed_id, lang, drink_type, sum(count) AS mentions FROM cells
        WHERE drink_type IS NOT NULL GROUP BY ALL
    ),
    grid AS (
        SELECT feed_id, lang, drink_type, volume, coalesce(mentions, 0) AS mentions
        FROM volumes CROSS JOIN (SELECT DISTINCT drink_type FROM matched)
        LEFT JOIN matched USING (feed_id, lang, drink_type)
    ),
    rates AS (
        SELECT lang, drink_type, sum(mentions) / sum(volume) AS rate
        FROM grid SEMI JOIN matched USING (feed_id, drink_type) GROUP BY ALL
    )
    SELECT *, mentions = 0 AND expected >= 10 AS blind
    FROM (
        SELECT feed_id, drink_type, sum(mentions)::BIGINT AS mentions,
            sum(volume)::BIGINT AS volume, sum(volume * coalesce(rate, 0)) AS expected
        FROM grid LEFT JOIN rates USING (lang, drink_type) GROUP BY ALL
    )
"""
