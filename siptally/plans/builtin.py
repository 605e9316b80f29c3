"""Queries that match the ``posts`` table against the lexicons shipped with the package."""

from pyspark.sql import DataFrame, SparkSession

from siptally.lexicon import (
    BILINGUAL,
    PUBLISHED,
    bilingual_lexicon,
    multilingual_lexicon,
)
from siptally.lexicon.builtin import (
    BILINGUAL_ENTRIES,
    LANGUAGE_NAMES,
    MULTILINGUAL_ENTRIES,
    builtin_language_names,
)
from siptally.operators import cube, ordering, shares
from siptally.operators.findings import with_language_names
from siptally.operators.matching import count_entries
from siptally.plans import sql
from siptally.sources.tables import read_table

_MULTILINGUAL = sql.lexicon_values(MULTILINGUAL_ENTRIES)
_PUBLISHED = f"(SELECT * FROM {_MULTILINGUAL} WHERE drink_type <> 'alcohol')"
_BILINGUAL = sql.lexicon_values(BILINGUAL_ENTRIES)
_WITH_OFFSET = """(SELECT * FROM posts WHERE lang IN ('en', 'es') AND "user".utc_offset NOT NULL)"""


def _entry_counts_sql(lexicon: str) -> str:
    return f"""
        WITH {sql.matching_ctes(lexicon=lexicon)}
        SELECT lang, drink_type, term, count(row_id) AS mentions
        FROM {lexicon} LEFT JOIN tokens USING (lang, term) GROUP BY ALL
    """


def builtin_multilingual_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each entry in the ten-language lexicon."""
    posts = read_table(spark, data_dir, "posts")
    return count_entries(posts, multilingual_lexicon(spark)).drop("posts")


BUILTIN_MULTILINGUAL_TERM_COUNTS_SQL = _entry_counts_sql(_MULTILINGUAL)


def builtin_bilingual_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each entry in the English and Spanish lexicon."""
    posts = read_table(spark, data_dir, "posts")
    return count_entries(posts, bilingual_lexicon(spark)).drop("posts")


BUILTIN_BILINGUAL_TERM_COUNTS_SQL = _entry_counts_sql(_BILINGUAL)


def _build_published_cube(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    posts = read_table(spark, data_dir, "posts")
    return cube.mention_cube(posts, multilingual_lexicon(spark), PUBLISHED, keys)


def published_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted language report with display names for ten languages, excluding alcohol."""
    report = shares.language_category_share(
        _build_published_cube(spark, data_dir, ["lang"])
    )
    named_report = with_language_names(report, builtin_language_names(spark))
    return ordering.with_position(ordering.sort_language_report(named_report))


PUBLISHED_LANGUAGE_REPORT_SQL = f"""
    WITH {sql.matching_ctes(lexicon=_PUBLISHED)}
    SELECT lang, (MAP {LANGUAGE_NAMES})[lang] AS lang_name, * EXCLUDE (lang),
        row_number() OVER (ORDER BY drink_type DESC, percentage DESC, lang)::INT AS position
    FROM {sql.LANGUAGE_SHARES}
"""


def published_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted local-hour report for ten languages, excluding alcohol."""
    hourly_shares = shares.hour_category_share(
        _build_published_cube(spark, data_dir, ["utc_offset", "hour"])
    )
    report = ordering.select_report_columns(
        hourly_shares, ["drink_type", "true_hour", "percentage"]
    )
    return ordering.with_position(ordering.sort_hour_report(report))


PUBLISHED_HOUR_REPORT_SQL = f"""
    WITH {sql.matching_ctes(lexicon=_PUBLISHED)}
    SELECT drink_type, true_hour, percentage,
        row_number() OVER (ORDER BY drink_type DESC, true_hour)::INT AS position
    FROM {sql.HOUR_SHARES}
"""


def matched_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube of English and Spanish mentions in posts with a UTC offset."""
    return cube.build_matched_cube(
        read_table(spark, data_dir, "posts"), bilingual_lexicon(spark)
    )


MATCHED_CUBE_SQL = f"""
    WITH {sql.matching_ctes(_WITH_OFFSET, _BILINGUAL)}
    SELECT drink_type, lang, utc_offset, hour, count(*) AS count FROM mentions GROUP BY ALL
"""


def _build_bilingual_cubes(
    spark: SparkSession, data_dir: str, *keys: str
) -> tuple[DataFrame, DataFrame]:
    posts = read_table(spark, data_dir, "posts")
    return cube.build_matched_and_post_cubes(
        posts, bilingual_lexicon(spark), BILINGUAL, keys
    )


def mentions_per_post_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the English and Spanish matched cube by each language's post count."""
    rates = shares.compute_language_share_with_baseline(
        *_build_bilingual_cubes(spark, data_dir, "lang")
    )
    return ordering.sort_by_language(rates)


MENTIONS_PER_POST_BY_LANGUAGE_SQL = f"""
    WITH {sql.matching_ctes(_WITH_OFFSET, _BILINGUAL)}
    SELECT *, count / num AS percentage
    FROM (SELECT lang, drink_type, count(*) AS count FROM mentions GROUP BY ALL)
    JOIN (SELECT lang, count(*) AS lang_num FROM mentions GROUP BY ALL) USING (lang)
    JOIN (SELECT lang, count(*) AS num FROM p GROUP BY ALL) USING (lang)
"""


def mentions_per_post_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute English and Spanish mentions per post, by local hour."""
    rates = shares.compute_hour_share_with_baseline(
        *_build_bilingual_cubes(spark, data_dir, "utc_offset", "hour")
    )
    return ordering.sort_hour_report(rates)


MENTIONS_PER_POST_BY_HOUR_SQL = f"""
    WITH {sql.matching_ctes(_WITH_OFFSET, _BILINGUAL)}
    SELECT *, count / volume AS percentage
    FROM (SELECT drink_type, true_hour, count(*) AS count FROM mentions GROUP BY ALL)
    JOIN (SELECT true_hour, count(*) AS volume FROM p GROUP BY ALL) USING (true_hour)
"""
