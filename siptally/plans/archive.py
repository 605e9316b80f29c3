"""Queries on the raw log lines in ``status_lines``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siptally.jobs import intake, reports, study
from siptally.lexicon import PUBLISHED
from siptally.operators.archive_quality import audit_files, profile_fields
from siptally.operators.findings import with_language_names
from siptally.operators.totals import compute_summaries
from siptally.plans import sql
from siptally.plans.inputs import load_drink_lexicon, export_archive
from siptally.sources.scratch import make_scratch_path
from siptally.sources.tables import read_table

STUDY_START = date(2014, 7, 1)
STUDY_END = date(2014, 12, 31)
STUDY_MONTHS = ("2014-07", "2014-08", "2014-09", "2014-10", "2014-11", "2014-12")


def monthly_mention_cube(
    spark: SparkSession, data_dir: str, month: str = "2014-10"
) -> DataFrame:
    """Aggregate one month of gzip logs into a CSV cube, excluding alcohol."""
    archive_dir, available_months = export_archive(spark, data_dir, [month])
    cubes_dir = make_scratch_path(spark, "cubes")
    if available_months:
        study.build_month(
            spark,
            archive_dir,
            month,
            load_drink_lexicon(spark, data_dir),
            cubes_dir,
            PUBLISHED,
        )
    return study.read_months(spark, cubes_dir, available_months).drop("cube_month")


_OCTOBER_LINES = (
    f"(SELECT * FROM {sql.LOG_LINES} WHERE file_name GLOB 'statuses.log.2014-10*.gz')"
)

MONTHLY_MENTION_CUBE_SQL = f"""
    WITH {sql.matching_ctes(_OCTOBER_LINES, sql.WITHOUT_ALCOHOL, "drink_terms")} {sql.CUBE}
"""


def bilingual_matched_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count English and Spanish mentions in JSON posts with a UTC offset and write them as text."""
    scratch_dir = make_scratch_path(spark, "matched-counts")
    read_table(spark, data_dir, "status_lines").select("line").write.text(
        f"{scratch_dir}/posts"
    )
    lexicon = load_drink_lexicon(spark, data_dir)
    return study.write_matched_counts(
        spark, f"{scratch_dir}/posts", lexicon, f"{scratch_dir}/counts"
    )


BILINGUAL_MATCHED_CUBE_SQL = f"""
    WITH {sql.matching_ctes(sql.LOG_LINES)}
    SELECT *, printf(
        '((%s,%s,%s,%d),%d)', drink_type, lang, coalesce(hour, 'null'), utc_offset, count
    ) AS line
    FROM (
        SELECT CASE drink_type WHEN 'healthy drink' THEN 'healthyDrink'
                WHEN 'soft drink' THEN 'softDrink' ELSE drink_type END AS drink_type,
            lang, hour, utc_offset, count(*) AS count
        FROM mentions WHERE lang IN ('en', 'es') AND utc_offset IS NOT NULL GROUP BY ALL
    )
"""


def archive_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six-month study from logs through cubes to both report files, excluding alcohol."""
    archive_dir, months = export_archive(spark, data_dir, STUDY_MONTHS)
    lexicon = load_drink_lexicon(spark, data_dir)
    output_dir = make_scratch_path(spark, "study")
    report_files = [reports.LANGUAGE_REPORT, reports.HOUR_REPORT]
    report_dir = study.run_study(
        spark, archive_dir, months, lexicon, output_dir, PUBLISHED, report_files
    )
    hour_report = reports.read_report(
        spark, report_dir, reports.HOUR_REPORT
    ).selectExpr("'hour' report", "*")
    return (
        reports.read_report(spark, report_dir, reports.LANGUAGE_REPORT)
        .selectExpr("'language' AS report", "*")
        .unionByName(hour_report, allowMissingColumns=True)
        .select("report", "drink_type", "lang", "true_hour", "percentage")
    )


STUDY_LINES = f"""(
    SELECT *, file_name[14:20] AS cube_month FROM {sql.LOG_LINES}
    WHERE file_name GLOB 'statuses.log.???????*.gz' AND cube_month IN {STUDY_MONTHS}
)"""

ARCHIVE_TO_REPORTS_SQL = f"""
    WITH {sql.matching_ctes(STUDY_LINES, sql.WITHOUT_ALCOHOL, "drink_terms")}
    SELECT 'language' AS report, drink_type, lang, NULL::INTEGER AS true_hour, percentage
    FROM {sql.LANGUAGE_SHARES}
    UNION ALL
    SELECT 'hour', drink_type, NULL, true_hour, percentage FROM {sql.HOUR_SHARES}
"""


def archive_to_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study's totals, category totals, language rates and named language report."""
    archive_dir, months = export_archive(spark, data_dir, STUDY_MONTHS)
    lexicon = load_drink_lexicon(spark, data_dir)
    output_dir = make_scratch_path(spark, "study")
    language_names = read_table(spark, data_dir, "language_names")
    study.run_study(
        spark, archive_dir, months, lexicon, output_dir, PUBLISHED, names=language_names
    )
    # Language codes can share a display name, so summarize the cubes instead of the named report.
    summaries = compute_summaries(
        study.read_months(spark, f"{output_dir}/{study.CUBES}", months)
    )
    return with_language_names(summaries, language_names).select(
        "report", "lang", "lang_name", *summaries.columns[2:]
    )


ARCHIVE_TO_SUMMARIES_SQL = f"""
    WITH {sql.matching_ctes(STUDY_LINES, sql.WITHOUT_ALCOHOL, "drink_terms")},
    reports AS (
        SELECT 'total' AS report, NULL AS lang, NULL AS drink_type, count(drink_type) AS mentions,
            count(*) AS volume
        FROM cells
        UNION ALL
        SELECT 'category', NULL, drink_type, count(*), (SELECT count(*) FROM cells)
        FROM mentions GROUP BY drink_type
        UNION ALL
        SELECT 'language', lang, NULL, count(drink_type), count(*)
        FROM cells GROUP BY lang HAVING count(drink_type) > 0
        UNION ALL
        SELECT 'language_category', lang, drink_type, count, num FROM {sql.LANGUAGE_SHARES}
    )
    SELECT report, lang, coalesce(lang_name, lang) AS lang_name, drink_type, mentions, volume,
        mentions / nullif(volume, 0) AS percentage
    FROM reports LEFT JOIN language_names USING (lang)
"""


def ingest_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log lines and return each validation outcome, with typed fields for valid posts."""
    output_dir = make_scratch_path(spark, "ingested")
    intake.ingest_lines(
        read_table(spark, data_dir, "status_lines"), output_dir, load="history"
    )
    return intake.read_ingested(spark, output_dir).select(
        "line_id", "outcome", "post_id", "text", "lang", "created_ts", "utc_offset"
    )


INGEST_STATUS_LINES_SQL = rf"""
    WITH judged AS (
        SELECT line_id, post_id, text, lang, {sql.CREATED_TS} AS created_ts, "user".utc_offset,
            CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN 'OBJECT' IN (json_type(doc, '$.delete'), json_type(doc, '$.limit'))
                    THEN 'notice'
                WHEN post_id IS NULL OR text IS NULL OR lang IS NULL THEN 'incomplete'
                WHEN created_ts IS NULL THEN 'bad_time'
                ELSE 'post' END AS outcome
        FROM {sql.LOG_LINES}
    )
    SELECT line_id, judged.outcome, kept.* EXCLUDE (line_id, outcome)
    FROM judged LEFT JOIN (SELECT * FROM judged WHERE outcome = 'post') AS kept USING (line_id)
"""


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's JSON fields, their types and the range of files they appear in."""
    return profile_fields(read_table(spark, data_dir, "status_lines"))


RAW_FIELD_PROFILE_SQL = f"""
    WITH objects AS (SELECT line_id, file_name, doc FROM {sql.LOG_LINES} WHERE doc IS NOT NULL),
    fields AS (
        SELECT line_id, file_name, unnest(json_keys(doc)) AS path,
            unnest(json_type(doc, '$.*')) AS kind
        FROM objects
        UNION ALL
        SELECT line_id, file_name, 'user.' || unnest(json_keys(doc, '$.user')),
            unnest(json_type(doc, '$.user.*'))
        FROM objects WHERE json_type(doc, '$.user') = 'OBJECT'
    )
    SELECT path,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(DISTINCT line_id) AS lines, min(file_name) AS first_file, max(file_name) AS last_file
    FROM fields GROUP BY ALL
"""


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the study's daily files for missing days and unreadable, duplicate or late lines."""
    return audit_files(
        read_table(spark, data_dir, "status_lines"), STUDY_START, STUDY_END
    )


ARCHIVE_FILE_AUDIT_SQL = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(
            DATE '{STUDY_START}', DATE '{STUDY_END}', INTERVAL 1 DAY
        ))::DATE AS day
    ),
    dated AS (
        SELECT *, line_id > min(line_id) OVER (PARTITION BY line) AS seen_before
        FROM calendar LEFT JOIN {sql.LOG_LINES} ON file_name = 'statuses.log.' || day || '.gz'
    )
    SELECT day, count(line_id) = 0 AS missing, count(line_id) AS lines,
        count(line_id) - count(doc) AS unreadable, count(doc) FILTER (seen_before) AS repeated,
        count(doc) FILTER (({sql.CREATED_TS})::DATE < day) AS late
    FROM dated GROUP BY day
"""
