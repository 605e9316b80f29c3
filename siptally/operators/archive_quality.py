"""Data quality checks on raw log lines with columns ``line_id``, ``file_name`` and ``line``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from siptally.functions.clock import parse_created_at
from siptally.sources.archive import LOG_PREFIX, LOG_SUFFIX
from siptally.sources.json_lines import parse_lines, with_json_record

_LINE_SCHEMA = """
    id bigint, text string, lang string, created_at string, user struct<utc_offset: int>,
    delete map<string, string>, limit map<string, string>
"""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome`` and, for lines classified as ``post``, the typed post fields.

    The other outcomes, in order of precedence, are ``blank``, ``malformed`` (not a single JSON
    object), ``notice`` (deletion or rate limit), ``incomplete`` and ``bad_time``.
    """
    outcome = r"""
        CASE
            WHEN btrim(line, ' \t') = '' THEN 'blank'
            WHEN NOT is_object THEN 'malformed'
            WHEN `delete` IS NOT NULL OR `limit` IS NOT NULL THEN 'notice'
            WHEN id IS NULL OR text IS NULL OR lang IS NULL THEN 'incomplete'
            WHEN created_ts IS NULL THEN 'bad_time'
            ELSE 'post'
        END
    """
    fields = {
        "post_id": "id",
        "text": "text",
        "lang": "lang",
        "created_ts": "created_ts",
        "utc_offset": "user.utc_offset",
    }
    post_columns = [
        f"if(outcome = 'post', {field}, NULL) AS {name}"
        for name, field in fields.items()
    ]
    return (
        parse_lines(lines, _LINE_SCHEMA)
        .withColumn("created_ts", parse_created_at("created_at"))
        .withColumn("outcome", F.expr(outcome))
        .selectExpr(*lines.columns, "outcome", *post_columns)
    )


def _encode_json_types(map_col: str) -> Column:
    """Encode each raw JSON map value's type as its first character, normalizing numbers and booleans."""
    first_chars = f"array_join(transform(map_values({map_col}), value -> substr(value, 1, 1)), '', 'n')"
    return F.translate(F.expr(first_chars), "-123456789f", "0000000000t")


def _deduplicate_fields(names_col: str, type_codes_col: str, prefix: str) -> Column:
    """Return an object's field paths and types, using the last occurrence of a duplicate key."""
    return F.expr(f"""
        nvl(transform({names_col}, name -> struct(
            '{prefix}' || replace(substr(name, 2), '" ', '"') AS path,
            CASE substr({type_codes_col}, -int(array_position(reverse({names_col}), name)), 1)
                WHEN ' ' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean'
                WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE 'number'
            END AS json_type
        )), array())
        """)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level and ``user.`` fields: line count and first and last file per JSON type.

    Lines are pre-aggregated by file and schema, so only a feed's few distinct schemas are exploded.
    """
    # Raw values do not distinguish "1" from 1. A space after every quote is harmless between JSON
    # tokens and marks every string, including keys, with a leading space.
    marked_line = F.expr("""replace(line, '"', '" ')""")
    last_user = (
        "try_element_at(filter(map_entries(record), e -> e.key = ' user'), -1).value"
    )
    parsed_user = (
        f"from_json(if(startswith(user, '{{'), user, NULL), 'map<string, string>')"
    )
    schema_counts = (
        with_json_record(lines, marked_line, MapType(StringType(), StringType()))
        .filter("record IS NOT NULL")
        .withColumn("user", F.expr(last_user))
        .withColumn("user", F.expr(parsed_user))
        .groupBy(
            "file_name",
            F.map_keys("record").alias("names"),
            _encode_json_types("record").alias("marks"),
            F.map_keys("user").alias("user_names"),
            _encode_json_types("user").alias("user_marks"),
        )
        .count()
    )
    fields = F.array_union(
        _deduplicate_fields("names", "marks", ""),
        _deduplicate_fields("user_names", "user_marks", "user."),
    )
    return (
        schema_counts.select("file_name", "count", F.inline(fields))
        .groupBy("path", "json_type")
        .agg(
            F.expr("sum(count) AS lines"),
            F.expr("min(file_name) AS first_file"),
            F.expr("max(file_name) AS last_file"),
        )
    )


def audit_files(lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """For each day in the range, report whether its file is ``missing`` and count suspect lines.

    ``unreadable`` lines are not a single JSON object, ``repeated`` objects duplicate one with a
    lower ``line_id`` in the range, and ``late`` posts were created before their file's date. Lines
    are compared by SHA-256 digest to avoid shuffling their text.
    """
    file_name_pattern = rf"\A\Q{LOG_PREFIX}\E(\d{{4}}-\d\d-\d\d)\Q{LOG_SUFFIX}\E\z"
    dated = lines.withColumn(
        "day", F.regexp_extract("file_name", file_name_pattern, 1).try_cast("date")
    )
    digest_counts = (
        parse_lines(
            dated.filter(F.col("day").between(first_day, last_day)), "created_at string"
        )
        .groupBy("day", F.expr("if(is_object, unhex(sha2(line, 256)), NULL) AS digest"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(line_id) AS first_id"),
            F.count_if(F.to_date(parse_created_at("created_at")) < F.col("day")).alias(
                "late"
            ),
        )
    )
    daily_counts = (
        digest_counts.selectExpr(
            "*", "if(first_id = min(first_id) OVER (PARTITION BY digest), 1, 0) fresh"
        )
        .groupBy("day")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(lines) FILTER (WHERE digest IS NULL) AS unreadable"),
            F.expr("sum(lines - fresh) FILTER (WHERE digest IS NOT NULL) AS repeated"),
            F.expr("sum(late) AS late"),
        )
    )
    date_range = F.sequence(F.lit(first_day), F.lit(last_day))
    calendar = lines.sparkSession.tvf.explode(date_range).toDF("day")
    return (
        calendar.join(daily_counts, "day", "left")
        .fillna(0)
        .selectExpr(
            "day", "lines = 0 AS missing", "lines", "unreadable", "repeated", "late"
        )
    )
