"""SQL fragments shared by the DuckDB queries in this package."""

UNIQUE_POSTS = "(SELECT DISTINCT ON (post_id) * FROM posts)"
WITHOUT_ALCOHOL = "(SELECT * FROM drink_terms WHERE drink_type <> 'alcohol')"

CREATED_TS = r"""
    CASE WHEN regexp_full_match(created_at,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d \+0000 \d{4}')
    THEN try_strptime(created_at[5:], '%b %d %H:%M:%S +0000 %Y') END
"""


def try_cast_int(expr: str) -> str:
    """Return SQL that casts the string expression ``expr`` to a 32-bit integer, null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def local_hour(hour: str, offset: str) -> str:
    """Return SQL for the local hour (0-23), given a numeric UTC hour and an offset in seconds."""
    return f"((({hour} + floor({offset} / 3600)) % 24 + 24) % 24)::INTEGER"


def _json_field(path: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST(json_extract_string(doc, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN {value} END"


_STRING = "'VARCHAR'"
_INTEGER = "'BIGINT', 'UBIGINT'"

# All log lines with parsed post fields; "doc" is null unless the line is a single JSON object.
LOG_LINES = f"""(
    SELECT *,
        {_json_field("id", _INTEGER, "BIGINT")} AS post_id,
        {_json_field("text", _STRING, "VARCHAR")} AS text,
        {_json_field("lang", _STRING, "VARCHAR")} AS lang,
        {_json_field("created_at", _STRING, "VARCHAR")} AS created_at,
        struct_pack(utc_offset := {_json_field("user.utc_offset", _INTEGER, "INTEGER")}) AS "user"
    FROM (
        SELECT *,
            CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*{{') THEN line END AS doc
        FROM status_lines
    )
)"""

# Valid cells from the delivered monthly cubes.
CELLS = f"""
    cells AS (
        SELECT *, {local_hour(try_cast_int("hour"), "utc_offset")} AS true_hour
        FROM (
            SELECT feed_id, cube_month, nullif(col, '') AS drink_type, lang,
                {try_cast_int("utc_offset")} AS utc_offset, nullif(hour, '') AS hour,
                TRY_CAST(count AS BIGINT) AS count
            FROM monthly_counts
            WHERE lang <> '' AND regexp_full_match(count, '[0-9]{{1,10}}')
        )
        WHERE count > 0
    )
"""


def matching_ctes(
    posts: str = "posts", lexicon: str = "drink_terms", languages: str = ""
) -> str:
    """Build the CTEs that match ``posts`` against ``lexicon``.

    ``p`` holds the posts with row IDs, ``tokens`` their tokens and ``mentions`` one row per
    mention. ``cells`` has one row with ``count`` = 1 per unit of volume (a mention or an unmatched
    post), restricted to the languages in the ``languages`` table, which defaults to the lexicon.
    """
    return f"""
    p AS MATERIALIZED (
        SELECT *, {local_hour(try_cast_int("hour"), "utc_offset")} AS true_hour
        FROM (
            SELECT *, row_number() OVER () AS row_id, "user".utc_offset AS utc_offset,
                nullif(split_part(split_part(created_at, ' ', 4), ':', 1), '') AS hour,
                string_split(lower(text), ' ') AS words, {CREATED_TS} AS created_ts
            FROM {posts}
        )
    ),
    tokens AS (
        SELECT row_id, lang, unnest(words) AS term, generate_subscripts(words, 1) AS position FROM p
    ),
    hits AS (
        SELECT row_id, position, term, drink_type FROM tokens JOIN {lexicon} USING (lang, term)
    ),
    mentions AS (SELECT * FROM p JOIN hits USING (row_id)),
    cells AS (
        SELECT *, 1 AS count FROM p LEFT JOIN hits USING (row_id)
        WHERE lang IN (SELECT lang FROM {languages or lexicon})
    )
    """


def shares_subquery(keys: str, where: str = "true") -> str:
    """Build a ``cells`` subquery for each category's count, volume and percentage per ``keys``."""
    return f"""(
        SELECT {keys}, drink_type, count, volume, count / volume AS percentage
        FROM (
            SELECT {keys}, drink_type, sum(count)::BIGINT AS count FROM cells
            WHERE drink_type IS NOT NULL AND {where} GROUP BY ALL
        ) JOIN (
            SELECT {keys}, sum(count)::BIGINT AS volume FROM cells WHERE {where} GROUP BY ALL
        ) USING ({keys})
    )"""


LANGUAGE_SHARES = f"""(
    SELECT lang, drink_type, count, volume AS num, percentage FROM {shares_subquery("lang")}
)"""
HOUR_SHARES = shares_subquery("true_hour", "true_hour IS NOT NULL")
CUBE = "SELECT drink_type, lang, utc_offset, hour, sum(count)::BIGINT count FROM cells GROUP BY ALL"


def lexicon_values(entries: list[tuple[str, str, str]]) -> str:
    """Build a lexicon subquery from ``(lang, drink_type, term)`` tuples.

    Values are not escaped, so they must not contain single quotes.
    """
    rows = ", ".join("('" + "', '".join(entry) + "')" for entry in entries)
    return f"(SELECT * FROM (VALUES {rows}) AS entries(lang, drink_type, term))"
