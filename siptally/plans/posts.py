"""Post-level, daily and local-time statistics on ``posts`` that cannot be derived from a cube."""

from pyspark.sql import DataFrame, SparkSession

from siptally.operators import local_time, post_counts, trends
from siptally.operators.cube import build_daily_cube
from siptally.plans import sql
from siptally.plans.inputs import load_posts_and_lexicon
from siptally.sources.tables import read_table


def post_share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of posts (not words), with a 95% confidence interval."""
    return post_counts.post_share_intervals(
        *load_posts_and_lexicon(spark, data_dir), z=1.96
    )


POST_SHARE_INTERVALS_SQL = f"""
    WITH {sql.matching_ctes(sql.UNIQUE_POSTS)}
    SELECT lang, drink_type, k AS matched, n AS posts, k / n AS share,
        (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS low,
        (k + z * z / 2 + z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS high
    FROM (SELECT lang, drink_type, count(DISTINCT post_id) AS k FROM mentions GROUP BY ALL)
    JOIN (SELECT lang, count(*) AS n, 1.96::DOUBLE AS z FROM p GROUP BY lang) USING (lang)
"""


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-level co-occurrence counts and lift for category pairs, per language."""
    return post_counts.compute_category_cooccurrence(
        *load_posts_and_lexicon(spark, data_dir)
    )


CATEGORY_COOCCURRENCE_SQL = f"""
    WITH {sql.matching_ctes(sql.UNIQUE_POSTS)},
    types AS (
        SELECT *, count(*) OVER (PARTITION BY lang, drink_type) AS n
        FROM (SELECT DISTINCT post_id, lang, drink_type FROM mentions)
    )
    SELECT lang, a.drink_type AS type_a, b.drink_type AS type_b, count(*) AS together,
        a.n AS posts_a, b.n AS posts_b, count(*) * max(total) / (a.n * b.n) AS lift
    FROM types AS a JOIN types AS b USING (post_id, lang)
    JOIN (SELECT lang, count(*) AS total FROM p GROUP BY lang) USING (lang)
    WHERE a.drink_type < b.drink_type GROUP BY lang, type_a, type_b, a.n, b.n
"""


def cleaned_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute language shares before and after removing duplicates, reposts and deleted posts."""
    notices = read_table(spark, data_dir, "delete_notices")
    return post_counts.cleaned_language_share(
        *load_posts_and_lexicon(spark, data_dir), notices
    )


CLEANED_LANGUAGE_SHARE_SQL = f"""
    WITH {sql.matching_ctes()},
    clean AS (
        SELECT lang, drink_type FROM cells ANTI JOIN delete_notices USING (post_id)
        WHERE repost_of_id IS NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY post_id)
    )
    SELECT lang, drink_type, raw.percentage AS raw_percentage, coalesce(kept, 0) AS count,
        coalesce(total, 0) AS num, coalesce(kept, 0) / total AS percentage
    FROM {sql.LANGUAGE_SHARES} AS raw
    LEFT JOIN (SELECT lang, drink_type, count(*) AS kept FROM clean GROUP BY ALL)
        USING (lang, drink_type)
    LEFT JOIN (SELECT lang, count(*) AS total FROM clean GROUP BY ALL) USING (lang)
"""


def weekday_clock_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category shares by weekday and hour in the author's exact local time."""
    return local_time.weekday_clock_share(*load_posts_and_lexicon(spark, data_dir))


_CLOCKED_POSTS = f"""(
    SELECT *, {sql.CREATED_TS} + to_seconds("user".utc_offset) AS clock,
        isodow(clock)::INT AS weekday, hour(clock)::INT AS local_hour
    FROM posts
)"""

WEEKDAY_CLOCK_SHARE_SQL = f"""
    WITH {sql.matching_ctes(_CLOCKED_POSTS)}
    SELECT drink_type, weekday, local_hour, count AS mentions, volume, percentage
    FROM {sql.shares_subquery("weekday, local_hour")}
"""


def hour_share_filled_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local-hour shares, forward-filling missing UTC offsets per author."""
    return local_time.compute_hour_share_with_filled_offsets(
        *load_posts_and_lexicon(spark, data_dir)
    )


HOUR_SHARE_FILLED_OFFSETS_SQL = f"""
    WITH {sql.matching_ctes()},
    stated AS (
        SELECT user_id, created_ts, arg_max(utc_offset, post_id) AS last_offset FROM p
        WHERE utc_offset IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
    ),
    placed AS (
        SELECT drink_type, utc_offset IS NULL AS filled,
            {sql.local_hour("hour(cells.created_ts)", "coalesce(utc_offset, last_offset)")} AS slot
        FROM cells ASOF LEFT JOIN stated
            ON cells.user_id = stated.user_id AND cells.created_ts >= stated.created_ts
    )
    SELECT drink_type, slot AS true_hour, count(*) AS mentions,
        count(*) FILTER (filled) AS filled_mentions, volume, count(*) / volume AS percentage
    FROM placed JOIN (SELECT slot, count(*) AS volume FROM placed GROUP BY slot) USING (slot)
    WHERE drink_type IS NOT NULL GROUP BY drink_type, slot, volume
"""


def daily_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gap-filled daily share series per language, with a seven-day rolling share."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    return trends.compute_daily_share_trend(
        build_daily_cube(posts, lexicon), lexicon, window_days=7
    )


_DAILY = """
    daily AS (
        SELECT lang, drink_type, created_ts::DATE AS day, count(*) AS n FROM cells
        WHERE created_ts IS NOT NULL GROUP BY ALL
    )
"""

DAILY_SHARE_TREND_SQL = f"""
    WITH {sql.matching_ctes()}, {_DAILY},
    series AS (
        SELECT lang, drink_type, day, coalesce(n, 0) AS mentions, coalesce(total, 0) AS volume
        FROM (SELECT DISTINCT lang, drink_type FROM drink_terms)
        CROSS JOIN (
            SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
            FROM daily
        )
        LEFT JOIN daily USING (lang, drink_type, day)
        LEFT JOIN (SELECT lang, day, sum(n)::BIGINT AS total FROM daily GROUP BY ALL)
            USING (lang, day)
    )
    SELECT *, mentions / nullif(volume, 0) AS percentage,
        sum(mentions) OVER recent / nullif(sum(volume) OVER recent, 0) AS moving_percentage
    FROM series
    WINDOW recent AS (PARTITION BY lang, drink_type ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def daily_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a category's share is more than twice its trailing four-week baseline."""
    return trends.detect_mention_spikes(
        build_daily_cube(*load_posts_and_lexicon(spark, data_dir))
    )


DAILY_MENTION_SPIKES_SQL = f"""
    WITH {sql.matching_ctes()}, {_DAILY},
    days AS (
        SELECT today.drink_type, today.day, any_value(today.n) AS n,
            sum(daily.n) FILTER (daily.day = today.day) AS volume,
            sum(daily.n) FILTER (daily.day < today.day) AS past_volume,
            sum(daily.n) FILTER (daily.day < today.day AND daily.drink_type = today.drink_type)
                AS past_n
        FROM (
            SELECT drink_type, day, sum(n) AS n FROM daily WHERE drink_type IS NOT NULL GROUP BY ALL
        ) AS today
        JOIN daily ON daily.day BETWEEN today.day - 28 AND today.day GROUP BY ALL
    )
    SELECT drink_type, day, n::BIGINT AS mentions, n / volume AS percentage,
        past_n / past_volume AS baseline, percentage / baseline AS ratio
    FROM days WHERE n >= 3 AND n * past_volume > 2 * past_n * volume
"""
