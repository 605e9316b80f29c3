"""Queries that replay historical data through the streaming jobs in several batches of files."""

from pyspark.sql import DataFrame, SparkSession

from siptally.plans import sql
from siptally.plans.inputs import load_drink_lexicon
from siptally.sources.scratch import make_scratch_path
from siptally.sources.tables import SCHEMAS, read_table
from siptally.streaming.authors import AudienceGrowth, DrinkSessions
from siptally.streaming.base import MatchingJob
from siptally.streaming.counts import (
    HourlyShare,
    LanguageReport,
    MentionCube,
    SlidingTopTerms,
)
from siptally.streaming.posts import DeletedMentions, MentionFeed
from siptally.streaming.replay import (
    Feed,
    create_cube_feed,
    create_log_feed,
    replay,
    create_table_feed,
)


def _create_job(
    kind: type[MatchingJob], spark: SparkSession, data_dir: str
) -> MatchingJob:
    return kind(
        spark, make_scratch_path(spark, "stream"), load_drink_lexicon(spark, data_dir)
    )


def _create_feed(spark: SparkSession, data_dir: str, table: str = "posts") -> Feed:
    return create_table_feed(
        read_table(spark, data_dir, table), make_scratch_path(spark, "feed")
    )


def _create_post_feed(spark: SparkSession, data_dir: str, *columns: str) -> Feed:
    """Create a post feed whose files contain only ``text``, ``lang`` and the given ``columns``."""
    posts = read_table(spark, data_dir, "posts").select("text", "lang", *columns)
    return create_table_feed(
        posts, make_scratch_path(spark, "feed"), schema=SCHEMAS["posts"]
    )


def stream_mention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the mention cube as daily gzip logs land in a directory."""
    logs = create_log_feed(
        read_table(spark, data_dir, "status_lines"), make_scratch_path(spark, "feed")
    )
    return replay(_create_job(MentionCube, spark, data_dir), logs)


STREAM_MENTION_CUBE_SQL = f"WITH {sql.matching_ctes(sql.LOG_LINES)} {sql.CUBE}"


def stream_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the language report as new CSV cubes arrive."""
    cubes = create_cube_feed(
        read_table(spark, data_dir, "monthly_counts"), make_scratch_path(spark, "feed")
    )
    return replay(LanguageReport(spark, make_scratch_path(spark, "stream")), cubes)


STREAM_LANGUAGE_REPORT_SQL = f"WITH {sql.CELLS} SELECT * FROM {sql.LANGUAGE_SHARES}"


def stream_hourly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mention rate; posts more than two hours late are counted separately."""
    return replay(
        _create_job(HourlyShare, spark, data_dir), _create_feed(spark, data_dir)
    )


STREAM_HOURLY_SHARE_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT date_trunc('hour', created_ts) AS window_start,
        count(DISTINCT row_id) FILTER (NOT late) AS posts,
        count(DISTINCT row_id) FILTER (late) AS late_posts,
        count(drink_type) FILTER (NOT late) AS mentions, count(*) FILTER (NOT late) AS volume,
        avg((drink_type IS NOT NULL)::INT) FILTER (NOT late) AS percentage
    FROM (SELECT *, received_at > created_ts + INTERVAL 2 HOURS AS late FROM cells)
    WHERE created_ts IS NOT NULL GROUP BY window_start
"""


def stream_sliding_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most mentioned terms per language in seven-day sliding windows."""
    posts = _create_post_feed(spark, data_dir, "created_at")
    return replay(_create_job(SlidingTopTerms, spark, data_dir), posts)


STREAM_SLIDING_TOP_TERMS_SQL = f"""
    WITH {sql.matching_ctes()},
    counts AS (
        SELECT (created_ts::DATE - back::INT)::TIMESTAMP AS window_start, lang, term,
            count(*) AS occurrences
        FROM (SELECT DISTINCT row_id, position, created_ts, lang, term FROM mentions)
        CROSS JOIN range(7) AS days(back)
        WHERE created_ts IS NOT NULL GROUP BY ALL
    )
    SELECT *, row_number() OVER (
        PARTITION BY window_start, lang ORDER BY occurrences DESC, term
    )::INT AS rank
    FROM counts QUALIFY rank <= 3
"""


def stream_mention_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each post with mentions exactly once, deduplicating redelivered posts."""
    posts = _create_post_feed(spark, data_dir, "post_id", "user_id", "received_at")
    return replay(_create_job(MentionFeed, spark, data_dir), posts)


STREAM_MENTION_FEED_SQL = f"""
    WITH {sql.matching_ctes(sql.UNIQUE_POSTS)}
    SELECT post_id, drink_type, count(*)::INT AS mentions, user_id, lang, received_at
    FROM mentions GROUP BY ALL
"""


def stream_deleted_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and deletion streams to find posts with mentions deleted within 24 hours."""
    posts = _create_post_feed(spark, data_dir, "post_id", "received_at")
    notices = _create_feed(spark, data_dir, "delete_notices")
    return replay(_create_job(DeletedMentions, spark, data_dir), posts, notices)


STREAM_DELETED_MENTIONS_SQL = f"""
    WITH {sql.matching_ctes(sql.UNIQUE_POSTS)}
    SELECT post_id, lang, n AS mentions, received_at, min(deleted_at) AS deleted_at
    FROM (SELECT post_id, lang, received_at, count(*)::INT AS n FROM mentions GROUP BY ALL)
    JOIN delete_notices USING (post_id)
    WHERE deleted_at BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 24 HOURS
    GROUP BY ALL
"""


def stream_drink_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's drink posts into sessions, so that a burst of posts counts once."""
    posts = _create_post_feed(spark, data_dir, "post_id", "user_id", "created_at")
    return replay(_create_job(DrinkSessions, spark, data_dir), posts)


STREAM_DRINK_SESSIONS_SQL = f"""
    WITH {sql.matching_ctes(sql.UNIQUE_POSTS)},
    kept AS (SELECT * FROM mentions WHERE user_id IS NOT NULL AND created_ts IS NOT NULL),
    starts AS (
        SELECT user_id, created_ts AS session_start
        FROM (SELECT DISTINCT user_id, created_ts FROM kept)
        QUALIFY coalesce(
            lag(created_ts) OVER (PARTITION BY user_id ORDER BY created_ts)
                < created_ts - INTERVAL 30 MINUTES,
            true
        )
    )
    SELECT kept.user_id, session_start, max(created_ts) AS session_end,
        count(DISTINCT post_id) AS posts, count(*) AS mentions,
        count(DISTINCT drink_type)::INT AS categories
    FROM kept ASOF JOIN starts ON kept.user_id = starts.user_id AND created_ts >= session_start
    GROUP BY ALL
"""


def stream_audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors who mention each category for the first time, per day."""
    posts = _create_post_feed(spark, data_dir, "user_id", "created_at")
    return replay(_create_job(AudienceGrowth, spark, data_dir), posts)


STREAM_AUDIENCE_GROWTH_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT drink_type, day, count(*) AS new_authors,
        sum(count(*)) OVER (PARTITION BY drink_type ORDER BY day)::BIGINT AS total_authors
    FROM (
        SELECT user_id, drink_type, min(created_ts)::DATE AS day FROM mentions
        WHERE user_id IS NOT NULL AND created_ts IS NOT NULL GROUP BY ALL
    )
    GROUP BY drink_type, day
"""
