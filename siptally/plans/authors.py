"""Queries on authors and their interactions in the ``posts`` table."""

from pyspark.sql import DataFrame, SparkSession

from siptally.operators import authors, networks
from siptally.plans import sql
from siptally.plans.inputs import load_posts_and_lexicon
from siptally.sources.scratch import make_scratch_path
from siptally.sources.stored import write_table

_AUTHORED = f"(SELECT * FROM {sql.UNIQUE_POSTS} WHERE user_id IS NOT NULL)"


def author_weighted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category shares per language, weighting all authors equally."""
    return authors.author_weighted_share(*load_posts_and_lexicon(spark, data_dir))


AUTHOR_WEIGHTED_SHARE_SQL = f"""
    WITH {sql.matching_ctes(_AUTHORED)}
    SELECT lang, drink_type, authors, count(*) AS mentioning_authors,
        sum(n / volume) / authors AS mean_share, max(n) / sum(n) AS top_author_fraction
    FROM (SELECT lang, user_id, drink_type, count(*) AS n FROM mentions GROUP BY ALL)
    JOIN (SELECT lang, user_id, count(*) AS volume FROM cells GROUP BY ALL) USING (lang, user_id)
    JOIN (SELECT lang, count(DISTINCT user_id) AS authors FROM p GROUP BY ALL) USING (lang)
    GROUP BY lang, drink_type, authors
"""


def author_drink_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a profile table of each author's main language, mentions and favourite category."""
    profiles = authors.build_author_profiles(*load_posts_and_lexicon(spark, data_dir))
    return write_table(profiles, make_scratch_path(spark, "author-profiles"))


AUTHOR_DRINK_PROFILES_SQL = f"""
    WITH {sql.matching_ctes(_AUTHORED)}
    SELECT user_id, main_lang, posts, drink_posts, mentions, categories, favourite,
        most / mentions AS favourite_share
    FROM (
        SELECT user_id, count(DISTINCT post_id) AS drink_posts, count(*) AS mentions,
            count(DISTINCT drink_type)::INT AS categories
        FROM mentions GROUP BY ALL
    ) JOIN (
        SELECT user_id, first(lang ORDER BY n DESC, lang) AS main_lang, sum(n)::BIGINT AS posts
        FROM (SELECT user_id, lang, count(DISTINCT post_id) AS n FROM cells GROUP BY ALL)
        GROUP BY ALL
    ) USING (user_id) JOIN (
        SELECT user_id, first(drink_type ORDER BY n DESC, drink_type) AS favourite, max(n) AS most
        FROM (SELECT user_id, drink_type, count(*) AS n FROM mentions GROUP BY ALL) GROUP BY ALL
    ) USING (user_id)
"""


def drink_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transition probabilities between authors' consecutive drink posts."""
    return authors.compute_category_transitions(
        *load_posts_and_lexicon(spark, data_dir)
    )


DRINK_SWITCHING_SQL = f"""
    WITH {sql.matching_ctes(_AUTHORED)},
    steps AS (
        SELECT user_id, min(drink_type) AS to_type,
            lag(min(drink_type)) OVER (PARTITION BY user_id ORDER BY created_ts, post_id) from_type
        FROM mentions WHERE created_ts IS NOT NULL
        GROUP BY user_id, created_ts, post_id HAVING count(DISTINCT drink_type) = 1
    )
    SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT user_id) AS authors,
        count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability
    FROM steps WHERE from_type IS NOT NULL GROUP BY from_type, to_type
"""


def category_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per language and category by distinct author count."""
    return authors.rank_category_hashtags(
        *load_posts_and_lexicon(spark, data_dir), top=5
    )


CATEGORY_HASHTAGS_SQL = f"""
    WITH {sql.matching_ctes()},
    uses AS (
        SELECT lang, drink_type, tag, count(DISTINCT user_id) AS authors,
            count(DISTINCT post_id) AS posts
        FROM (SELECT lang, drink_type, user_id, post_id, lower(unnest(hashtags)) tag FROM mentions)
        WHERE tag <> '' GROUP BY ALL
    )
    SELECT *, row_number() OVER (
        PARTITION BY lang, drink_type ORDER BY authors DESC, posts DESC, tag
    )::INT AS rank
    FROM uses QUALIFY rank <= 5
"""


def reply_thread_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reply threads that mention drinks, grouped by root post."""
    return networks.summarize_reply_threads(*load_posts_and_lexicon(spark, data_dir))


REPLY_THREAD_MENTIONS_SQL = f"""
    WITH RECURSIVE {sql.matching_ctes(sql.UNIQUE_POSTS)},
    threads(post_id, root_id, depth) AS (
        SELECT post_id, post_id, 0 FROM p
        WHERE reply_to_id IS NULL OR reply_to_id NOT IN (SELECT post_id FROM p)
        UNION ALL
        SELECT p.post_id, root_id, depth + 1 FROM threads JOIN p ON p.reply_to_id = threads.post_id
    )
    SELECT root_id, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS authors,
        count(drink_type) AS mentions, max(depth) AS depth
    FROM threads JOIN p USING (post_id) LEFT JOIN hits USING (row_id)
    GROUP BY root_id HAVING count(DISTINCT post_id) > 1 AND count(drink_type) > 0
"""


def drink_post_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reposts and replies within 24 hours of a drink post, by category and local hour."""
    return networks.compute_post_engagement(*load_posts_and_lexicon(spark, data_dir))


DRINK_POST_RESPONSE_SQL = f"""
    WITH {sql.matching_ctes(sql.UNIQUE_POSTS)},
    originals AS (
        SELECT DISTINCT post_id, drink_type, true_hour, created_ts FROM mentions
        WHERE repost_of_id IS NULL AND utc_offset IS NOT NULL AND created_ts IS NOT NULL
    ),
    answers AS (
        SELECT post_id AS answer, created_ts AS answered_at, unnest([true, false]) AS is_repost,
            unnest([repost_of_id, reply_to_id]) AS target
        FROM p
    )
    SELECT drink_type, true_hour, count(DISTINCT post_id) AS posts,
        count(DISTINCT target) AS engaged, count(*) FILTER (is_repost) AS reposts,
        count(*) FILTER (NOT is_repost) AS replies, engaged / posts AS response_rate
    FROM originals LEFT JOIN answers ON target = post_id AND answer <> post_id
        AND answered_at BETWEEN created_ts AND created_ts + INTERVAL 24 HOURS
    GROUP BY drink_type, true_hour
"""


def drink_influencer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by their influence in the repost graph of drink posts."""
    return networks.rank_influencers(
        *load_posts_and_lexicon(spark, data_dir), iterations=10
    )


def drink_repost_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of authors in each category's repost graph."""
    return networks.find_repost_components(*load_posts_and_lexicon(spark, data_dir))
