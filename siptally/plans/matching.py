"""Term matching queries on the ``posts`` table: per-post and per-mention rows, cubes and shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.functions.labels import join_labels, split_labels
from siptally.lexicon import CATEGORIES, PROFILES
from siptally.operators import cube, shares
from siptally.operators.matching import match_terms, register_matcher, tag_mentions
from siptally.operators.posts import (
    filter_lexicon_languages,
    prepare_posts,
    project_posts,
    with_local_hour,
)
from siptally.plans import sql
from siptally.plans.inputs import load_posts_and_lexicon


def prepared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post columns used in matching: tokens, language, UTC hour, offset, local hour."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    filtered_posts = filter_lexicon_languages(
        project_posts(posts, keep=["post_id"]), lexicon
    )
    return with_local_hour(
        prepare_posts(filtered_posts).select(
            "post_id", "lang", "words", "hour", "utc_offset"
        )
    )


PREPARED_POSTS_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT post_id, lang, words, hour, utc_offset, floor(utc_offset / 3600)::INT AS offset_hours,
        true_hour
    FROM p WHERE lang IN (SELECT lang FROM drink_terms)
"""


def term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mention's post, term and position, so counts can be traced to their source."""
    matches = match_terms(*load_posts_and_lexicon(spark, data_dir))
    return matches.select("post_id", "lang", "position", "term", "drink_type")


TERM_MATCHES_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT post_id, lang, position::INT AS position, term, drink_type FROM mentions
"""


def tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post with one label per mention, keeping posts with no mentions."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    return tag_mentions(filter_lexicon_languages(posts, lexicon), lexicon).select(
        "post_id",
        "lang",
        join_labels("mentions", CATEGORIES).alias("labels"),
        F.size("mentions").alias("mentions"),
    )


TAGGED_POSTS_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT post_id, lang,
        coalesce(string_agg(
            drink_type, ',' ORDER BY list_position({list(CATEGORIES)}, drink_type), drink_type
        ), '') AS labels,
        count(drink_type)::INT AS mentions
    FROM cells GROUP BY row_id, post_id, lang
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume by language and label from tagged posts; an empty label means no mention."""
    labels = F.explode(split_labels("labels")).alias("label")
    return (
        tagged_posts(spark, data_dir)
        .select("lang", labels)
        .groupBy("lang", "label")
        .count()
    )


LABEL_COUNTS_SQL = f"""
    SELECT lang, label, count(*) AS count
    FROM (SELECT lang, unnest(string_split(labels, ',')) AS label FROM ({TAGGED_POSTS_SQL}))
    GROUP BY ALL
"""


def sql_post_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per post and category by calling the matcher as a SQL function."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    register_matcher(spark, lexicon, "find_drinks")
    filtered_posts = filter_lexicon_languages(posts, lexicon)
    return spark.sql(
        """
        WITH counted AS (SELECT *, find_drinks(words, lang) AS counts FROM {prepared})
        SELECT post_id, lang, hour, utc_offset, drink_type, n
        FROM counted LATERAL VIEW OUTER explode(counts) AS drink_type, n
        WHERE n > 0
        """,
        prepared=prepare_posts(project_posts(filtered_posts, keep=["post_id"])),
    )


SQL_POST_CATEGORY_COUNTS_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT post_id, lang, hour, utc_offset, drink_type, count(*)::INT AS n
    FROM mentions GROUP BY row_id, post_id, lang, hour, utc_offset, drink_type
"""


def mentions_by_chosen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and matched posts by client app, country and category."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    tagged = tag_mentions(filter_lexicon_languages(posts, lexicon), lexicon)
    return cube.count_mentions_and_posts(tagged, ["client", "country"])


MENTIONS_BY_CHOSEN_KEYS_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT client, country, drink_type, count(*) AS mentions, count(DISTINCT row_id) AS posts
    FROM mentions GROUP BY ALL
"""


def mention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mention cube for all posts and categories."""
    return cube.mention_cube(*load_posts_and_lexicon(spark, data_dir))


MENTION_CUBE_SQL = f"WITH {sql.matching_ctes()} {sql.CUBE}"


def language_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of volume per language, directly from posts."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    return shares.language_category_share(
        cube.mention_cube(posts, lexicon, keys=["lang"])
    )


LANGUAGE_CATEGORY_SHARE_SQL = (
    f"WITH {sql.matching_ctes()} SELECT * FROM {sql.LANGUAGE_SHARES}"
)


def hour_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of volume per local hour, directly from posts."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    hourly_cube = cube.mention_cube(posts, lexicon, keys=["utc_offset", "hour"])
    return shares.hour_category_share(hourly_cube)


HOUR_CATEGORY_SHARE_SQL = f"""
    WITH {sql.matching_ctes()}
    SELECT drink_type, true_hour, count, volume, percentage FROM {sql.HOUR_SHARES}
"""


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals for the same posts under the full, published and bilingual profiles."""
    return cube.compare_profiles(
        *load_posts_and_lexicon(spark, data_dir), list(PROFILES.values())
    )


PROFILE_COMPARISON_SQL = f"""
    WITH {sql.matching_ctes()},
    counted AS (
        SELECT row_id, lang, utc_offset, count(drink_type) AS n,
            count(*) FILTER (drink_type <> 'alcohol') AS n_without_alcohol
        FROM p LEFT JOIN hits USING (row_id) GROUP BY ALL
    ),
    kept AS (
        SELECT 'full' AS profile, n FROM counted SEMI JOIN drink_terms USING (lang)
        UNION ALL
        SELECT 'published', n_without_alcohol FROM counted SEMI JOIN drink_terms USING (lang)
        UNION ALL
        SELECT 'bilingual', n FROM counted WHERE lang IN ('en', 'es') AND utc_offset IS NOT NULL
    )
    SELECT profile, count(n) AS posts_kept, count(*) FILTER (n > 0) AS posts_matched,
        coalesce(sum(n), 0)::BIGINT AS mentions,
        CASE WHEN profile <> 'bilingual'
            THEN coalesce(sum(if(n = 0, 1, n)), 0)::BIGINT END AS volume
    FROM (VALUES ('full'), ('published'), ('bilingual')) AS profiles(profile)
    LEFT JOIN kept USING (profile) GROUP BY profile
"""
