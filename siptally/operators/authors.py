"""Author-level aggregations of drink mentions.

A single bot account can produce a large share of all posts. To limit skew, posts are pre-aggregated
within each task, so later per-author steps see one row per language and category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.lexicon import Lexicon
from siptally.operators.cube import count_volume, filter_matched_cells
from siptally.operators.matching import (
    find_posts_with_mentions,
    find_single_category_posts,
    tag_mentions,
)
from siptally.operators.ordering import top_ranked
from siptally.operators.posts import (
    deduplicate_posts,
    filter_lexicon_languages,
    parse_post_timestamps,
)
from siptally.operators.sequences import with_previous_value


def filter_known_authors(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null ``user_id``."""
    return posts.filter("user_id IS NOT NULL")


def _prepare_author_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    tagged = tag_mentions(
        filter_lexicon_languages(filter_known_authors(posts), lexicon), lexicon
    )
    return deduplicate_posts(tagged, "user_id", "lang", "mentions")


def author_weighted_share(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Average per-author category shares within each language, so that no account dominates.

    ``top_author_fraction`` is the fraction of mentions made by the most active author.
    """
    by_author = count_volume(
        _prepare_author_posts(posts, lexicon), ["user_id", "lang"]
    ).selectExpr(
        "*",
        "count / sum(count) OVER (PARTITION BY user_id, lang) AS share",
        "row_number() OVER (PARTITION BY user_id, lang ORDER BY drink_type) = 1 AS first_row",
    )
    by_category = (
        by_author.groupBy("lang", "drink_type")
        .agg(
            F.expr("count_if(first_row) AS first_rows"),
            F.expr("count(*) AS mentioning_authors"),
            F.expr("sum(share) AS shares"),
            F.expr("max(count) / sum(count) AS top_author_fraction"),
        )
        .withColumn("authors", F.expr("sum(first_rows) OVER (PARTITION BY lang)"))
    )
    return filter_matched_cells(by_category).selectExpr(
        "lang",
        "drink_type",
        "authors",
        "mentioning_authors",
        "shares / authors AS mean_share",
        "top_author_fraction",
    )


def build_author_profiles(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the main language, activity counts and top category of each author with mentions.

    Ties go to the language or category that sorts first.
    """
    # Count each post once: on its first mention's row, or on its only row if it has no mentions.
    counts = (
        _prepare_author_posts(posts, lexicon)
        .selectExpr(
            "user_id", "lang", "posexplode_outer(mentions) AS (place, drink_type)"
        )
        .groupBy("user_id", "lang", "drink_type")
        .agg(
            F.expr("count_if(nvl(place, 0) = 0) AS posts"),
            F.expr("count_if(place = 0) AS drink_posts"),
            F.expr("count(drink_type) AS mentions"),
        )
    )
    return (
        counts.repartition("user_id")
        .selectExpr(
            "*",
            "sum(posts) OVER (PARTITION BY user_id, lang) AS lang_posts",
            "sum(mentions) OVER (PARTITION BY user_id, drink_type) AS type_mentions",
        )
        .groupBy("user_id")
        .agg(
            F.expr("min_by(lang, struct(-lang_posts, lang)) AS main_lang"),
            F.expr("sum(posts) AS posts"),
            F.expr("sum(drink_posts) AS drink_posts"),
            F.expr("sum(mentions) AS mentions"),
            F.expr("size(collect_set(drink_type)) AS categories"),
            F.expr(
                "min_by(drink_type, struct(-type_mentions, drink_type)) AS favourite"
            ),
            F.expr("try_divide(max(type_mentions), sum(mentions)) AS favourite_share"),
        )
        .filter("mentions > 0")
    )


def compute_category_transitions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute category transitions between each author's consecutive single-category posts."""
    timestamped = parse_post_timestamps(
        find_single_category_posts(filter_known_authors(posts), lexicon)
    )
    deduplicated = deduplicate_posts(timestamped, "user_id", "created_ts", "drink_type")
    return (
        with_previous_value(
            deduplicated, "user_id", ["created_ts", "post_id"], "drink_type"
        )
        .filter("previous IS NOT NULL")
        .groupBy(F.expr("previous AS from_type"), F.expr("drink_type AS to_type"))
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("count(DISTINCT user_id) AS authors"),
        )
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY from_type) probability",
        )
    )


def rank_category_hashtags(
    posts: DataFrame, lexicon: Lexicon, top: int = 5
) -> DataFrame:
    """Return the ``top`` lowercased hashtags per language and category, by distinct author count."""
    tagged = find_posts_with_mentions(posts.filter("size(hashtags) > 0"), lexicon)
    hashtag_counts = (
        deduplicate_posts(tagged, "user_id", "lang", "mentions", "hashtags")
        .withColumn("drink_type", F.explode(F.array_distinct("mentions")))
        .withColumn(
            "tag", F.expr("explode(array_distinct(transform(hashtags, t -> lower(t))))")
        )
        .filter("tag != ''")
        .groupBy("lang", "drink_type", "tag")
        .agg(F.expr("count(DISTINCT user_id) AS authors"), F.expr("count(*) AS posts"))
    )
    order_by = [F.desc("authors"), F.desc("posts"), "tag"]
    return top_ranked(hashtag_counts, ["lang", "drink_type"], order_by, top)
