"""Graph and engagement analysis of drink mentions across replies and reposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.clock import seconds_interval, shift_hour
from siptally.functions.labels import post_categories
from siptally.functions.numbers import ratio
from siptally.lexicon import Lexicon
from siptally.operators.graph import connected_components, find_forest_roots, page_rank
from siptally.operators.joins import hot_keys, salted_join
from siptally.operators.matching import (
    find_posts_with_mentions,
    match_terms,
    tag_mentions,
)
from siptally.operators.posts import deduplicate_posts, parse_post_timestamps
from siptally.sources.scratch import materialize, materialize_with_metrics


def summarize_reply_threads(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute depth and post, author and mention counts for each thread that mentions a drink.

    A thread's root is a post with at least one reply and no parent in the dataset.
    """
    mention_counts = tag_mentions(posts, lexicon).withColumn(
        "mentions", F.size("mentions")
    )
    unique_posts, (hot_parent_ids,) = materialize_with_metrics(
        deduplicate_posts(mention_counts, "reply_to_id", "user_id", "mentions"),
        "posts",
        hot_keys("reply_to_id"),
    )
    replies = unique_posts.selectExpr(
        "post_id AS node", "reply_to_id AS parent"
    ).dropna()
    parents = unique_posts.selectExpr("post_id AS parent")
    paths = find_forest_roots(
        salted_join(replies, parents, ["parent"], hot_parent_ids, "left_semi")
    )
    roots = (
        paths.filter("depth = 1")
        .selectExpr("root AS node", "root", "0L AS depth")
        .distinct()
    )
    return (
        paths.unionByName(roots)
        .join(unique_posts.withColumnRenamed("post_id", "node"), "node")
        .groupBy(F.expr("root AS root_id"))
        .agg(
            F.expr("count(*) AS posts"),
            F.expr("count(DISTINCT user_id) AS authors"),
            F.expr("sum(mentions) AS mentions"),
            F.expr("CAST(max(depth) AS int) AS depth"),
        )
        .filter("mentions > 0")
    )


def compute_post_engagement(
    posts: DataFrame, lexicon: Lexicon, within_seconds: int = 24 * 3600
) -> DataFrame:
    """Count reposts of and replies to original drink posts, by category and local hour.

    Only responses within ``within_seconds`` of the original count. ``engaged`` is the number of
    posts with any response, and ``response_rate`` is ``engaged / posts``.
    """
    eligible_posts = posts.filter(
        "repost_of_id IS NULL AND user.utc_offset IS NOT NULL"
    )
    enriched = parse_post_timestamps(
        find_posts_with_mentions(eligible_posts, lexicon)
    ).withColumns(
        {
            "categories": post_categories("mentions"),
            "true_hour": shift_hour(F.hour("created_ts"), "user.utc_offset"),
        }
    )
    post_keys = ["post_id", "categories", "true_hour"]
    originals = materialize(
        enriched.select(*post_keys, "created_ts").distinct(), "originals"
    )
    links_sql = (
        "stack(2, 1, 0, repost_of_id, 0, 1, reply_to_id) AS (reposts, replies, target)"
    )
    links = posts.selectExpr("post_id", "created_at", links_sql)
    responses = parse_post_timestamps(links.filter("target != post_id"))
    responses = deduplicate_posts(
        responses, "reposts", "replies", "target", "created_ts"
    ).selectExpr(
        "post_id AS answer",
        "target AS post_id",
        "reposts",
        "replies",
        "created_ts AS answered_at",
    )
    responses, (hot_post_ids,) = materialize_with_metrics(
        responses, "answers", hot_keys("post_id")
    )
    posted_at = F.col("created_ts")
    responses_in_window = salted_join(
        responses, originals, ["post_id"], hot_post_ids
    ).filter(
        F.col("answered_at").between(
            posted_at, posted_at + seconds_interval(within_seconds)
        )
    )
    sums = [
        F.expr(f"sum(nvl({metric}, 0)) AS {metric}")
        for metric in ("reposts", "replies")
    ]
    engaged = F.expr("count_if(reposts + replies > 0) AS engaged")
    return (
        responses_in_window.unionByName(originals, allowMissingColumns=True)
        .groupBy(*post_keys)
        .agg(*sums)
        .withColumn("drink_type", F.explode("categories"))
        .groupBy("drink_type", "true_hour")
        .agg(F.expr("count(*) AS posts"), engaged, *sums)
        .withColumn("response_rate", ratio("engaged", "posts"))
    )


def _match_repost_mentions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return match_terms(posts.filter("user_id != repost_of_user_id"), lexicon)


def rank_influencers(
    posts: DataFrame, lexicon: Lexicon, iterations: int = 10
) -> DataFrame:
    """Rank authors by PageRank, treating each drink repost as an edge to the original author."""
    edges = (
        deduplicate_posts(
            _match_repost_mentions(posts, lexicon), "user_id", "repost_of_user_id"
        )
        .selectExpr("user_id AS source", "repost_of_user_id AS target")
        .groupBy("source", "target")
        .agg(F.expr("count(*) AS weight"))
    )
    ranks = page_rank(edges, iterations)
    return ranks.selectExpr("node AS user_id", "score", "in_weight AS reposts")


def find_repost_components(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Find the connected components of authors in each category's repost graph.

    Each component's ``circle_id`` is its smallest ``user_id``.
    """
    edges = _match_repost_mentions(posts, lexicon).selectExpr(
        "drink_type AS graph", "user_id AS a", "repost_of_user_id AS b"
    )
    return connected_components(edges).selectExpr(
        "graph AS drink_type",
        "node AS user_id",
        "component AS circle_id",
        "size AS circle_size",
    )
