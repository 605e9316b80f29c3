"""Statistics over deduplicated posts.

Posts are tagged before deduplication, so their text is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.labels import post_categories
from siptally.functions.numbers import ratio, wilson_interval
from siptally.lexicon import Lexicon
from siptally.operators.cube import filter_matched_cells
from siptally.operators.matching import explode_mentions, tag_mentions
from siptally.operators.posts import deduplicate_posts, filter_lexicon_languages


def _count_category_sets(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts per language and exact ``categories`` set; ``posts`` is the language total."""
    tagged = tag_mentions(filter_lexicon_languages(posts, lexicon), lexicon)
    labelled = tagged.withColumn("categories", post_categories("mentions"))
    counts = (
        deduplicate_posts(labelled, "lang", "categories")
        .groupBy("lang", "categories")
        .count()
    )
    return counts.selectExpr("*", "sum(count) OVER (PARTITION BY lang) AS posts")


def post_share_intervals(
    posts: DataFrame, lexicon: Lexicon, z: float = 1.96
) -> DataFrame:
    """Compute each category's share of posts per language, with its Wilson score interval."""
    low, high = wilson_interval("share", "posts", z)
    return (
        _count_category_sets(posts, lexicon)
        .withColumn("drink_type", F.explode("categories"))
        .groupBy("lang", "drink_type")
        .agg(F.expr("sum(count) AS matched"), F.expr("max(posts) AS posts"))
        .withColumn("share", ratio("matched", "posts"))
        .withColumns({"low": low, "high": high})
    )


def compute_category_cooccurrence(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute post co-occurrence counts and ``lift`` for each category pair, per language.

    Pairs are generated from the few distinct category sets rather than from individual posts.
    """
    pairs = (
        _count_category_sets(posts, lexicon)
        .withColumn("type_a", F.explode("categories"))
        .withColumn(
            "type_b", F.expr("explode(filter(categories, other -> other >= type_a))")
        )
        .groupBy("lang", "type_a", "type_b", "posts")
        .agg(F.expr("sum(count) AS together"))
    )
    # A category's self-pair holds its total post count, which is the maximum over all its pairs.
    return (
        pairs.selectExpr(
            "*",
            "max(together) OVER (PARTITION BY lang, type_a) AS posts_a",
            "max(together) OVER (PARTITION BY lang, type_b) AS posts_b",
        )
        .filter("type_a < type_b")
        .withColumn("lift", F.expr("together / posts_a * posts / posts_b"))
        .drop("posts")
    )


def cleaned_language_share(
    posts: DataFrame, lexicon: Lexicon, deletions: DataFrame
) -> DataFrame:
    """Compute language shares before and after removing duplicates, reposts and deleted posts."""
    tagged = tag_mentions(filter_lexicon_languages(posts, lexicon), lexicon)
    deleted_ids = (
        deletions.select("post_id").distinct().withColumn("deleted", F.lit(True))
    )
    unique_posts = (
        tagged.groupBy(
            "post_id", "lang", "mentions", F.expr("repost_of_id IS NULL AS original")
        )
        .agg(F.expr("count(*) AS copies"))
        .join(deleted_ids, "post_id", "left")
    )
    counts = (
        explode_mentions(unique_posts)
        .groupBy("lang", "drink_type")
        .agg(
            F.expr("sum(copies) AS raw"),
            F.expr("count_if(original AND deleted IS NULL) count"),
        )
    )
    shares = counts.selectExpr(
        "lang",
        "drink_type",
        "raw / sum(raw) OVER (PARTITION BY lang) AS raw_percentage",
        "count",
        "sum(count) OVER (PARTITION BY lang) AS num",
    )
    return filter_matched_cells(shares).withColumn("percentage", ratio("count", "num"))
