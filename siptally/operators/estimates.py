"""Estimates from mergeable sketches and samples, for when exact aggregation is too expensive.

Sketches have a fixed maximum size, so shuffle size does not grow with the number of posts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.clock import month_of
from siptally.lexicon import Lexicon
from siptally.operators.authors import filter_known_authors
from siptally.operators.matching import (
    find_posts_with_mentions,
    explode_category_counts,
    explode_tokens,
    match_terms,
)
from siptally.operators.posts import filter_lexicon_languages, parse_post_timestamps

# Sketches of 2 ** 14 entries have a relative standard error of about 0.8 percent.
SKETCH_BITS = 14


def build_audience_sketches(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build exact mention counts and author HLL sketches per language, category and ``month``."""
    return (
        parse_post_timestamps(match_terms(filter_known_authors(posts), lexicon))
        .groupBy("lang", "drink_type", month_of("created_ts").alias("month"))
        .agg(
            F.expr("count(*) AS mentions"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` per ``period``: each month, plus an ``all`` rollup."""
    return (
        sketches.withColumn("period", F.expr("explode(array(month, 'all'))"))
        .groupBy("lang", "drink_type", "period")
        .agg(
            F.expr("sum(mentions) AS mentions"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS authors"),
        )
    )


def estimate_audience_overlap(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Estimate author union (``in_either``) and intersection (``in_both``) sizes per category pair.

    Each category's authors are aggregated into one theta sketch, and only sketches are compared.
    """
    sketches = (
        match_terms(filter_known_authors(posts), lexicon)
        .groupBy("drink_type")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    following = """
        collect_list(struct(drink_type AS type_b, sketch AS other))
        OVER (ORDER BY drink_type ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
    """
    pairs = sketches.selectExpr("*", following).selectExpr(
        "drink_type", "sketch", "inline(later)"
    )
    return pairs.selectExpr(
        "drink_type AS type_a",
        "type_b",
        f"theta_sketch_estimate(theta_union(sketch, other, {SKETCH_BITS})) AS in_either",
        "least(theta_sketch_estimate(theta_intersection(sketch, other)), in_either) AS in_both",
    )


def find_frequent_tokens(
    posts: DataFrame, lexicon: Lexicon, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent tokens per language, flagging lexicon terms with ``is_term``.

    The result includes every token with at least ``min_share`` of the language's ``total``, and
    none with less than half that share.
    """
    # The sketch error is below 3 / max_tracked of the total, within the margin on either side.
    threshold = 0.75 * min_share
    max_tracked = math.ceil(20 / min_share)
    top_k_expr = f"approx_top_k(term, {math.ceil(2 / min_share)}, {max_tracked}) AS top"
    terms = lexicon.entries.selectExpr(
        "lang", "term AS token", "true AS is_term"
    ).distinct()
    return (
        explode_tokens(filter_lexicon_languages(posts, lexicon))
        .filter("term != ''")
        .groupBy("lang")
        .agg(F.expr(top_k_expr), F.expr("count(*) AS total"))
        .selectExpr("lang", "inline(top) AS (token, estimate)", "total")
        .filter(F.col("estimate") >= threshold * F.col("total"))
        .join(terms, ["lang", "token"], "left")
        .fillna(False)
    )


def estimate_follower_quantiles(
    posts: DataFrame, lexicon: Lexicon, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of author follower counts across posts, per language and category."""
    with_followers = posts.selectExpr(
        "lang", "text", "user.followers_count AS followers"
    ).dropna(subset="followers")
    quantiles = F.percentile_approx(
        "followers", [pct / 100 for pct in percentiles], 2000
    )
    return (
        find_posts_with_mentions(with_followers, lexicon)
        .withColumn("drink_type", F.explode(F.array_distinct("mentions")))
        .groupBy("lang", "drink_type")
        .agg(F.expr("count(*) AS posts"), quantiles.alias("quantiles"))
        .selectExpr(
            "*", *(f"quantiles[{i}] AS p{pct:d}" for i, pct in enumerate(percentiles))
        )
        .drop("quantiles")
    )


def estimate_totals_from_sample(
    posts: DataFrame, lexicon: Lexicon, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate mentions per category from a random sample with fraction ``1 / one_in``.

    Rows are sampled independently before tokenization. The estimate and its standard error use
    the Horvitz-Thompson estimator.
    """
    sampled_posts = posts.select("lang", "text").sample(fraction=1 / one_in, seed=seed)
    estimates = (
        explode_category_counts(find_posts_with_mentions(sampled_posts, lexicon))
        .groupBy("drink_type")
        .agg(
            F.expr(f"{one_in:d} * sum(n) AS estimate"),
            F.expr(f"sqrt({one_in * (one_in - 1)} * sum(pow(n, 2))) AS std_error"),
        )
    )
    categories = lexicon.entries.select("drink_type").distinct()
    return categories.join(estimates, "drink_type", "left").fillna(0)
