"""Advertising segments: clusters of authors with similar drink category preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.lexicon import Lexicon
from siptally.operators.authors import filter_known_authors
from siptally.operators.cube import count_volume
from siptally.operators.joins import broadcast_if_small
from siptally.operators.matching import find_posts_with_mentions
from siptally.operators.posts import deduplicate_posts
from siptally.sources.scratch import materialize, materialize_with_metrics


def compute_author_preferences(
    posts: DataFrame, lexicon: Lexicon, min_mentions: int = 3
) -> DataFrame:
    """Return each active author's ``mentions`` and ``taste``, a map of category to mention share."""
    deduplicated = deduplicate_posts(
        find_posts_with_mentions(filter_known_authors(posts), lexicon),
        "user_id",
        "mentions",
    )
    return (
        count_volume(deduplicated, ["user_id"])
        .groupBy("user_id")
        .agg(
            F.expr("sum(count) AS mentions"),
            F.expr(
                "map_from_entries(collect_list(struct(drink_type, count))) AS taste"
            ),
        )
        .filter(f"mentions >= {min_mentions:d}")
        .withColumn(
            "taste", F.expr("transform_values(taste, (category, n) -> n / mentions)")
        )
    )


def cluster_authors(
    preferences: DataFrame, segments: int = 5, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Group ``compute_author_preferences`` output into at most ``segments`` k-means clusters.

    Returns the authors, with their ``segment`` and Euclidean ``distance`` from its centroid, and
    the segments, with their number of ``authors`` and their ``mean_taste``.
    """
    distinct_categories = F.expr(
        "sort_array(array_distinct(flatten(collect_set(sort_array(map_keys(taste))))))"
    )
    preferences, (categories,) = materialize_with_metrics(
        preferences, "tastes", distinct_categories
    )
    category_array = F.lit(list(categories)).cast("array<string>")
    points = preferences.withColumn("axes", category_array).selectExpr(
        "user_id",
        "mentions",
        "transform(axes, category -> nvl(taste[category], 0)) AS point",
    )
    if categories:
        vectors = points.withColumn("features", array_to_vector("point"))
        model = KMeans(k=segments, seed=seed, predictionCol="segment").fit(vectors)
        assignments = model.transform(vectors)
    else:
        assignments = points.withColumn("segment", F.lit(0))

    mean_exprs = ", ".join(f"avg(point[{i}])" for i in range(len(categories)))
    centroids = materialize(
        assignments.groupBy("segment").agg(
            F.expr("count(*) AS authors"),
            F.expr(f"CAST(array({mean_exprs}) AS array<double>) centre"),
        ),
        "segments",
    )
    squared_diffs = "zip_with(point, centre, (x, mean) -> pow(x - mean, 2))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    members = assignments.join(broadcast_if_small(centroids), "segment")
    return (
        members.selectExpr("user_id", "mentions", "segment", distance),
        centroids.select(
            "segment",
            "authors",
            F.map_from_arrays(category_array, "centre").alias("mean_taste"),
        ),
    )
