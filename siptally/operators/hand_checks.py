"""Sample matches for manual review and estimate term precision from the resulting labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.numbers import ratio
from siptally.lexicon import ENTRY, Lexicon
from siptally.operators.matching import match_terms
from siptally.operators.ordering import top_ranked
from siptally.operators.posts import deduplicate_posts, join_post_columns
from siptally.sources.scratch import materialize


def sample_matches(
    posts: DataFrame, lexicon: Lexicon, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``size`` matching posts per lexicon entry.

    Selects the posts with the smallest seeded hashes, so the sample does not depend on row order
    or partitioning. Text is fetched only for the sampled posts.
    """
    matches = materialize(
        deduplicate_posts(match_terms(posts, lexicon), *ENTRY), "matches"
    )
    sample_hash = F.xxhash64(F.lit(seed), *ENTRY, "post_id")
    populations = matches.groupBy(*ENTRY).agg(F.expr("count(*) AS population"))
    sampled_matches = top_ranked(matches, ENTRY, [sample_hash, "post_id"], size, "slot")
    sample = materialize(sampled_matches.join(populations, list(ENTRY)), "sample")
    with_texts = join_post_columns(sample, posts, "text")
    return with_texts.select(*ENTRY, "slot", "population", "post_id", "text")


def compute_majority_labels(annotations: DataFrame) -> DataFrame:
    """Label posts by majority vote of distinct ``about_drink`` annotations, dropping ties."""
    return (
        annotations.distinct()
        .groupBy("post_id")
        .agg(F.expr("count_if(about_drink) - count_if(NOT about_drink) AS lead"))
        .filter("lead != 0")
        .selectExpr("post_id", "lead > 0 AS label")
    )


def estimate_term_precision(
    posts: DataFrame, lexicon: Lexicon, annotations: DataFrame
) -> DataFrame:
    """Estimate each entry's precision from labelled posts and scale its post count accordingly."""
    return (
        deduplicate_posts(match_terms(posts, lexicon), *ENTRY)
        .join(compute_majority_labels(annotations), "post_id", "left")
        .groupBy(*ENTRY)
        .agg(
            F.expr("count(*) AS posts"),
            F.expr("count(label) AS labelled"),
            F.expr("count_if(label) AS confirmed"),
        )
        .withColumn("precision", ratio("confirmed", "labelled"))
        .withColumn("corrected_posts", F.expr("posts * precision"))
    )
