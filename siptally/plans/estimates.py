"""Approximate queries on the ``posts`` table using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from siptally.operators import estimates
from siptally.plans.inputs import load_posts_and_lexicon
from siptally.sources.scratch import make_scratch_path
from siptally.sources.stored import write_table


def approx_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct authors per language and category from sketches."""
    sketches = estimates.build_audience_sketches(
        *load_posts_and_lexicon(spark, data_dir)
    )
    return estimates.estimate_audience_sizes(
        write_table(sketches, make_scratch_path(spark, "audiences"))
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap for each pair of categories, to inform joint campaigns."""
    return estimates.estimate_audience_overlap(*load_posts_and_lexicon(spark, data_dir))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tokens per language to help spot lexicon terms that are common words."""
    return estimates.find_frequent_tokens(
        *load_posts_and_lexicon(spark, data_dir), min_share=0.002
    )


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count quantiles for posts in each language and category."""
    return estimates.estimate_follower_quantiles(
        *load_posts_and_lexicon(spark, data_dir)
    )


def sampled_mention_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate category totals with standard errors from a 10% random sample of posts."""
    return estimates.estimate_totals_from_sample(
        *load_posts_and_lexicon(spark, data_dir), one_in=10
    )
