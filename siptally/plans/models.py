"""Models trained on part of the ``posts`` table and applied to the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.models import classifiers, segments, time_zones
from siptally.models.forecast import forecast_mentions
from siptally.models.holdout import split_holdout
from siptally.models.recommendations import recommend_drinks
from siptally.models.regression import WordModel
from siptally.models.topics import extract_topics
from siptally.models.word_vectors import suggest_terms
from siptally.operators.cube import build_daily_cube
from siptally.plans.inputs import load_posts_and_lexicon
from siptally.sources.scratch import make_scratch_path
from siptally.sources.stored import write_table
from siptally.sources.tables import read_table

# Forecast and recommendation models are trained on data before this date.
CUTOFF = date(2014, 12, 1)


def drink_sense_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score whether held-out posts refer to a drink."""
    examples = classifiers.sense_examples(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "sense_labels"),
    )
    training, held_out = split_holdout(examples, "post_id")
    model_path = make_scratch_path(spark, "sense-model")
    classifiers.train_sense_model(training).save(model_path)
    predictions = classifiers.score_sense(WordModel.load(spark, model_path), held_out)
    return predictions.select("post_id", "label", "score", "predicted")


def category_from_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of held-out posts from context words, excluding the drink term."""
    examples = classifiers.context_examples(*load_posts_and_lexicon(spark, data_dir))
    predictions = classifiers.predict_category(*split_holdout(examples, "post_id"))
    return predictions.select("post_id", "label", "predicted")


def offset_from_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time zone of held-out authors and of authors who never report one."""
    authors = time_zones.aggregate_author_activity(read_table(spark, data_dir, "posts"))
    training, held_out = split_holdout(authors.filter("label IS NOT NULL"), "user_id")
    predictions = time_zones.predict_zones(
        training, held_out.union(authors.filter("label IS NULL"))
    )
    return predictions.select("user_id", "label", "predicted")


def author_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments by preference and write each segment's size and mean."""
    preferences = segments.compute_author_preferences(
        *load_posts_and_lexicon(spark, data_dir), min_mentions=3
    )
    assignments, summaries = segments.cluster_authors(preferences, segments=5)
    write_table(summaries, make_scratch_path(spark, "taste-segments"))
    return assignments


def daily_mentions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's daily mentions per language and category from the preceding months."""
    return forecast_mentions(
        build_daily_cube(*load_posts_and_lexicon(spark, data_dir)), CUTOFF, days=31
    )


def drink_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three drinks each author has not mentioned, from posts received before December."""
    posts, lexicon = load_posts_and_lexicon(spark, data_dir)
    return recommend_drinks(posts.filter(F.col("received_at") < CUTOFF), lexicon, top=3)


def similar_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top ten out-of-lexicon words per language and category by vector similarity."""
    return suggest_terms(*load_posts_and_lexicon(spark, data_dir), top=10)


def drink_talk_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from each language's drink posts, with each topic's share per category."""
    return extract_topics(*load_posts_and_lexicon(spark, data_dir))
