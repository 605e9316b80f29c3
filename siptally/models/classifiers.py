"""Post classifiers for word sense (whether a post refers to a drink) and drink category.

Both are bag-of-words logistic regressions. Tokens are prefixed with the language, so one model
serves all languages. Feature hashing lets every word contribute without storing a vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.functions.text import word_tokens
from siptally.lexicon import Lexicon
from siptally.models.regression import WordModel, fit_word_model
from siptally.operators.hand_checks import compute_majority_labels
from siptally.operators.matching import find_single_category_posts, with_unlisted_words
from siptally.operators.posts import deduplicate_posts, join_post_columns
from siptally.sources.scratch import materialize

# Use roughly four hash buckets per example, clamped to these powers of two.
MIN_HASH_BITS, MAX_HASH_BITS = 12, 21
ITERATIONS = 20

# L2 regularization strength: the precision of the Gaussian prior on each word's weight.
_PENALTY = 2.0


def _with_tokens(posts: DataFrame, words: Column) -> DataFrame:
    """Add ``tokens``: a language token, plus each of ``words`` prefixed with the language."""
    tokens_sql = "transform(array_prepend(nvl(tokens, array()), ''), w -> nvl(lang, '') || ' ' || w)"
    return posts.withColumn("tokens", words).withColumn("tokens", F.expr(tokens_sql))


def _fit(examples: DataFrame, class_counts: list[int]) -> WordModel:
    """Fit a model that predicts the class index ``target`` from ``tokens``."""
    hash_bits = min(
        max(sum(class_counts).bit_length() + 2, MIN_HASH_BITS), MAX_HASH_BITS
    )
    return fit_word_model(examples, class_counts, 2**hash_bits, _PENALTY, ITERATIONS)


def sense_examples(posts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row per manually reviewed post, with its majority ``label``."""
    labels = materialize(compute_majority_labels(verdicts), "labels")
    return materialize(
        join_post_columns(labels, posts, "lang", "text"), "sense-examples"
    )


def train_sense_model(examples: DataFrame) -> WordModel:
    """Train the drink sense classifier on ``text``, ``lang`` and a boolean ``label``."""
    tokenized = _with_tokens(examples, word_tokens("text"))
    train_df = tokenized.selectExpr("lang", "tokens", "int(label) AS target")
    class_counts = train_df.selectExpr(
        "count_if(target = 0)", "count_if(target = 1)"
    ).first()
    # Apply add-one smoothing to the base rate, which also allows training when a class is missing.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "''", "array(' ')", "int(id)"
    )
    return _fit(train_df.union(prior), [count + 1 for count in class_counts])


def score_sense(model: WordModel, posts: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a post refers to a drink, and the ``predicted`` label."""
    return (
        model.with_margins(_with_tokens(posts, word_tokens("text")))
        .select(*posts.columns, F.expr("1 / (1 + exp(-margins[1])) AS score"))
        .withColumn("predicted", F.expr("score >= 0.5"))
    )


def context_examples(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return single-category posts with their ``unlisted_words`` and the category as ``label``."""
    contexts = with_unlisted_words(find_single_category_posts(posts, lexicon), lexicon)
    examples = deduplicate_posts(contexts, "lang", "drink_type", "unlisted_words")
    return materialize(examples.withColumnRenamed("drink_type", "label"), "contexts")


def predict_category(examples: DataFrame, posts: DataFrame) -> DataFrame:
    """Train a classifier on ``examples`` and add the ``predicted`` category to ``posts``.

    Only ``lang`` and ``unlisted_words`` are used, so the model also applies to posts that mention
    no listed drink. The prediction is null if there are no examples.
    """
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return posts.withColumn(
            "predicted", F.lit(min(class_counts, default=None)).cast("string")
        )
    labels = F.lit(sorted(class_counts))
    words = F.col("unlisted_words")
    target = F.array_position(labels, F.col("label")) - 1
    train_df = _with_tokens(examples, words).withColumn("target", target)
    model = _fit(train_df, [class_counts[label] for label in sorted(class_counts)])
    predicted = F.get(
        labels, F.expr("int(array_position(margins, array_max(margins))) - 1")
    )
    scored = model.with_margins(_with_tokens(posts, words))
    return scored.select(*posts.columns, predicted.alias("predicted"))
