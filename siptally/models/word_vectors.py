"""Word vectors from each language's posts, used to suggest new lexicon terms.

A word's vector holds its positive pointwise mutual information (PPMI) with each context word (Levy,
Goldberg and Dagan, "Improving distributional similarity with lessons learned from word
embeddings", 2015). The vectors are a sparse table built from co-occurrence counts, so no vocabulary
or model has to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.text import strip_urls_and_handles, word_tokens
from siptally.lexicon import Lexicon
from siptally.operators.cube import sum_counts
from siptally.operators.joins import hot_keys, lookup_join, salted_join
from siptally.operators.matching import explode_tokens
from siptally.operators.ordering import top_ranked
from siptally.operators.posts import filter_lexicon_languages
from siptally.sources.scratch import materialize, materialize_with_metrics

_CATEGORY_KEYS = ["lang", "drink_type"]


def _count_cooccurrences(posts: DataFrame, window: int) -> DataFrame:
    """Count how often each ``word`` occurs within ``window`` tokens of a ``context`` word."""
    words = word_tokens(strip_urls_and_handles("text"))
    texts = posts.select("lang", "text").distinct().withColumn("words", words)
    unordered_pairs = (
        explode_tokens(texts)
        .withColumn("other", F.expr(f"explode(slice(words, position + 1, {window:d}))"))
        .filter("term != other")
        .groupBy(
            "lang",
            F.expr("least(term, other) AS a"),
            F.expr("greatest(term, other) AS b"),
        )
        .count()
    )
    symmetric_pairs = "stack(2, a, b, b, a) AS (word, context)"
    return materialize(unordered_pairs, "word-pairs").selectExpr(
        "lang", symmetric_pairs, "count"
    )


def build_word_vectors(posts: DataFrame, window: int = 5) -> DataFrame:
    """Build sparse PPMI vectors as rows of ``lang``, ``word``, ``context`` and ``weight``.

    Texts are deduplicated so that copies and templates do not inflate counts. Add-one smoothing
    is applied to both observed and expected counts. This avoids overweighting rare words, while
    any pair observed more often than expected keeps a positive weight, even if it occurs only once.
    """
    pairs = _count_cooccurrences(posts, window)
    # Stop words pair with every word, causing skew. Pairs are symmetric, so both joins share hot keys.
    (skewed_keys,) = pairs.agg(hot_keys("lang", "word")).first()
    word_totals = materialize(sum_counts(pairs, ["lang", "word"], "total"), "words")
    language_totals = word_totals.groupBy("lang").agg(
        F.expr("sum(total) AS language_total")
    )
    context_probs = lookup_join(word_totals, language_totals, ["lang"]).selectExpr(
        "lang", "word AS context", "total / language_total AS chance"
    )
    pairs_with_probs = salted_join(
        pairs, context_probs, ["lang", "context"], skewed_keys
    )
    return (
        salted_join(pairs_with_probs, word_totals, ["lang", "word"], skewed_keys)
        .selectExpr(
            "lang",
            "word",
            "context",
            "ln((count + 1) / (total * chance + 1)) AS weight",
        )
        .filter("weight > 0")
    )


def _build_category_vectors(vectors: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the L2-normalized sum of each category's term vectors in column ``pull``."""
    sums = (
        vectors.join(terms, ["lang", "word"])
        .groupBy(*_CATEGORY_KEYS, "context")
        .agg(F.expr("sum(weight) AS pull"))
    )
    norms = sums.groupBy(*_CATEGORY_KEYS).agg(
        F.expr("sqrt(sum(pull * pull)) AS length")
    )
    return sums.join(norms, _CATEGORY_KEYS).selectExpr(
        *_CATEGORY_KEYS, "context", "pull / length AS pull"
    )


def suggest_terms(posts: DataFrame, lexicon: Lexicon, top: int = 10) -> DataFrame:
    """Return the ``top`` non-lexicon words per language and category, by cosine similarity."""
    vectors = build_word_vectors(filter_lexicon_languages(posts, lexicon))
    vectors, (skewed_keys,) = materialize_with_metrics(
        vectors, "word-vectors", hot_keys("lang", "context")
    )
    terms = lexicon.entries.withColumnRenamed("term", "word")
    category_vectors = materialize(
        _build_category_vectors(vectors, terms), "category-vectors"
    )
    candidate_norms = (
        vectors.groupBy("lang", "word")
        .agg(F.expr("sqrt(sum(weight * weight)) AS length"))
        .join(terms, ["lang", "word"], "left_anti")
    )
    similarities = (
        salted_join(vectors, category_vectors, ["lang", "context"], skewed_keys)
        .groupBy(*_CATEGORY_KEYS, "word")
        .agg(F.expr("sum(weight * pull) AS product"))
        .join(candidate_norms, ["lang", "word"])
        .selectExpr(*_CATEGORY_KEYS, "word", "product / length AS similarity")
    )
    return top_ranked(similarities, _CATEGORY_KEYS, [F.desc("similarity"), "word"], top)
