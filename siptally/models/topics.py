"""Topic modelling for posts that mention drinks.

Short posts have a single subject, so each language is modelled as a mixture of word distributions
with one topic per post (Nigam, McCallum, Thrun and Mitchell, "Text classification from labeled and
unlabeled documents using EM", 2000). All languages are fitted in the same passes over the posts.

Posts have four kinds of features: one per ``word``; ``post`` and ``length``, which are always
present and accumulate each topic's post and word counts; and one per mentioned ``category``, which
is counted but does not affect topic assignment. The model stores each feature's count per topic,
sharded by a 64-bit feature hash so that it scales to any vocabulary size. Each pass shuffles only
these counts; the posts stay in their blocks.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.functions.labels import post_categories
from siptally.functions.text import strip_urls_and_handles, word_tokens
from siptally.lexicon import Lexicon
from siptally.models.blocks import (
    Block,
    FeatureBlocks,
    feature_sums,
    log_softmax,
    row_sums,
)
from siptally.operators.joins import lookup_join
from siptally.operators.matching import find_posts_with_mentions, with_unlisted_words
from siptally.operators.ordering import top_ranked
from siptally.operators.posts import deduplicate_posts
from siptally.sources.scratch import materialize, materialize_with_metrics

_FEATURE_KEYS = ["lang", "kind", "name"]


def _build_documents(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each document's ``lang`` and its features (``kind``, ``name``, ``weight``) in ``held``.

    Posts with the same words, such as reposts, form one document but all count towards categories.
    Word weights are normalized by relative post length so that no single post dominates a topic.
    """
    deduplicated = deduplicate_posts(
        find_posts_with_mentions(posts, lexicon), "lang", "text", "mentions"
    )
    documents = (
        with_unlisted_words(
            deduplicated.withColumn(
                "words", word_tokens(strip_urls_and_handles("text"))
            ),
            lexicon,
        )
        .groupBy(
            "lang",
            post_categories("mentions").alias("categories"),
            F.sort_array("unlisted_words").alias("words"),
        )
        .agg(F.expr("count(*) AS posts"))
    )
    documents, (avg_length,) = materialize_with_metrics(
        documents, "wordings", F.avg(F.size("words") + 1)
    )
    word_weight = f"2 / (1 + size(words) / {avg_length or 1}D)"
    features = f"""concat(
        array(struct('post' AS kind, '' AS name, 1D AS weight)),
        array(struct('length' AS kind, '' AS name, size(words) * {word_weight} AS weight)),
        transform(categories, c -> struct('category' AS kind, c AS name, double(posts) AS weight)),
        transform(words, w -> struct('word' AS kind, w AS name, {word_weight} AS weight))
    )"""
    null_filled = documents.withColumn("words", F.expr("nvl(words, array())"))
    return null_filled.selectExpr("lang", f"{features} AS held")


def _encode_documents(documents: DataFrame, topics: range, seed: int) -> DataFrame:
    """Hash document features and add ``noise``, initial topic scores from seeded word hashes."""
    word_noise = f"if(f.kind = 'word', xxhash64(f.name, {{k}}, {seed:d}) / 2e19, 0)"
    return documents.select(
        "lang",
        F.expr("transform(held, f -> xxhash64(lang, f.kind, f.name)) AS features"),
        F.expr("transform(held, f -> f.kind = 'word') AS is_word"),
        F.expr("held.weight AS weights"),
        _build_topic_array(
            f"aggregate(held, 0D, (s, f) -> s + f.weight * {word_noise})", topics
        ).alias("noise"),
    )


def _compute_expected_counts(
    smoothing: float, block: Block, model: np.ndarray | None
) -> np.ndarray:
    """Return each feature's document frequency in ``block``, then its expected count per topic."""
    if model is None:
        scores = block.noise.reshape(len(block.starts), -1)
    else:
        scores = row_sums(
            block, _compute_log_odds(block, model, smoothing), block.weights
        )
    counts = feature_sums(block, np.exp(log_softmax(scores)), block.weights)
    return np.column_stack([np.bincount(block.columns), counts])


def _build_topic_array(template: str, topics: range) -> Column:
    return F.array(*(F.expr(template.format(k=k)) for k in topics))


def _compute_topic_shares(model: DataFrame, topics: range) -> DataFrame:
    """Return each topic's smoothed share of a language's posts as ``sizes``."""
    total = " + ".join(f"counts[{k}] + 1" for k in topics)
    shares = _build_topic_array(f"(counts[{{k}}] + 1) / ({total})", topics)
    return model.filter("kind = 'post'").select("lang", shares.alias("sizes"))


def _compute_log_odds(block: Block, model: np.ndarray, smoothing: float) -> np.ndarray:
    """Return each feature's contribution to the log odds of each topic.

    Word counts are discounted by one document so that a post does not reinforce its own assignment.
    """
    doc_freq, counts = model[:, :1], model[:, 1:]
    # Every document starts with the post and length features for its language.
    post_indices = block.columns[block.starts]
    length_indices = block.columns[block.starts + 1]
    length_index_by_feature = np.empty(len(model), int)
    is_word = np.empty(len(model), bool)
    length_index_by_feature[block.columns] = np.repeat(length_indices, block.sizes)
    is_word[block.columns] = block.is_word
    sizes = counts[length_index_by_feature] + 1
    ratios = (
        counts * (1 - 1 / doc_freq) / (sizes / sizes.sum(axis=1, keepdims=True))
        + smoothing
    )
    log_odds = np.log(
        ratios, out=np.zeros_like(ratios), where=is_word[:, None] & (ratios > 0)
    )
    log_odds[post_indices] = np.log(counts[post_indices] + 1)
    return log_odds


def extract_topics(
    posts: DataFrame,
    lexicon: Lexicon,
    topics: int = 6,
    iterations: int = 15,
    top_words: int = 8,
    smoothing: float = 6,
    seed: int = 0,
) -> DataFrame:
    """Fit the topic model and return one row per language, ``topic`` and category.

    ``words`` lists the topic's most distinctive non-lexicon words. ``posts`` is the expected number
    of the category's posts in the topic, and ``share`` is their fraction of the category total.
    ``smoothing`` is the pseudo-count that shrinks each word towards equal likelihood in all topics.
    """
    topic_ids = range(topics)
    documents = _build_documents(posts, lexicon)
    e_step = partial(_compute_expected_counts, smoothing)
    with FeatureBlocks(_encode_documents(documents, topic_ids, seed)) as blocks:
        shards = blocks.sums(e_step, None)
        for _ in range(0 if documents.isEmpty() else iterations):
            shards = blocks.sums(e_step, shards)
        counts = blocks.table(shards.mapValues(lambda shard: shard[:, 1:]), "counts")
    vocabulary = (
        documents.selectExpr("lang", "inline(held)").select(*_FEATURE_KEYS).distinct()
    )
    feature_counts = vocabulary.withColumn("feature", F.xxhash64(*_FEATURE_KEYS)).join(
        counts, "feature"
    )
    model = materialize(feature_counts.drop("feature"), "topics")
    with_shares = lookup_join(model, _compute_topic_shares(model, topic_ids), ["lang"])
    return _describe_topics(
        with_shares.selectExpr("*", "posexplode(counts) AS (topic, posts)"), top_words
    )


def _describe_topics(topic_counts: DataFrame, top_words: int) -> DataFrame:
    share = "try_divide(posts, aggregate(counts, 0D, (a, b) -> a + b))"
    shares = topic_counts.withColumn("share", F.expr(share))
    words = (
        shares.filter("kind = 'word'")
        .withColumn("telling", F.expr("posts * ln(share / sizes[topic])"))
        .transform(
            top_ranked, ["lang", "topic"], [F.desc("telling"), "name"], top_words
        )
        .groupBy("lang", "topic")
        .agg(F.expr("listagg(name, ' ') WITHIN GROUP (ORDER BY rank) AS words"))
    )
    return (
        shares.filter("kind = 'category'")
        .join(words, ["lang", "topic"], "left")
        .selectExpr("lang", "topic", "words", "name AS drink_type", "posts", "share")
    )
