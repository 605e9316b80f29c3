"""Find out-of-lexicon words that co-occur with the terms of a category."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.lexicon import Lexicon
from siptally.operators.matching import tag_mentions
from siptally.operators.ordering import top_ranked
from siptally.operators.posts import deduplicate_posts, filter_lexicon_languages
from siptally.sources.scratch import materialize, materialize_with_metrics

# Sentinel added to every post so that its counts give the post totals. It never equals a token.
_ALL_POSTS_SENTINEL = " "


def _get_distinct_post_texts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return deduplicate_posts(filter_lexicon_languages(posts, lexicon), "lang", "text")


def _count_word_cooccurrences(
    texts: DataFrame, lexicon: Lexicon, min_posts: int, overall: bool
) -> DataFrame:
    """Count the posts in which each ``word`` co-occurs with each category, as ``together``.

    If ``overall`` is set, also count all posts containing the word, under a null category.
    """
    categories = F.array_distinct("mentions")
    if overall:
        categories = F.array_append(categories, None)
    words_expr = f"array_union(array('{_ALL_POSTS_SENTINEL}'), nvl(words, array()))"
    return (
        tag_mentions(texts, lexicon)
        .withColumn("drink_type", F.explode(categories))
        .withColumn("word", F.expr(f"explode({words_expr})"))
        .groupBy("lang", "word", "drink_type")
        .agg(F.expr("count(*) AS together"))
        .filter(f"word != '' AND together >= {min_posts:d}")
    )


def _get_candidate_word_counts(counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return category counts for out-of-lexicon words, with overall counts in ``word_posts``."""
    known_terms = lexicon.rows.selectExpr("lang", "term AS word").filter(
        f"word != '{_ALL_POSTS_SENTINEL}'"
    )
    return (
        counts.withColumn(
            "word_posts", F.expr("max(together) OVER (PARTITION BY lang, word)")
        )
        .filter("drink_type IS NOT NULL")
        .join(known_terms, ["lang", "word"], "left_anti")
    )


def find_context_words(
    posts: DataFrame, lexicon: Lexicon, top: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return the ``top`` out-of-lexicon words per language and category by co-occurrence rate.

    The rate is the fraction of posts containing the word that mention the category. ``lift``
    divides it by the category's base rate across all posts in the language.
    """
    counts = _count_word_cooccurrences(
        _get_distinct_post_texts(posts, lexicon), lexicon, min_posts, overall=True
    )
    candidates = _get_candidate_word_counts(counts, lexicon)
    is_total = f"word = '{_ALL_POSTS_SENTINEL}'"
    sort_cols = [
        F.desc(F.expr(is_total)),
        F.desc(F.expr("together / word_posts")),
        F.desc("together"),
    ]
    ranked = top_ranked(
        candidates, ["lang", "drink_type"], [*sort_cols, "word"], top + 1
    )
    base_rate = "first(together / word_posts) OVER (PARTITION BY lang, drink_type ORDER BY rank)"
    return ranked.selectExpr(
        "lang",
        "drink_type",
        "word",
        "together",
        "word_posts",
        f"together / word_posts / {base_rate} AS lift",
        "rank - 1 AS rank",
    ).filter(f"NOT {is_total}")


def bootstrap_lexicon(
    posts: DataFrame, lexicon: Lexicon, passes: int = 3, min_posts: int = 5
) -> DataFrame:
    """Iteratively expand a lexicon with co-occurring words and return the new entries.

    A word is added to a category if at least ``min_posts`` and more than half of the posts
    containing it mention that category. Words added in one pass are matched as terms in the next;
    ``added_in`` records the pass number.
    """
    if passes < 1:
        raise ValueError(f"at least one pass is needed, not {passes}")
    texts = materialize(
        _get_distinct_post_texts(posts, lexicon).drop("post_id"), "texts"
    )
    counts = materialize(
        _count_word_cooccurrences(texts, lexicon, min_posts, overall=True),
        "word-counts",
    )
    # Overall counts never change, so later passes only count words in matching posts.
    overall_counts = counts.filter("drink_type IS NULL")
    additions = []
    for pass_number in range(1, passes + 1):
        if additions:
            lexicon = lexicon.extend(additions[-1])
            counts = _count_word_cooccurrences(
                texts, lexicon, min_posts, overall=False
            ).union(overall_counts)
        qualifying_terms = (
            _get_candidate_word_counts(counts, lexicon)
            .filter(f"2 * together > word_posts AND word != '{_ALL_POSTS_SENTINEL}'")
            .selectExpr(
                "lang",
                "drink_type",
                "word AS term",
                f"{pass_number} AS added_in",
                "word_posts AS posts",
                "together AS matched",
            )
        )
        new_terms, (new_term_count,) = materialize_with_metrics(
            qualifying_terms, "added-terms", F.count("term")
        )
        additions.append(new_terms)
        if not new_term_count:
            break
    return reduce(DataFrame.union, additions)
