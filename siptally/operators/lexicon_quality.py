"""Measure lexicon coverage and find missed matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.functions.text import fold_accents, word_tokens
from siptally.lexicon import ENTRY, Lexicon
from siptally.operators.joins import broadcast_if_small, lookup_join
from siptally.operators.matching import count_terms, explode_tokens, find_terms
from siptally.operators.posts import filter_lexicon_languages, with_non_null_column
from siptally.sources.scratch import materialize


def lexicon_coverage(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count mentions, distinct posts and authors per entry, with its ``share`` of the category."""
    usage = (
        find_terms(posts, lexicon)
        .groupBy("lang", "term")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count(DISTINCT post_id) AS posts"),
            F.expr("count(DISTINCT user_id) AS authors"),
        )
    )
    share_expr = "try_divide(mentions, sum(mentions) OVER (PARTITION BY lang, drink_type)) AS share"
    entry_counts = lexicon.entries.join(usage, ["lang", "term"], "left").fillna(0)
    return entry_counts.selectExpr(*ENTRY, "mentions", "posts", "authors", share_expr)


def _count_words(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count occurrences of each ``word`` per lexicon language."""
    tokens = explode_tokens(filter_lexicon_languages(posts, lexicon))
    return tokens.groupBy("lang", F.expr("term AS word")).count()


def compare_tokenizer_recall(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count mentions per language and category under three increasingly lenient tokenizers.

    ``strict_mentions`` splits on spaces, ``word_mentions`` on anything but letters, marks and
    numbers, and ``folded_mentions`` also ignores accents.
    """
    spellings = (
        lexicon.rows.withColumn("folded", fold_accents("term"))
        .groupBy("lang", "drink_type", "folded")
        .agg(F.expr("collect_list(term) AS terms"))
    )
    spellings = materialize(spellings, "spellings")
    # Words never contain spaces, so splitting distinct tokens is equivalent to splitting the texts.
    parts = F.posexplode(F.array_prepend(word_tokens("word"), F.col("word"))).alias(
        "part", "form"
    )
    forms = _count_words(posts, lexicon).select("lang", "count", parts)
    folded_forms = with_non_null_column(forms, "folded", fold_accents("form"))
    counts = (
        lookup_join(folded_forms, spellings, ["lang", "folded"])
        .withColumn(
            "exact", F.expr("count * (size(terms) - size(array_remove(terms, form)))")
        )
        .groupBy("lang", "drink_type")
        .agg(
            F.expr("sum(if(part = 0, exact, 0)) AS strict_mentions"),
            F.expr("sum(if(part > 0, exact, 0)) AS word_mentions"),
            F.expr("sum(if(part > 0, count, 0)) AS folded_mentions"),
        )
    )
    categories = spellings.select("lang", "drink_type").distinct()
    return categories.join(counts, ["lang", "drink_type"], "left").fillna(0)


def _build_deletion_keys(column: str) -> Column:
    """Explode a word into join keys: the word itself and each single-character deletion."""
    delete_char = f"i -> overlay({column}, '', i, 1)"
    return F.expr(
        f"explode(array_distinct(transform(sequence(1, length({column}) + 1), {delete_char})))"
    )


def find_misspelling_candidates(
    posts: DataFrame, lexicon: Lexicon, min_length: int = 5
) -> DataFrame:
    """Find non-lexicon words one edit away from a term of at least ``min_length`` characters.

    Uses symmetric deletion: words within one edit match after deleting at most one character from
    each. Joining the vocabulary on those variants finds every candidate without a cross join.
    """
    terms = lexicon.entries.select("lang", "term").distinct()
    max_length = terms.selectExpr("max(length(term))").scalar()
    words = _count_words(posts, lexicon).filter(
        F.length("word").between(min_length - 1, max_length + 1)
    )
    targets = terms.filter(F.length("term") >= min_length)
    targets = broadcast_if_small(
        targets.withColumn("key", _build_deletion_keys("term"))
    )
    fuzzy_matches = (
        words.withColumn("key", _build_deletion_keys("word"))
        .join(targets, ["lang", "key"])
        .filter("levenshtein(word, term) <= 1")
        .select("lang", "term", "word", "count")
        .distinct()
    )
    term_count_expr = (
        "sum(if(word = term, count, 0)) OVER (PARTITION BY lang, term) AS term_count"
    )
    return (
        fuzzy_matches.selectExpr("*", term_count_expr)
        .filter(F.rlike("word", F.lit(r"\A\p{L}+\z")))
        .join(terms.withColumnRenamed("term", "word"), ["lang", "word"], "left_anti")
        .selectExpr(
            "lang",
            "term",
            "word AS candidate",
            "count AS candidate_count",
            "term_count",
        )
    )


def find_cross_language_terms(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count occurrences of lexicon terms that are not listed under the post's language."""
    wildcard_lang = F.lit("*")
    pooled_lexicon = lexicon.recode(lang=wildcard_lang)
    relabelled = posts.selectExpr("lang AS post_lang", "text").withColumn(
        "lang", wildcard_lang
    )
    return (
        count_terms(relabelled, pooled_lexicon, by="post_lang")
        .withColumnRenamed("post_lang", "lang")
        .join(lexicon.rows, ["lang", "term"], "left_anti")
        .join(pooled_lexicon.rows.drop("lang"), "term")
        .select("lang", "term", "drink_type", "occurrences", "posts")
    )
