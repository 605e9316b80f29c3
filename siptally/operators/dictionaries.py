"""Match large user-supplied dictionaries (``dict_name``, ``lang``, ``category``, ``term``).

Any number of dictionaries can be matched in one pass over the posts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siptally.functions.text import phrase_words
from siptally.lexicon import Lexicon
from siptally.operators.cube import sum_counts
from siptally.operators.joins import lookup_join
from siptally.operators.matching import explode_tokens, tag_mentions
from siptally.operators.posts import filter_lexicon_languages
from siptally.operators.shares import compute_category_share
from siptally.sources.scratch import materialize


def with_rejection_reason(terms: DataFrame) -> DataFrame:
    """Add ``reason``: why a row is not a valid single-word entry, or null if it is valid."""
    reason_expr = """
        CASE
            WHEN nvl(lang, '') = '' THEN 'no_lang'
            WHEN nvl(category, '') = '' THEN 'no_category'
            WHEN nvl(trim(term), '') = '' THEN 'no_term'
            WHEN contains(trim(term), ' ') THEN 'several_words'
        END
    """
    return terms.withColumn("reason", F.expr(reason_expr))


def clean_entries(terms: DataFrame) -> DataFrame:
    """Return the valid single-word entries, trimmed, lowercased and deduplicated."""
    valid = with_rejection_reason(terms).filter("reason IS NULL")
    return valid.selectExpr(
        "dict_name", "lang", "category", "lower(trim(term)) term"
    ).distinct()


def build_dictionary_cube(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Count mentions of cleaned ``entries`` per ``dict_name``, ``lang`` and ``category``.

    The null category counts posts with no match in that dictionary (total minus matched posts).
    All dictionaries are combined into one lexicon, so only partial counts are shuffled.
    """
    # Labels are "<hex dictionary name> <category>". Hex encoding keeps spaces out of the name.
    label = "concat(hex(dict_name), ' ', category) AS drink_type"
    entries = materialize(
        entries.selectExpr("dict_name", "lang", label, "term"), "dictionaries"
    )
    lexicon = Lexicon(entries)
    # Count a post once per mention, once per matched dictionary, and once under null for the total.
    dict_names = (
        "array_distinct(transform(mentions, label -> substring_index(label, ' ', 1)))"
    )
    counts = (
        tag_mentions(filter_lexicon_languages(posts, lexicon), lexicon)
        .selectExpr(
            "lang", f"explode(concat(mentions, {dict_names}, array(NULL))) AS key"
        )
        .groupBy("lang", "key")
        .count()
        .withColumn("dict_name", F.expr("string(unhex(substring_index(key, ' ', 1)))"))
        .selectExpr(
            "dict_name", "lang", "get(split(key, ' ', 2), 1) AS category", "count"
        )
    )
    counts = materialize(counts, "dictionary-counts")
    post_totals = counts.filter("dict_name IS NULL").drop("dict_name")
    signed_count = F.expr("if(category IS NULL, -count, count)")
    return (
        counts.filter("dict_name IS NOT NULL")
        .withColumn("count", signed_count)
        .unionByName(
            entries.select("dict_name", "lang").distinct().join(post_totals, "lang")
        )
        .transform(sum_counts, ["dict_name", "lang", "category"])
        .filter("count > 0")
    )


def compute_dictionary_share(posts: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute category shares per dictionary and language, using each dictionary's own volume."""
    cube = build_dictionary_cube(posts, entries).withColumnRenamed(
        "category", "drink_type"
    )
    shares = compute_category_share(cube, ["dict_name", "lang"])
    return shares.withColumnsRenamed({"drink_type": "category", "volume": "num"})


def count_phrase_mentions(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Count ``mentions`` and matching post rows (``posts``) for multi-word dictionary terms.

    Overlapping and nested mentions all count. Texts are matched on bigrams first, and n-grams are
    built only where a phrase starts with that bigram, so long phrases add no extra cost.
    """
    phrases = (
        terms.withColumn("words", phrase_words("term"))
        .filter("lang != '' AND category != '' AND size(words) > 1")
        .selectExpr(
            "dict_name", "lang", "category", "words", "array_join(words, ' ') AS phrase"
        )
    )
    prefixes = phrases.selectExpr(
        "lang", "words[0] term", "words[1] next", "size(words) length"
    )
    (max_length,) = prefixes.selectExpr("coalesce(max(length), 0)").first()
    bigrams = explode_tokens(
        posts.withColumn("words", phrase_words("text"))
    ).selectExpr(
        "post_id",
        "lang",
        "position",
        "term",
        "get(words, position) AS next",
        f"slice(words, position, {max_length}) AS ahead",
    )
    ngrams = (
        lookup_join(bigrams, prefixes.distinct(), ["lang", "term", "next"])
        .filter("length <= size(ahead)")
        .withColumn("phrase", F.expr("array_join(slice(ahead, 1, length), ' ')"))
        .select("post_id", "lang", "position", "phrase")
    )
    matches = lookup_join(
        ngrams, phrases.select("lang", "phrase"), ["lang", "phrase"], "left_semi"
    )
    # Duplicate rows of a post repeat its matches, so hits / distinct positions is its row count.
    counts = (
        matches.groupBy("lang", "phrase", "post_id")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("size(collect_set(position)) AS positions"),
        )
        .groupBy("lang", "phrase")
        .agg(
            F.expr("sum(hits) AS mentions"), F.expr("sum(hits DIV positions) AS posts")
        )
    )
    entry_keys = ["dict_name", "lang", "category", "phrase"]
    entry_counts = (
        phrases.select(*entry_keys).distinct().join(counts, ["lang", "phrase"])
    )
    return entry_counts.select(*entry_keys, "mentions", "posts")
