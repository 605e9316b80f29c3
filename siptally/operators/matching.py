"""Match lexicon terms in posts.

The matchers take rows with ``lang`` and either ``text`` or pre-tokenized ``words``, and pass all
other columns through. The strategy depends on the size of the lexicon:

* An inline lexicon compiles to native expressions. A hash set filters out tokens that are not a
  term in any language, and only the remaining few are looked up by language.
* A broadcast lexicon is a hash table on every executor, which also avoids shuffling the posts.
* A larger lexicon is joined with narrow token rows, salting hot tokens to mitigate skew.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.functions.columns import sql_string
from siptally.functions.labels import post_category_counts
from siptally.lexicon import ENTRY, Lexicon
from siptally.operators.joins import lookup_join
from siptally.operators.posts import (
    filter_languages,
    filter_lexicon_languages,
    with_non_null_column,
    with_words,
)
from siptally.sources.scratch import materialize


def _dictionary_sql(lexicon: Lexicon) -> str:
    dictionaries = sql_string(json.dumps(lexicon.inline, ensure_ascii=False))
    return f"from_json({dictionaries}, 'map<string, map<string, array<string>>>')[lang]"


def _is_term_sql(lexicon: Lexicon, word_sql: str) -> str:
    terms = sorted(
        {term for dictionary in lexicon.inline.values() for term in dictionary}
    )
    return f"{word_sql} IN ({', '.join(map(sql_string, terms))})" if terms else "false"


def _mentions_sql(lexicon: Lexicon) -> str:
    dictionary = _dictionary_sql(lexicon)
    terms = f"filter(words, word -> {_is_term_sql(lexicon, 'word')})"
    categories = f"transform({terms}, word -> coalesce({dictionary}[word], array()))"
    return f"coalesce(flatten({categories}), array())"


def _broadcast_matcher(lexicon: Lexicon) -> Callable[..., Column]:
    """Build an Arrow UDF that looks up each distinct (language, token) pair once per batch.

    Spark map lookups are linear scans, and a join would require exploding posts into tokens.
    """
    broadcast = lexicon.shared

    @F.arrow_udf("array<string>")
    def match_mentions(words: pa.Array, langs: pa.Array) -> pa.Array:
        tokens, languages = (
            v.dictionary_encode("encode") for v in (words.flatten(), langs)
        )
        terms = tokens.dictionary.to_pylist()
        dictionaries = [
            broadcast.value.get(lang, {}) for lang in languages.dictionary.to_pylist()
        ]
        lengths = words.value_lengths().fill_null(0).to_numpy()
        lang_indices = np.repeat(languages.indices.to_numpy().astype(np.int64), lengths)
        pairs = pa.array(
            lang_indices * len(terms) + tokens.indices.to_numpy()
        ).dictionary_encode()
        unique_pairs = (
            divmod(pair, len(terms)) for pair in pairs.dictionary.to_numpy().tolist()
        )
        categories = [
            dictionaries[lang].get(terms[term], ()) for lang, term in unique_pairs
        ]
        matches = pa.array(categories, pa.list_(pa.string())).take(pairs.indices)
        post_offsets = matches.offsets.take(np.append(0, np.cumsum(lengths)))
        return pa.ListArray.from_arrays(post_offsets, matches.values)

    return match_mentions


def _join_tokens(posts: DataFrame, lexicon: Lexicon, how: str) -> DataFrame:
    tokens = explode_tokens(posts)
    return lookup_join(
        tokens, lexicon.rows, ["lang", "term"], how, lexicon.broadcast_limit
    )


def attach_lexicon(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``dictionary``, the map from term to categories for the post's language, or null."""
    if lexicon.inline is not None:
        return posts.withColumn("dictionary", F.expr(_dictionary_sql(lexicon)))
    dictionaries = (
        lexicon.rows.groupBy("lang", "term")
        .agg(F.expr("sort_array(collect_list(drink_type)) AS categories"))
        .groupBy("lang")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(term, categories))) AS dictionary"
            )
        )
    )
    joined = lookup_join(posts, dictionaries, ["lang"], "left", lexicon.broadcast_limit)
    return joined.select(*posts.columns, "dictionary")


def explode_tokens(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per token, with ``term`` and its 1-based ``position``."""
    # For a non-outer explode, Spark infers a filter on the array that tokenizes every text again.
    tokens = with_words(posts).selectExpr(
        "*", "posexplode_outer(words) AS (position, term)"
    )
    return tokens.filter("term IS NOT NULL").withColumn(
        "position", F.expr("position + 1")
    )


def _look_up_categories(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return tokens that are terms in any language, with ``categories`` for the post's language.

    ``categories`` is null if the term exists only in other languages.
    """
    tokens = explode_tokens(filter_languages(posts, lexicon.inline))
    candidates = attach_lexicon(tokens.filter(_is_term_sql(lexicon, "term")), lexicon)
    return candidates.withColumn("categories", F.expr("dictionary[term]")).drop(
        "dictionary"
    )


def match_terms(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per mention, with its ``position``, ``term`` and ``drink_type``."""
    if lexicon.inline is None:
        return _join_tokens(posts, lexicon, "inner")
    candidates = _look_up_categories(posts, lexicon)
    return candidates.withColumn("drink_type", F.explode("categories")).drop(
        "categories"
    )


def tag_mentions(
    posts: DataFrame, lexicon: Lexicon, output_col: str = "mentions"
) -> DataFrame:
    """Add ``output_col``, a possibly empty array with one category per mention, in text order.

    If the lexicon is not ``in_place``, streams must be tagged per micro-batch (see ``MatchingJob``).
    """
    posts = with_words(posts)
    if lexicon.inline is not None:
        return posts.withColumn(output_col, F.expr(_mentions_sql(lexicon)))
    if lexicon.in_place:
        return posts.withColumn(
            output_col, _broadcast_matcher(lexicon)("words", "lang")
        )
    return _tag_by_join(posts, lexicon, output_col)


def _tag_by_join(posts: DataFrame, lexicon: Lexicon, output_col: str) -> DataFrame:
    """Join tokens with the lexicon, then join the matches back on a 128-bit digest of the text.

    Unlike a generated row ID, the digest is deterministic across task retries.
    """
    digest = "struct(xxhash64(lang, words), xxhash64(size(words), words, lang))"
    keyed = posts.withColumn("digest", F.expr(digest))
    tokens = explode_tokens(keyed).select("digest", "lang", "position", "term")
    # Matches from identical texts are deduplicated, but duplicate lexicon rows must each count.
    entry_counts = lexicon.rows.groupBy(*ENTRY).agg(
        F.expr("CAST(count(*) AS int) AS times")
    )
    matches = lookup_join(
        tokens, entry_counts, ["lang", "term"], limit=lexicon.broadcast_limit
    )
    matches_sql = "sort_array(collect_set(struct(position, array_repeat(drink_type, times) AS labels)))"
    mentions = matches.groupBy("digest").agg(
        F.expr(f"flatten({matches_sql}.labels) AS found")
    )
    mentions = materialize(mentions, "tagged-texts")
    return lookup_join(
        keyed, mentions, ["digest"], "left", lexicon.broadcast_limit
    ).select(*posts.columns, F.expr("coalesce(found, array())").alias(output_col))


def _with_listed_words(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return tag_mentions(posts, lexicon.recode(drink_type=F.col("term")), "listed")


def with_unlisted_words(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``unlisted_words``: the distinct non-empty tokens not in the language's lexicon."""
    unlisted_sql = "array_except(array_remove(words, ''), listed) AS unlisted_words"
    return _with_listed_words(posts, lexicon).select(
        *posts.columns, F.expr(unlisted_sql)
    )


def filter_matched_posts(tagged: DataFrame) -> DataFrame:
    """Keep the tagged posts with at least one mention."""
    return with_non_null_column(
        tagged, "mentions", F.expr("if(size(mentions) > 0, mentions, NULL)")
    )


def find_posts_with_mentions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return posts that match at least one lexicon term, with their ``mentions``."""
    return filter_matched_posts(
        tag_mentions(filter_lexicon_languages(posts, lexicon), lexicon)
    )


def find_single_category_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return posts that mention exactly one category, with that ``drink_type``."""
    single_category = F.expr(
        "if(size(array_distinct(mentions)) = 1, mentions[0], NULL)"
    )
    tagged = tag_mentions(filter_lexicon_languages(posts, lexicon), lexicon)
    return with_non_null_column(tagged, "drink_type", single_category)


def explode_mentions(tagged: DataFrame) -> DataFrame:
    """Explode posts into one row per mention, each counting as one unit of volume.

    A post without mentions yields a single row with a null ``drink_type``.
    """
    return tagged.withColumn("drink_type", F.explode_outer("mentions")).drop("mentions")


def explode_category_counts(tagged: DataFrame) -> DataFrame:
    """Return one row per post and mentioned ``drink_type``, with its mention count ``n``."""
    counts = F.explode(post_category_counts("mentions")).alias("drink_type", "n")
    return tagged.select("*", counts).drop("mentions")


def find_terms(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per token that is a ``term`` in the post's language, ignoring categories."""
    if lexicon.inline is None:
        return _join_tokens(posts, lexicon, "left_semi")
    return (
        _look_up_categories(posts, lexicon)
        .filter("categories IS NOT NULL")
        .drop("categories")
    )


def count_terms(posts: DataFrame, lexicon: Lexicon, by: str = "lang") -> DataFrame:
    """Count ``occurrences`` and matching input rows (``posts``) per ``by`` and ``term``.

    Each row is counted at the term's first occurrence, which avoids shuffling individual rows.
    """
    if lexicon.in_place:
        matches = find_terms(posts, lexicon)
    else:
        matches = explode_tokens(
            _with_listed_words(posts, lexicon).selectExpr(by, "listed AS words")
        )
    return matches.groupBy(by, "term").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("count_if(position = array_position(words, term)) AS posts"),
    )


def count_entries(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count ``mentions`` and matching rows (``posts``) per lexicon entry, with 0 if unmatched."""
    counts = count_terms(posts, lexicon).withColumnRenamed("occurrences", "mentions")
    entry_counts = lexicon.entries.join(counts, ["lang", "term"], "left")
    return entry_counts.select(*ENTRY, "mentions", "posts").fillna(0)


def register_matcher(
    spark: SparkSession, lexicon: Lexicon, name: str = "find_drinks"
) -> None:
    """Register the SQL function ``name(words, lang)``, which maps categories to mention counts.

    The map is empty if nothing matches. The function is written in SQL, so Spark inlines it. For a
    non-inline lexicon it depends on a temporary function or view called ``<name>_lexicon``.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain SQL function name: {name!r}")
    helper_name = f"{name}_lexicon"
    if lexicon.inline is not None:
        body = _counts_sql(_mentions_sql(lexicon))
    elif lexicon.in_place:
        spark.udf.register(helper_name, _broadcast_matcher(lexicon))
        body = _counts_sql(f"{helper_name}(words, lang)")
    else:
        lexicon.rows.withColumnRenamed("lang", "term_lang").createOrReplaceTempView(
            helper_name
        )
        body = f"""coalesce((
            SELECT map_from_entries(collect_list(struct(drink_type, n))) FROM (
                SELECT drink_type, CAST(count(*) AS int) AS n
                FROM (SELECT lang AS term_lang, term FROM explode(words) AS tokens(term))
                JOIN {helper_name} USING (term_lang, term) GROUP BY drink_type
            )
        ), map())"""
    signature = f"{name}(words ARRAY<STRING>, lang STRING) RETURNS MAP<STRING, INT>"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _counts_sql(mentions_sql: str) -> str:
    return f"""aggregate(
        {mentions_sql},
        CAST(map() AS MAP<STRING, INT>),
        (counts, category) -> map_zip_with(
            counts, map(category, 1), (k, seen, added) -> zeroifnull(seen) + zeroifnull(added)
        )
    )"""
