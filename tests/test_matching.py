from collections import Counter

import pytest
from pyspark.sql import functions as F

from siptally.functions.text import word_tokens
from siptally.lexicon import Lexicon
from siptally.operators import joins, matching
from siptally.operators.posts import filter_lexicon_languages, with_words
from siptally.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    matched_rows,
    make_post,
    make_posts_df,
    collect_rows,
    table_rows,
)


@pytest.fixture(
    params=[(1000, 10**6), (0, 10**6), (0, 0)], ids=["inline", "broadcast", "joined"]
)
def inputs(request, spark, awkward_dir, monkeypatch):
    """Return the edge-case posts and their lexicon, parametrized over each lookup strategy."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    terms_df = read_table(spark, awkward_dir, "drink_terms")
    return read_table(spark, awkward_dir, "posts"), Lexicon(terms_df, *request.param)


def test_tag_mentions_tags_every_row_in_token_order(inputs, awkward_dir):
    expected = [
        (r["post_id"], [c for c, _ in r["mentions"]]) for r in matched_rows(awkward_dir)
    ]
    assert_rows(matching.tag_mentions(*inputs).select("post_id", "mentions"), expected)


def test_match_terms_returns_one_row_per_mention(inputs, awkward_dir):
    expected = [
        (r["post_id"], *mention)
        for r in matched_rows(awkward_dir)
        for mention in r["mentions"]
    ]
    assert_rows(
        matching.match_terms(*inputs).select("post_id", "drink_type", "term"), expected
    )


def test_tokens_are_split_into_terms_and_unlisted_words(inputs, awkward_dir):
    expected_terms, expected_unlisted = [], []
    for row in matched_rows(awkward_dir):
        terms = {term for _, term in row["mentions"]}
        expected_terms += [
            (row["post_id"], token) for token in row["tokens"] if token in terms
        ]
        expected_unlisted += [
            (row["post_id"], word) for word in set(row["tokens"]) - terms - {""}
        ]
    assert_rows(matching.find_terms(*inputs).select("post_id", "term"), expected_terms)
    words_df = matching.with_unlisted_words(*inputs).select(
        "post_id", F.explode("unlisted_words")
    )
    assert_rows(words_df, expected_unlisted)


def test_language_filter_uses_exact_match(inputs, awkward_dir):
    languages = {entry["lang"] for entry in table_rows(awkward_dir, "drink_terms")}
    expected = [
        (row["post_id"],)
        for row in matched_rows(awkward_dir)
        if row["lang"] in languages
    ]
    assert_rows(filter_lexicon_languages(*inputs).select("post_id"), expected)


def test_empty_lexicon_matches_nothing(spark):
    posts_df = make_posts_df(spark, [make_post(1, "tea")])
    empty_lexicon = Lexicon.from_rows(spark, [])
    assert collect_rows(
        matching.tag_mentions(posts_df, empty_lexicon).select("mentions")
    ) == [([],)]
    assert matching.match_terms(posts_df, empty_lexicon).isEmpty()


def test_count_terms_returns_occurrence_and_post_counts(inputs, awkward_dir):
    occurrences, post_counts = Counter(), Counter()
    for row in matched_rows(awkward_dir):
        terms = {term for _, term in row["mentions"]}
        occurrences.update(
            (row["lang"], token) for token in row["tokens"] if token in terms
        )
        post_counts.update((row["lang"], term) for term in terms)
    expected = [(*key, count, post_counts[key]) for key, count in occurrences.items()]
    assert_rows(matching.count_terms(*inputs), expected)


def test_duplicate_lexicon_rows_produce_duplicate_matches(spark, inputs):
    duplicated_lexicon = inputs[1].derive(lambda df: df.union(df))
    posts_df = make_posts_df(spark, [make_post(1, "tea"), make_post(2, "tea")])
    assert matching.match_terms(posts_df, duplicated_lexicon).count() == 4
    assert matching.tag_mentions(posts_df, duplicated_lexicon).first().mentions == [
        "tea",
        "tea",
    ]


def test_tag_mentions_accepts_pretokenized_posts(spark, lexicon):
    posts_df = make_posts_df(spark, [make_post(1, "#tea, coffee!")]).withColumn(
        "words", word_tokens("text")
    )
    assert matching.tag_mentions(posts_df, lexicon).first().mentions == [
        "tea",
        "coffee",
    ]


def test_attach_lexicon_adds_dictionary_for_post_language(spark, inputs):
    posts_df = make_posts_df(spark, [make_post(1, "", "it"), make_post(2, "", "ja")])
    result_df = matching.attach_lexicon(posts_df, inputs[1]).select(
        "post_id", "dictionary"
    )
    assert_rows(result_df, [(1, {"latte": ["coffee", "healthy drink"]}), (2, None)])


def test_sql_function_counts_match_reference(spark, inputs, awkward_dir):
    matching.register_matcher(spark, inputs[1], "f")
    posts_df = with_words(inputs[0])
    counts = dict(
        spark.sql(
            "SELECT post_id, f(words, lang) FROM {posts}", posts=posts_df
        ).collect()
    )
    rows = matched_rows(awkward_dir)
    assert counts == {
        row["post_id"]: Counter(c for c, _ in row["mentions"]) for row in rows
    }


def test_register_matcher_rejects_invalid_function_name(spark, lexicon):
    with pytest.raises(ValueError, match="function name"):
        matching.register_matcher(spark, lexicon, "f(); --")
