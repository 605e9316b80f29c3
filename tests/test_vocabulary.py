from collections import Counter, defaultdict

from siptally.operators.vocabulary import bootstrap_lexicon
from siptally.plans.catalog import QUERIES
from tests.helpers import (
    assert_rows,
    get_distinct_matched_posts,
    make_post,
    make_posts_df,
    table_rows,
)


def test_bootstrap_matches_python_reference(spark, data_dir):
    term_categories = defaultdict(set)
    for entry in table_rows(data_dir, "drink_terms"):
        term_categories[entry["lang"], entry["term"]].add(entry["drink_type"])
    token_sets = [
        {(post["lang"], token) for token in post["tokens"] if token}
        for post in get_distinct_matched_posts(data_dir)
    ]
    post_counts = Counter(token for tokens in token_sets for token in tokens)

    expected = []
    for iteration in (1, 2, 3):
        cooccurrences = Counter()
        for tokens in token_sets:
            categories = {
                category
                for token in tokens
                for category in term_categories.get(token, ())
            }
            cooccurrences.update(
                (token, c)
                for token in tokens - term_categories.keys()
                for c in categories
            )
        for ((lang, term), category), count in cooccurrences.items():
            if count >= 5 and 2 * count > post_counts[lang, term]:
                term_categories[lang, term].add(category)
                expected.append(
                    (lang, category, term, iteration, post_counts[lang, term], count)
                )

    assert expected
    assert_rows(QUERIES["lexicon_bootstrap"](spark, data_dir), expected)


def test_bootstrap_expands_iteratively_and_requires_strict_majority(spark, lexicon):
    texts = (
        ["tea a"] * 8
        + ["a b"] * 7
        + ["b c"] * 6
        + ["c d"] * 5
        + ["tea half", "half"] * 5
    )
    posts = make_posts_df(
        spark, [make_post(post_id, text) for post_id, text in enumerate(texts)]
    )
    added_terms = bootstrap_lexicon(posts, lexicon).select(
        "term", "added_in", "posts", "matched"
    )
    assert_rows(added_terms, [("a", 1, 15, 8), ("b", 2, 13, 7), ("c", 3, 11, 6)])
