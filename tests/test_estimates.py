"""Test sketches and samples against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from siptally.operators import estimates
from siptally.operators.hand_checks import sample_matches
from siptally.plans.catalog import QUERIES
from tests.helpers import (
    MORNING,
    assert_rows,
    get_distinct_matched_posts,
    matched_rows,
    make_post,
    make_posts_df,
    collect_rows,
    format_created_at,
    table_rows,
)


def within_five_percent(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return posts that exceed sketch capacity: 120,000 authors mention tea, half also cola."""
    return spark.range(120_000).selectExpr(
        "id AS user_id",
        "'en' AS lang",
        "concat('tea w', id, if(id % 2 = 0, ' cola', ''), if(id % 190 = 0, ' in', '')) AS text",
        f"'{format_created_at(MORNING)}' AS created_at",
    )


def test_audience_sizes(spark, data_dir):
    authors = defaultdict(list)
    for row in matched_rows(data_dir):
        if row["user_id"] is not None and row["time"]:
            for category, _ in row["mentions"]:
                for period in (f"{row['time']:%Y-%m}", "all"):
                    authors[row["lang"], category, period].append(row["user_id"])

    result = QUERIES["approx_audience_size"](spark, data_dir).collect()
    assert {row[:3]: row.mentions for row in result} == {
        k: len(v) for k, v in authors.items()
    }
    for row in result:
        exact = len(set(authors[row[:3]]))
        assert within_five_percent(row.authors, exact, exact)


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for row in matched_rows(data_dir):
        for category, _ in row["mentions"] if row["user_id"] is not None else ():
            audiences[category].add(row["user_id"])

    result = QUERIES["approx_audience_overlap"](spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in result:
        union_size = len(audiences[a] | audiences[b])
        assert within_five_percent(union_estimate, union_size, union_size)
        assert within_five_percent(
            intersection_estimate, len(audiences[a] & audiences[b]), union_size
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(crowd, lexicon):
    sketches_df = estimates.build_audience_sketches(crowd, lexicon)
    assert all(len(row.sketch) < 20_000 for row in sketches_df.collect())
    for row in estimates.estimate_audience_sizes(sketches_df).collect():
        assert within_five_percent(row.authors, row.mentions, row.mentions)
    overlap = estimates.estimate_audience_overlap(crowd, lexicon).first()
    assert within_five_percent(overlap.in_either, 120_000, 120_000)
    assert within_five_percent(overlap.in_both, 60_000, 120_000)


def test_frequent_tokens(spark, data_dir):
    terms = {
        (entry["lang"], entry["term"]) for entry in table_rows(data_dir, "drink_terms")
    }
    languages = {lang for lang, _ in terms}
    rows = [row for row in matched_rows(data_dir) if row["lang"] in languages]
    counts = Counter(
        (row["lang"], token) for row in rows for token in row["tokens"] if token
    )
    totals = Counter(lang for lang, _ in counts.elements())

    result = {
        row[:2]: row
        for row in QUERIES["approx_frequent_tokens"](spark, data_dir).collect()
    }
    assert {
        key for key, n in counts.items() if n >= 0.002 * totals[key[0]]
    } <= result.keys()
    for key, row in result.items():
        assert (row.total, row.is_term) == (totals[row.lang], key in terms)
        assert counts[key] >= 0.001 * row.total >= abs(row.estimate - counts[key])


def test_finds_token_near_threshold_in_large_vocabulary(crowd, lexicon):
    result = estimates.find_frequent_tokens(crowd, lexicon).collect()
    expected = {"tea": 120_000, "cola": 60_000, "in": 632}
    assert {row.token: row.estimate for row in result} == pytest.approx(
        expected, abs=300
    )


def test_follower_quantiles(spark, data_dir):
    followers = defaultdict(list)
    for row in matched_rows(data_dir):
        if row["user"] and row["user"]["followers_count"] is not None:
            for category in {category for category, _ in row["mentions"]}:
                followers[row["lang"], category].append(row["user"]["followers_count"])

    result = QUERIES["approx_follower_quantiles"](spark, data_dir).collect()
    assert {row[:2]: row.posts for row in result} == {
        k: len(v) for k, v in followers.items()
    }
    for row in result:
        values = followers[row[:2]]
        for q, quantile in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert quantile in values
            assert (
                sum(value < quantile for value in values) <= (q + 0.005) * row.posts + 1
            )
            assert (
                sum(value <= quantile for value in values)
                >= (q - 0.005) * row.posts - 1
            )


def test_sampled_totals_are_within_error_bounds(spark, sample_dir):
    totals, sum_of_squares = Counter(), Counter()
    for row in matched_rows(sample_dir):
        for category, n in Counter(category for category, _ in row["mentions"]).items():
            totals[category] += n
            sum_of_squares[category] += n * n

    result = QUERIES["sampled_mention_estimate"](spark, sample_dir).collect()
    assert {row.drink_type for row in result} == totals.keys()
    for category, estimate, std_error in result:
        true_std_error = math.sqrt(9 * sum_of_squares[category])
        assert abs(estimate - totals[category]) <= 4 * true_std_error
        assert true_std_error / 2 <= std_error <= 2 * true_std_error


def test_full_sample_returns_exact_totals(spark, lexicon):
    totals_df = estimates.estimate_totals_from_sample(
        make_posts_df(spark, [make_post(1, "tea tea")]), lexicon, one_in=1
    )
    zero_count_rows = [
        (category, 0, 0.0) for category in ("coffee", "soft drink", "healthy drink")
    ]
    assert_rows(totals_df, [("tea", 2, 0.0), ("alcohol", 0, 0.0), *zero_count_rows])


def test_review_sample_is_stratified_by_lexicon_entry(spark, data_dir):
    populations = defaultdict(set)
    for row in get_distinct_matched_posts(data_dir):
        for category, term in row["mentions"]:
            populations[row["lang"], category, term].add((row["post_id"], row["text"]))

    samples = defaultdict(list)
    for row in QUERIES["review_sample"](spark, data_dir).collect():
        samples[row[:3]].append(row)
    assert samples.keys() == populations.keys()
    for entry, sample in samples.items():
        size = min(20, len(populations[entry]))
        assert sorted(row.slot for row in sample) == list(range(1, size + 1))
        assert {row.population for row in sample} == {len(populations[entry])}
        assert (
            len({(row.post_id, row.text) for row in sample} & populations[entry])
            == size
        )


def test_sample_is_deterministic_per_seed_and_unbiased(spark, lexicon):
    multi_mention_posts = [make_post(post_id, "tea tea tea") for post_id in range(500)]
    posts_df = make_posts_df(
        spark,
        multi_mention_posts * 3
        + [make_post(post_id, "tea") for post_id in range(500, 1000)],
    )
    sample_df = sample_matches(posts_df, lexicon, size=200, seed=1)
    assert_rows(
        sample_matches(posts_df.repartition(7), lexicon, size=200, seed=1),
        collect_rows(sample_df),
    )
    assert set(
        collect_rows(sample_matches(posts_df, lexicon, size=200, seed=2))
    ) != set(collect_rows(sample_df))
    assert 75 <= sample_df.filter("post_id < 500").count() <= 125
