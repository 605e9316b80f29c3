"""Test cube aggregation against hand-computed results for a few synthetic posts."""

from datetime import datetime

import pytest

from siptally.lexicon import (
    BILINGUAL,
    FULL,
    PUBLISHED,
    bilingual_lexicon,
    multilingual_lexicon,
)
from siptally.operators import cube, shares, totals
from siptally.plans.inputs import load_posts_and_lexicon
from tests.helpers import assert_rows, make_post, make_posts_df, collect_rows


def make_timestamp(hour, minute=0):
    return datetime(2014, 10, 1, hour, minute)


@pytest.fixture(scope="module")
def posts(spark):
    return make_posts_df(
        spark,
        [
            make_post(1, "Coffee coffee TEA", "en", make_timestamp(8), 0),
            make_post(2, "coffee! #coffee tea,", "en", make_timestamp(8), 0),
            make_post(3, "un latte", "it", make_timestamp(23), 3600),
            make_post(4, "beer and wine", "en", make_timestamp(1), -18000),
            make_post(5, "hot chocolate", "en", make_timestamp(12), 19800),
            make_post(6, "CAFÉ con leche", "es", make_timestamp(2, 45), -12600),
            make_post(7, "tea", "en", make_timestamp(8), None),
            make_post(8, "coffee", "ja", make_timestamp(8), 32400),
            make_post(9, None, None),
            make_post(10, "ЧАЙ виски", "ru", make_timestamp(5), 10800),
            make_post(11, "milk\nsoda  cola ", "en", make_timestamp(12, 45), 19800),
            make_post(12, "", "de", make_timestamp(8), 0),
        ],
    )


@pytest.fixture(scope="module")
def published(spark, posts):
    return cube.mention_cube(posts, multilingual_lexicon(spark), PUBLISHED)


def test_excluded_categories_are_filtered_before_counting_volume(
    spark, posts, published
):
    full_df = cube.mention_cube(posts, multilingual_lexicon(spark), FULL)
    assert published.count() == 13
    assert collect_rows(totals.overall_mention_rate(published)) == [(10, 14, 10 / 14)]
    assert collect_rows(totals.overall_mention_rate(full_df)) == [(12, 15, 12 / 15)]


def test_language_shares_include_posts_with_null_offset(published):
    expected = [
        ("en", "coffee", 2, 8, 0.25),
        ("en", "tea", 2, 8, 0.25),
        ("en", "soft drink", 1, 8, 0.125),
        ("es", "coffee", 1, 2, 0.5),
        ("es", "healthy drink", 1, 2, 0.5),
        ("it", "coffee", 1, 2, 0.5),
        ("it", "healthy drink", 1, 2, 0.5),
        ("ru", "tea", 1, 1, 1.0),
    ]
    assert_rows(shares.language_category_share(published), expected)


def test_hour_shares_exclude_posts_with_null_offset(published):
    assert_rows(
        totals.sum_volume_by_hour(published),
        [(0, 2), (8, 6), (17, 2), (20, 1), (22, 2)],
    )
    expected = [
        ("coffee", 0, 1, 2, 0.5),
        ("healthy drink", 0, 1, 2, 0.5),
        ("coffee", 8, 2, 6, 1 / 3),
        ("tea", 8, 2, 6, 1 / 3),
        ("soft drink", 17, 1, 2, 0.5),
        ("coffee", 22, 1, 2, 0.5),
        ("healthy drink", 22, 1, 2, 0.5),
    ]
    assert_rows(shares.hour_category_share(published), expected)


def test_bilingual_cube_contains_only_mentions_with_offset(spark, posts):
    expected = [
        ("coffee", "en", 0, "08", 2),
        ("tea", "en", 0, "08", 1),
        ("alcohol", "en", -18000, "01", 2),
        ("healthyDrink", "en", 19800, "12", 1),
        ("softDrink", "en", 19800, "12", 1),
        ("coffee", "es", -12600, "02", 1),
        ("healthyDrink", "es", -12600, "02", 1),
    ]
    assert_rows(cube.build_matched_cube(posts, bilingual_lexicon(spark)), expected)
    assert_rows(cube.mention_cube(posts, bilingual_lexicon(spark), BILINGUAL), expected)


def test_shares_are_unchanged_when_baseline_is_same_cube(published):
    language_share_df = shares.compute_language_share_with_baseline(
        published, published
    ).drop("lang_num")
    assert_rows(
        language_share_df, collect_rows(shares.language_category_share(published))
    )
    hour_share_df = shares.compute_hour_share_with_baseline(published, published)
    assert_rows(hour_share_df, collect_rows(shares.hour_category_share(published)))


def test_preserves_counts_for_language_missing_from_baseline(published):
    rates_df = shares.compute_language_share_with_baseline(
        published, published.filter("lang = 'en'")
    )
    assert collect_rows(rates_df.filter("lang = 'ru'")) == [
        ("ru", "tea", 1, None, None, None)
    ]


def test_merged_partial_cubes_equal_full_cube(spark, awkward_dir):
    posts_df, lexicon = load_posts_and_lexicon(spark, awkward_dir)
    a, b, c = (
        cube.mention_cube(
            posts_df.filter(f"pmod(post_id, 3) = {bucket}").repartition(bucket + 1),
            lexicon,
        )
        for bucket in range(3)
    )
    expected = collect_rows(cube.mention_cube(posts_df, lexicon))
    assert_rows(cube.merge_cubes(a, b, c), expected)
    assert_rows(
        cube.merge_cubes(c.select(*reversed(c.columns)), cube.merge_cubes(b, a)),
        expected,
    )
