"""Evaluate models on held-out data against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from siptally.models import classifiers, time_zones
from siptally.models.forecast import forecast_mentions
from siptally.models.holdout import split_holdout
from siptally.models.topics import extract_topics
from siptally.models.word_vectors import suggest_terms, build_word_vectors
from siptally.plans.catalog import QUERIES
from siptally.sources.tables import create_local_table, read_table
from tests.helpers import (
    assert_rows,
    get_distinct_matched_posts,
    matched_rows,
    make_post,
    make_posts_df,
    collect_rows,
    table_rows,
)

DECEMBER = date(2014, 12, 1)
DAILY_SCHEMA = "lang string, drink_type string, day date, count bigint"

TOPIC_WORDS = {
    "coffee": "office alarm desk commute deadline meeting roast espresso mug early".split(),
    "tea": "garden scone kettle rain novel blanket honey lemon porch quiet".split(),
    "beer": "match pub friday grill league darts tap crowd goal cheers".split(),
}
SLANG = {"coffee": "joe", "tea": "cuppa", "beer": "suds"}


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def area_under_curve(rows):
    positive = np.array([row.score for row in rows if row.label])[:, None]
    negative = np.array([row.score for row in rows if not row.label])
    return np.mean((positive > negative) + 0.5 * (positive == negative))


@pytest.fixture(scope="module")
def themed_posts(spark):
    """Generate posts in which each drink's name or slang term co-occurs with its topic words."""
    rng = random.Random(4)
    posts = []
    for post_id in range(1500):
        drink = rng.choice(list(TOPIC_WORDS))
        words = [
            rng.choice([drink, drink, SLANG[drink]]),
            "the",
            *rng.sample(TOPIC_WORDS[drink], 3),
        ]
        posts.append(make_post(post_id, " ".join(rng.sample(words, len(words)))))
    return make_posts_df(spark, posts)


def test_sense_classifier_ranks_held_out_posts(spark, sample_dir):
    net_votes = Counter()
    annotations = {
        tuple(row.values()) for row in table_rows(sample_dir, "sense_labels")
    }
    for post_id, _, label in annotations:
        net_votes[post_id] += {True: 1, False: -1, None: 0}[label]
    holdout_ids = [
        row["post_id"]
        for row in get_distinct_matched_posts(sample_dir)
        if row["post_id"] % 5 == 0
    ]

    result = QUERIES["drink_sense_classifier"](spark, sample_dir).collect()
    labels = [
        (post_id, net_votes[post_id] > 0)
        for post_id in holdout_ids
        if net_votes[post_id]
    ]
    assert sorted(row[:2] for row in result) == sorted(labels)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert area_under_curve(result) >= 0.8


def test_sense_model_handles_single_class_and_nulls(spark):
    schema = "text string, lang string"
    examples_df = create_local_table(
        spark, [("hot tea", "en", True)] * 9, f"{schema}, label boolean"
    )
    model = classifiers.train_sense_model(examples_df)
    posts_df = create_local_table(
        spark, [("hot tea", "en"), (None, None), ("", "")], schema
    )
    known_row, null_row, empty_row = classifiers.score_sense(model, posts_df).collect()
    assert known_row.predicted
    assert null_row.score == empty_row.score


def test_context_classifier_beats_majority_class_baseline(spark, sample_dir):
    labels = {}
    for row in get_distinct_matched_posts(sample_dir):
        if len(categories := {category for category, _ in row["mentions"]}) == 1:
            labels[row["post_id"]] = categories.pop()
    baseline = most_common_value(
        label for post_id, label in labels.items() if post_id % 5
    )

    result = QUERIES["category_from_context"](spark, sample_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        x for x in labels.items() if x[0] % 5 == 0
    )
    gains = [(row.predicted == row.label) - (row.label == baseline) for row in result]
    assert np.mean(gains) > 0.25


def test_context_features_exclude_matched_drink_terms(spark, lexicon):
    posts_df = make_posts_df(
        spark,
        [
            make_post(1, "Tea hot  tea! café"),
            make_post(2, "tea"),
            make_post(3, "tea cola"),
        ],
    )
    examples_df = classifiers.context_examples(posts_df, lexicon)
    contexts_df = examples_df.select("post_id", "unlisted_words")
    assert_rows(contexts_df, [(1, ["hot", "tea!", "café"]), (2, [])])
    assert (
        classifiers.predict_category(examples_df, examples_df).first().predicted
        == "tea"
    )
    assert (
        classifiers.predict_category(examples_df.limit(0), examples_df)
        .first()
        .predicted
        is None
    )


def test_time_zone_model_beats_majority_class_baseline(spark, sample_dir):
    posts = [
        row
        for row in get_distinct_matched_posts(sample_dir)
        if row["user_id"] is not None and row["time"]
    ]
    labels = dict.fromkeys(row["user_id"] for row in posts)
    for row in sorted(posts, key=lambda row: (row["time"], row["post_id"])):
        if row["user"] and row["user"]["utc_offset"] is not None:
            labels[row["user_id"]] = row["user"]["utc_offset"] // 3600
    train_labels = {
        user: label for user, label in labels.items() if label is not None and user % 5
    }
    baseline = most_common_value(train_labels.values())

    result = QUERIES["offset_from_activity"](spark, sample_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        labels.items() - train_labels.items()
    )
    assert all(row.predicted in time_zones.ZONES for row in result)
    gains = [
        (abs(row.predicted - row.label) <= 1) - (abs(baseline - row.label) <= 1)
        for row in result
        if row.label is not None
    ]
    assert np.mean(gains) > 0.25


def test_time_zone_prediction_has_no_label_leakage(spark, awkward_dir):
    authors_df = time_zones.aggregate_author_activity(
        read_table(spark, awkward_dir, "posts")
    )
    train_df, holdout_df = split_holdout(authors_df, "user_id")
    original_df, relabelled_df = (
        time_zones.predict_zones(train_df, df).select("user_id", "predicted")
        for df in (holdout_df, holdout_df.withColumn("label", F.lit(14)))
    )
    assert_rows(relabelled_df, collect_rows(original_df))


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    counts = defaultdict(Counter)
    for row in get_distinct_matched_posts(sample_dir):
        counts[row["user_id"]].update(category for category, _ in row["mentions"])
    categories = sorted({category for count in counts.values() for category in count})
    user_vectors = {
        user: np.array([count[category] for category in categories]) / count.total()
        for user, count in counts.items()
        if user is not None and count.total() >= 3
    }

    result = QUERIES["author_taste_segments"](spark, sample_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (u, counts[u].total()) for u in user_vectors
    )
    assert {row.segment for row in result} == set(range(5))
    for segment in range(5):
        members = [row for row in result if row.segment == segment]
        points = np.array([user_vectors[row.user_id] for row in members])
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert [row.distance for row in members] == pytest.approx(distances)
    assignments = {(tuple(user_vectors[row.user_id]), row.segment) for row in result}
    assert len(assignments) == len(dict(assignments))
    total_sum_of_squares = np.var(list(user_vectors.values()), axis=0).sum() * len(
        user_vectors
    )
    assert sum(row.distance**2 for row in result) <= 0.5 * total_sum_of_squares


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(
        (row["lang"], category, row["time"].date())
        for row in matched_rows(sample_dir)
        for category, _ in row["mentions"]
        if row["time"]
    )
    series = {key[:2] for key in counts if key[2] < DECEMBER}
    keys = [
        (*series_key, DECEMBER + timedelta(day))
        for series_key in series
        for day in range(31)
    ]

    result = QUERIES["daily_mentions_forecast"](spark, sample_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (*key, counts[key]) for key in keys
    )
    assert all(0 <= row.forecast < math.inf for row in result)
    last_week = [
        counts[(*row[:2], date(2014, 11, 24 + row.day.weekday()))] for row in result
    ]
    actual = np.array([row.actual for row in result])
    squared_error = np.sum((actual - [row.forecast for row in result]) ** 2)
    assert squared_error < min(np.sum((actual - last_week) ** 2), np.sum(actual**2))


def test_forecast_keeps_weekly_seasonality_and_ignores_outages_spikes_and_future_data(
    spark,
):
    def expected_count(day):
        return 3000 if day.weekday() == 5 else 1000

    days = [DECEMBER - timedelta(lag) for lag in range(1, 120) if lag not in (2, 3)]
    rows = [("en", "tea", day, expected_count(day)) for day in days]
    rows += [
        ("en", "tea", DECEMBER - timedelta(5), 20_000),
        ("en", "tea", DECEMBER, 10**6),
    ]
    for row in forecast_mentions(
        create_local_table(spark, rows, DAILY_SCHEMA), DECEMBER, 7
    ).collect():
        assert row.forecast == pytest.approx(expected_count(row.day), rel=0.05)


def test_recommendations_are_unseen_terms_in_primary_language(spark, data_dir):
    terms = defaultdict(set)
    user_mentions = defaultdict(list)
    for entry in table_rows(data_dir, "drink_terms"):
        terms[entry["lang"]].add(entry["term"])
    for row in get_distinct_matched_posts(data_dir):
        if (
            row["mentions"]
            and row["user_id"] is not None
            and row["received_at"].date() < DECEMBER
        ):
            user_mentions[row["user_id"]] += [
                (row["lang"], term) for _, term in row["mentions"]
            ]

    recommendations = defaultdict(list)
    for row in (
        QUERIES["drink_recommendations"](spark, data_dir).orderBy("rank").collect()
    ):
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= user_mentions.keys()
    for user, mentions in user_mentions.items():
        lang, rows = (
            most_common_value(lang for lang, _ in mentions),
            recommendations[user],
        )
        candidates = terms[lang] - {term for _, term in mentions}
        assert [(row.rank, row.lang) for row in rows] == list(
            enumerate([lang] * len(rows), 1)
        )
        assert (
            len({row.term for row in rows} & candidates)
            == len(rows)
            == min(3, len(candidates))
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_random_baseline_in_following_month(spark, large_dir):
    terms = defaultdict(set)
    train_terms = defaultdict(set)
    holdout_terms = defaultdict(set)
    for entry in table_rows(large_dir, "drink_terms"):
        terms[entry["lang"]].add(entry["term"])
    for row in get_distinct_matched_posts(large_dir):
        split = (
            train_terms if row["received_at"] < datetime(2014, 12, 1) else holdout_terms
        )
        split[row["user_id"]].update(term for _, term in row["mentions"])

    hits = expected_random_hits = 0
    for row in QUERIES["drink_recommendations"](spark, large_dir).collect():
        candidates = terms[row.lang] - train_terms[row.user_id]
        hits += row.term in holdout_terms[row.user_id]
        expected_random_hits += len(candidates & holdout_terms[row.user_id]) / len(
            candidates
        )
    assert hits >= 1.5 * expected_random_hits


def test_word_vectors_find_slang_terms(themed_posts, lexicon):
    suggestions_df = suggest_terms(themed_posts, lexicon, top=1).select(
        "drink_type", "word"
    )
    assert_rows(
        suggestions_df, [("coffee", "joe"), ("tea", "cuppa"), ("alcohol", "suds")]
    )


def test_word_vectors_keep_pairs_seen_once(spark):
    posts_df = make_posts_df(
        spark, [make_post(1, "warm cuppa", "en"), make_post(2, "cold suds", "en")]
    )
    weights = dict(collect_rows(build_word_vectors(posts_df).select("word", "weight")))
    expected = dict.fromkeys(["warm", "cuppa", "cold", "suds"], math.log(2 / 1.25))
    assert weights == pytest.approx(expected)


def test_word_vectors_find_terms_that_editors_added_later(spark, large_dir):
    lexicon_terms = {entry["term"] for entry in table_rows(large_dir, "drink_terms")}
    added_terms = {
        (change["drink_type"], change["term"])
        for change in table_rows(large_dir, "term_changes")
        if (change["op"], change["lang"]) == ("add", "en")
        and change["term"] not in lexicon_terms
    }
    english_df = QUERIES["similar_term_suggestions"](spark, large_dir).filter(
        "lang = 'en'"
    )
    assert added_terms and added_terms <= set(
        collect_rows(english_df.select("drink_type", "word"))
    )


def test_topics_are_recovered_from_rarest_words_in_large_vocabulary(
    spark, themed_posts, lexicon
):
    # Each of these 21,000 synthetic words has a higher relative document frequency within its
    # language than any topic word.
    texts = (
        " ".join(f"p{w}" for w in range(21_000) if (w + n) % 15 < 3) for n in range(15)
    )
    noise_posts = [
        make_post(-1 - n, f"café {text}", "es") for n, text in enumerate(texts)
    ]
    posts_df = themed_posts.union(make_posts_df(spark, noise_posts))
    rows = (
        extract_topics(posts_df, lexicon, top_words=3).filter("lang = 'en'").collect()
    )
    for category, drink in [("coffee", "coffee"), ("tea", "tea"), ("alcohol", "beer")]:
        matching_topics = [
            row for row in rows if set(row.words.split()) <= set(TOPIC_WORDS[drink])
        ]
        assert (
            sum(row.share for row in matching_topics if row.drink_type == category)
            > 0.95
        )


def test_topics_account_for_every_drink_post(spark, data_dir):
    expected = Counter(
        (row["lang"], category)
        for row in get_distinct_matched_posts(data_dir)
        for category in {category for category, _ in row["mentions"]}
    )
    topics_df = QUERIES["drink_talk_topics"](spark, data_dir)
    totals_df = topics_df.groupBy("lang", "drink_type").sum("posts", "share")
    assert_rows(
        totals_df,
        [(*key, float(post_count), 1.0) for key, post_count in expected.items()],
    )
