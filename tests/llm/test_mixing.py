from collections import Counter
from random import Random

import pytest

from siptally.llm.mixing import calibrate, tempered_weights
from siptally.llm.queries import balance_corpus, balanced_sample, read_corpus_table
from siptally.llm.topics import fit_topics, with_word_vectors
from siptally.sources.tables import create_local_table
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

SCHEMA = (
    "doc_id bigint, text string, source string, lang string, topic int, tokens bigint"
)
TARGETS = {
    "source": {"web": 2, "it's books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 1, 1: 1, 2: 2},
}


def make_skewed_rows():
    """Yield synthetic documents with correlated source, language and topic."""
    rng = Random(7)
    for doc_id in range(20_000):
        source = rng.choices(["web", "it's books", "rare", None], [14, 3, 1, 2])[0]
        lang = rng.choices(["en", "de", "xx"], [9 if source == "web" else 2, 2, 1])[0]
        topic = rng.choices([0, 1, 2], [3 if lang == "en" else 1, 1, 1])[0]
        yield doc_id, "", source, lang, topic, rng.randrange(50, 400 if topic else 100)


def compute_shares(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[column]] += weight_fn(row)
    return {level: total / totals.total() for level, total in totals.items() if total}


def test_sample_matches_all_target_marginals(spark):
    docs = create_local_table(spark, make_skewed_rows(), SCHEMA)
    mixture = calibrate(docs, TARGETS, "tokens")
    sampled_df = mixture.sample(docs)
    rows = sampled_df.replace("rare", None, "source").collect()
    for column, weights in TARGETS.items():
        target_shares = {
            level: weight / sum(weights.values()) for level, weight in weights.items()
        }
        expected_shares = compute_shares(
            rows, column, lambda row: row.tokens * row.probability
        )
        sampled_shares = compute_shares(
            rows, column, lambda row: row.tokens * row.selected
        )
        assert expected_shares == pytest.approx(target_shares, abs=1e-5)
        assert sampled_shares == pytest.approx(target_shares, abs=0.02)
    assert sum(row.tokens * row.probability for row in rows) == pytest.approx(
        mixture.budget
    )
    assert mixture.error < 1e-6 and max(row.probability for row in rows) == 1
    assert "Exchange" not in physical_plan(sampled_df)

    selected_ids = {row.doc_id for row in rows if row.selected}
    same_seed_df, other_seed_df = (
        mixture.sample(docs.repartition(5), seed).filter("selected") for seed in (0, 1)
    )
    assert (
        {row.doc_id for row in same_seed_df.collect()}
        == selected_ids
        != {r.doc_id for r in other_seed_df.collect()}
    )
    assert calibrate(docs, TARGETS, "tokens", budget=50_000).budget == pytest.approx(
        50_000
    )


def test_handles_edge_case_rows_missing_levels_and_conflicting_targets(spark):
    rows = [(1, "a", "web", "en", 0, 100)] * 3 + [(None, None, None, "de", None, 100)]
    rows += [(2, "", "web", "en", 0, None), (3, "", "web", "en", 0, -5)]
    docs = with_conflicting_columns(
        create_local_table(spark, rows, SCHEMA), "probability", "supply"
    )
    mixture = calibrate(docs, {"source": {"web": 1, "absent": 8, None: 1}}, "tokens")
    actual = collect_sorted_by_id(mixture.sample(docs))
    assert [row.probability for row in actual] == pytest.approx([1 / 3] * 5 + [1])
    assert len(
        {row.selected for row in actual[:3]}
    ) == 1 and preserves_conflicting_columns(actual)

    # The same rows cannot hold both 0.9 and 0.1 of the tokens; a share of 0.5 minimizes the error.
    conflicting_targets = {"source": {"web": 9, None: 1}, "lang": {"en": 1, "de": 9}}
    assert calibrate(docs, conflicting_targets, "tokens").error == pytest.approx(0.4)
    assert dict(tempered_weights(docs, "lang", "tokens").collect()) == {
        "en": 300**0.5,
        "de": 10,
    }
    assert dict(tempered_weights(docs, "source", "tokens").collect()) == {
        "web": 300**0.5,
        None: 10,
    }


def test_high_cardinality_columns_are_calibrated_per_level(spark):
    rows = [(n, "", f"site{n}", f"lang{n}", 0, 100) for n in range(1_500)]
    docs = create_local_table(spark, rows + [(-1, "", "web", None, 0, 75_000)], SCHEMA)
    targets = {
        name: tempered_weights(docs, name, "tokens") for name in ("source", "lang")
    }
    actual = collect_sorted_by_id(calibrate(docs, targets, "tokens").sample(docs))
    assert [row.probability for row in actual] == pytest.approx(
        [750**-0.5] + [1] * 1_500
    )


def test_salted_join_raking_matches_in_memory_raking(spark, monkeypatch):
    monkeypatch.setattr("siptally.operators.joins.HOT_KEY_ROWS", 2)
    sizes = {
        ("web", "en"): 9_000,
        ("web", ""): 4_000,
        (None, "en"): 4_500,
        (None, ""): 2_010,
    }
    rows = [(n, "", *cell, 0, size) for n, (cell, size) in enumerate(sizes.items())]
    docs = with_conflicting_columns(
        create_local_table(spark, rows + [(9, "", "web", None, 0, 3)], SCHEMA)
    )
    targets = {
        name: tempered_weights(docs, name, "tokens") for name in ("source", "lang")
    }
    in_memory_mixture = calibrate(docs, targets, "tokens", 5_000)
    monkeypatch.setattr("siptally.llm.mixing.ArrayRaking", None)
    distributed_mixture = calibrate(docs, targets, "tokens", 5_000, memory_bytes=0)
    expected = collect_sorted_by_id(in_memory_mixture.sample(docs))
    actual = collect_sorted_by_id(distributed_mixture.sample(docs))
    assert [row.probability for row in actual] == pytest.approx(
        [row.probability for row in expected]
    )
    assert (
        distributed_mixture.budget == pytest.approx(5_000)
        and distributed_mixture.error < 1e-6
        and preserves_conflicting_columns(actual)
    )


@pytest.mark.parametrize(
    ("budget", "wanted"), [(400, [1, 1, 0.14, 0.07]), (10_000, [1] * 4), (0, [0] * 4)]
)
def test_undersized_levels_are_fully_sampled_and_others_fill_budget(
    spark, budget, wanted
):
    sizes = {"a": 10, "b": 110, "c": 1_000, "d": 2_000}
    docs = create_local_table(
        spark, [(n, "", name, "en", 0, n) for name, n in sizes.items()], SCHEMA
    )
    mixture = calibrate(docs, {"source": dict.fromkeys(sizes, 1)}, "tokens", budget)
    assert [
        row.probability for row in collect_sorted_by_id(mixture.sample(docs))
    ] == pytest.approx(wanted)
    assert mixture.budget == pytest.approx(min(budget, 3_120)) and mixture.error < 1e-6


def test_fully_sampled_level_counts_towards_other_marginals(spark):
    cells = [
        ("books", "de", 80),
        ("web", "de", 500),
        ("web", "en", 1_000),
        ("books", "xx", 5),
    ]
    rows = [
        (n, "", source, lang, 0, size) for n, (source, lang, size) in enumerate(cells)
    ]
    docs = create_local_table(spark, rows, SCHEMA)
    targets = {"source": {"books": 1, "web": 1}, "lang": {"de": 1, "en": 3}}
    mixture = calibrate(docs, targets, "tokens", 200)
    assert [
        r.probability for r in collect_sorted_by_id(mixture.sample(docs))
    ] == pytest.approx([1, 0, 0.12, 0])
    assert (mixture.budget, mixture.error) == pytest.approx((200, 0.15))


def test_sampled_fraction_is_robust_to_one_null_language_row(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir).select(
        "doc_id", "text", "source", "lang"
    )
    null_lang_df = docs.limit(1).selectExpr(
        "-1L", "'a few words'", "source", "CAST(NULL AS string)"
    )
    profiles, _, mixture = balance_corpus(docs.union(null_lang_df))
    rows = collect_sorted_by_id(mixture.sample(profiles, identity=profiles["identity"]))
    sampled_fraction = sum(row.n_words * row.probability for row in rows) / sum(
        row.n_words for row in rows
    )
    assert sampled_fraction == pytest.approx(0.5, abs=1e-4) and rows[0].probability == 1


def test_empty_table(spark):
    docs = create_local_table(spark, [], SCHEMA)
    mixture = calibrate(
        docs, {"source": tempered_weights(docs, "source", "tokens")}, "tokens"
    )
    assert mixture.budget == 0 and mixture.sample(docs).collect() == []


def test_topics_cluster_by_subject_not_language(spark):
    rng = Random(8)
    rows = []
    for doc_id in range(240):
        lang = ("en", "de")[doc_id % 2]
        subject = doc_id % 3
        stems = [f"{lang}word", f"about{subject}x"] * 40
        words = [f"{stem}{rng.randrange(12)}" for stem in stems]
        rows.append((doc_id, " ".join(words), "web", lang, subject, 0))
    rows += [(None, text, None, None, None, None) for text in EDGE_CASE_TEXTS]
    vectors = with_word_vectors(create_local_table(spark, rows, SCHEMA))
    actual = collect_sorted_by_id(fit_topics(vectors, ["en", "de"]).assign(vectors))
    topic_subject_pairs = {(row.topic, row.doc_id % 3) for row in actual[:240]}
    assert len(topic_subject_pairs) == len({topic for topic, _ in topic_subject_pairs})
    assert all(row.topic is not None for row in actual[240:])


def test_balanced_sample_matches_square_root_shares(spark, sample_dir):
    rows = balanced_sample(spark, sample_dir).collect()
    for column in ("source", "lang", "topic"):
        sqrt_weights = {
            k: share**0.5
            for k, share in compute_shares(rows, column, lambda r: r.n_words).items()
        }
        target_shares = {
            level: weight / sum(sqrt_weights.values())
            for level, weight in sqrt_weights.items()
        }
        expected_shares = compute_shares(
            rows, column, lambda row: row.n_words * row.probability
        )
        assert expected_shares == pytest.approx(target_shares, abs=1e-5)
