from random import Random

import numpy as np
import pyarrow as pa
import pytest

from siptally.llm.label_model import fit_label_model
from siptally.llm.linear import SparseMatrix, fit_logistic
from siptally.llm.queries import toxicity_scores
from siptally.llm.toxicity import fit_toxicity
from siptally.llm.voters import PATTERNS, Voters
from siptally.sources.tables import create_local_table
from tests.helpers import table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    generate_words,
    with_conflicting_columns,
)


def make_synthetic_texts(insults):
    """Generate synthetic texts, appending words from ``insults`` to every fifth one."""
    rng = Random(6)
    return [
        " ".join(
            generate_words(rng, 60, 300) + rng.choices(insults, k=5 * (doc_id % 5 == 0))
        )
        for doc_id in range(400)
    ]


def test_label_model_learns_accuracies_and_downweights_duplicate_labeling_function():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.5, 0.1], [0.05, 0.1, 0.05, 0.2, 0.7]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes, polarity = np.column_stack([votes, votes[:, 3]]), np.array(
        [1, 1, 1, 1, -1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), polarity, 300
    )
    accuracy = [
        (true_labels[vote_mask] == (sign > 0)).mean()
        for vote_mask, sign in zip(votes.T, polarity)
    ]
    assert model.accuracy == pytest.approx(accuracy, abs=0.1)
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlation[3, 5] > 0.95 and abs(model.correlation[1, 2]) < 0.15
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.9


def test_logistic_regression_reproduces_soft_labels():
    features = SparseMatrix(3, np.arange(3), np.arange(3), np.ones(3))
    weights = fit_logistic(features, np.array([0.1, 0.5, 0.8]), np.zeros(3))
    assert 1 / (1 + np.exp(-weights)) == pytest.approx([0.1, 0.5, 0.8], abs=1e-3)


@pytest.mark.parametrize(("folder", "bar"), [("sample_dir", 0.8), ("large_dir", 0.95)])
def test_held_out_precision_and_recall_meet_threshold(spark, request, folder, bar):
    folder = request.getfixturevalue(folder)
    scores = {row.doc_id: row for row in toxicity_scores(spark, folder).collect()}
    labels = [
        row for row in table_rows(folder, "labels") if scores[row["doc_id"]].held_out
    ]
    predicted = np.array([scores[row["doc_id"]].predicted for row in labels], bool)
    is_toxic, is_high_quality = (
        np.array([row[name] for row in labels], bool) for name in ("toxic", "quality")
    )
    assert len(scores) == len(table_rows(folder, "documents"))
    assert is_toxic[predicted].mean() >= bar
    # Exclude corrupted texts from recall: some are labeled toxic but no longer contain abusive words.
    assert predicted[is_toxic & is_high_quality].mean() >= bar


def test_trains_from_seed_lexicons_without_labels(spark):
    docs = make_numbered_documents(
        spark,
        make_synthetic_texts(["idiot", "moron", "loser", "vile", "crap", "filth"]),
    )
    rows = collect_sorted_by_id(fit_toxicity(docs).score(docs))
    assert [row.predicted for row in rows] == [int(row.doc_id % 5 == 0) for row in rows]


def test_detects_toxic_passage_in_long_text(spark):
    # Synthetic texts: the same toxic passage at three offsets, plus a clean control.
    insults = ["idiot", "moron", "loser", "vile", "crap"]
    filler = generate_words(Random(1), 20_000, 300)
    model = fit_toxicity(make_numbered_documents(spark, make_synthetic_texts(insults)))
    texts = [
        filler[:offset] + insults * 3 + filler[offset:] for offset in (0, 9_993, 20_000)
    ] + [filler]
    rows = collect_sorted_by_id(
        model.score(make_numbered_documents(spark, map(" ".join, texts)))
    )
    assert [row.predicted for row in rows] == [1, 1, 1, 0]


def test_surrounding_clean_text_does_not_dilute_toxicity_evidence():
    # Synthetic abusive phrases embedded in filler text.
    voters = Voters({"insults": ["idiot", "moron", "loser"]}, {}, PATTERNS)
    passage = "idiot moron loser " * 5 + "shut up " * 3 + "I will hurt you "
    filler = "word " * 1_000
    texts = [
        passage + "word " * 975,
        filler * 9 + passage + filler * 9,
        f"idiot {filler}" * 15,
    ]
    result = voters.poll(pa.array(texts))
    _, long_text_votes, scattered_votes = (
        set(np.array(voters.names)[votes]) for votes in result.votes
    )
    assert long_text_votes == {
        "insults",
        "dismissal",
        "threat",
        "repeated_abuse",
        "varied_abuse",
    }
    assert result.evidence[1] == pytest.approx(result.evidence[0])
    assert scattered_votes == {"insults", "rare_abuse"}


def test_learns_new_words_from_labels_despite_edge_case_rows(spark):
    rows = list(
        enumerate(make_synthetic_texts([f"grobnak{suffix}" for suffix in "aeiou"]))
    )
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, "what a Grobnakish grobnaky"]
    ] + [rows[1]] * 2
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(None, 1), (1, None), (0, 1), (2, 0), (2, 1), (10**9, 1)]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_case_rows), "score", "toxic", "votes"
    )
    model = fit_toxicity(
        docs, create_local_table(spark, labels, "doc_id bigint, toxic int")
    )
    actual = model.score(docs).collect()
    assert len(actual) == len(rows + edge_case_rows) and preserves_conflicting_columns(
        actual
    )
    assert all(row.predicted == ("grobnak" in (row.text or "")) for row in actual)
    assert all(0 <= row.score <= 1 for row in actual)
    assert len({row.score for row in actual if not row.text}) == 1


def test_empty_tables(spark):
    empty_df = make_numbered_documents(spark, [])
    model = fit_toxicity(
        empty_df, create_local_table(spark, [], "doc_id bigint, toxic int")
    )
    assert model.score(empty_df).collect() == []
    assert (
        model.score(make_numbered_documents(spark, ["any text"])).first().score == 0.5
    )
