from itertools import groupby
from random import Random

from siptally.llm import tables
from siptally.llm.substrings import remove_repeated_passages
from siptally.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    make_numbered_documents,
    generate_words,
    split_words,
    with_conflicting_columns,
)


def brute_force_deduplicate(texts, window):
    seen = set()
    for words in map(split_words, texts):
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(passage)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield len(words), sum(removed_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], kept_text


def make_overlapping_texts():
    """Build texts with exact and near duplicates, threshold-length passages, internal repeats and coincidental anchor matches."""
    rng = Random(1)
    base = generate_words(rng, 700)
    passage = generate_words(rng, 60)
    texts = [base, base, *(apply_random_edits(rng, base, 25) for _ in range(6))]
    texts += [
        apply_random_edits(rng, texts[-1], 3),
        passage[:12] + generate_words(rng, 30),
    ]
    for padding in (0, 9):
        texts += [
            generate_words(rng, padding) + passage[:n] + generate_words(rng, padding)
            for n in (19, 20, 60)
        ]
    texts += [["ha"] * 300, ["a", "b", "c"] * 50, passage * 2]
    texts += [generate_words(rng, 400, vocabulary=2) for _ in range(15)]
    return [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS


def to_result_tuples(rows):
    return [
        (r.n_words, r.n_removed, list(map(tuple, r.repeats)), r.kept_text) for r in rows
    ]


def test_matches_brute_force_and_preserves_other_columns(spark):
    texts = make_overlapping_texts()
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            with_conflicting_columns(make_numbered_documents(spark, texts), "n_words")
        )
    )
    assert to_result_tuples(rows) == list(brute_force_deduplicate(texts, 20))
    assert preserves_conflicting_columns(rows)


def test_matches_brute_force_with_custom_lengths_and_salted_joins(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (joins, tables):
        monkeypatch.setattr(module, "HOT_KEY_ROWS", 5)
    texts = make_overlapping_texts()
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            make_numbered_documents(spark, texts), min_words=11, anchor_words=2
        )
    )
    assert to_result_tuples(rows) == list(brute_force_deduplicate(texts, 11))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    first_text, second_text = (
        " ".join(generate_words(Random(seed), 30)) for seed in (1, 2)
    )
    rows = [
        (None, first_text),
        (7, first_text),
        (7, first_text),
        (9, second_text),
        (9, f"{second_text} more"),
    ]
    actual = collect_sorted_by_id(remove_repeated_passages(documents(spark, rows)))
    assert [(row.doc_id, row.n_removed) for row in actual[:2] + actual[4:]] == [
        (7, 0),
        (7, 0),
        (None, 30),
    ]
    assert sorted(row.n_removed for row in actual[2:4]) == [0, 30]


def test_empty_table(spark):
    assert remove_repeated_passages(make_numbered_documents(spark, [])).collect() == []
