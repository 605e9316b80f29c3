import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siptally.llm.decontamination import decontaminate
from siptally.llm.suffix_automaton import SuffixAutomaton
from siptally.sources.tables import create_local_table
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    lower_ascii,
    make_numbered_documents,
    generate_words,
    with_conflicting_columns,
)

WORDS = st.lists(st.integers(0, 2), max_size=12)


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id bigint, text string")


def normalised(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_ngram_occurrences(items, words, window):
    """Yield ``(item_id, start, size)`` for each occurrence of an item's n-grams in ``words``."""
    for item_id, item in items:
        size = min(window, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                yield item_id, start, size


@given(
    st.lists(WORDS, max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=400)
def test_automaton_finds_all_ngram_matches(items, words, window):
    items = list(enumerate(items))
    automaton = SuffixAutomaton(items, window)
    substrings = {
        tuple(item[a:b])
        for _, item in items
        for b in range(len(item) + 1)
        for a in range(b)
    }
    matches = set()
    for end, size, longest_match, match_key in automaton.scan(words):
        matches |= {
            (item_id, end + 1 - size, size) for item_id in automaton.names[match_key]
        }
        suffixes = {tuple(words[start : end + 1]) for start in range(end + 1)}
        assert longest_match == max(map(len, suffixes & substrings))
    assert matches == set(find_ngram_occurrences(items, words, window))


@pytest.mark.parametrize("shard_bytes", [10**6, 250])
def test_matches_brute_force_for_any_shard_count(spark, shard_bytes):
    rng = Random(4)
    long_item = generate_words(rng, 40)
    other_item = generate_words(rng, 13)
    items = [
        (10, long_item),
        (9, long_item[20:]),
        (2, other_item),
        (2, other_item),
        (3, ["Two", "words"]),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in items] + [
        (4, None),
        (5, "?!"),
        (None, "語"),
    ]
    texts = [
        long_item,
        long_item[:12],
        long_item[5:18],
        other_item + long_item[25:],
        ["TWO--words", "two"],
    ]
    texts += [
        generate_words(rng, filler_length) + other_item for filler_length in (247, 248)
    ]
    texts = [", ".join(words) for words in texts] + EDGE_CASE_TEXTS
    expected = []
    for words in map(normalised, texts):
        matches = list(
            find_ngram_occurrences(
                [(item_id, normalised(text)) for item_id, text in items], words, 13
            )
        )
        n_hit = len(
            {
                position
                for _, start, size in matches
                for position in range(start, start + size)
            }
        )
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in matches if item_id is not None}
        )
        expected.append(
            (len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(words))
        )

    docs = with_conflicting_columns(
        make_numbered_documents(spark, texts), "items", "spans"
    )
    rows = collect_sorted_by_id(
        decontaminate(docs, benchmark(spark, items), shard_bytes=shard_bytes)
    )
    assert [
        (row.n_words, row.n_hit, row["items"], row.contaminated) for row in rows
    ] == expected
    assert rows[0].longest_match == 40 and preserves_conflicting_columns(rows)


def test_removes_long_spans_always_and_short_spans_only_at_high_coverage(spark):
    passage = " ".join(generate_words(Random(5), 15))
    filler = "Né " * 400
    rows = [
        (1, f"{filler}<{passage.upper()}> end"),
        (2, f"{filler}a cat"),
        (2, f"{filler}a cat"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "Is A, cat here?")])
    )
    result = decontaminate(docs, benchmark(spark, [(1, passage), (2, "a cat")]))
    actual = collect_sorted_by_id(result)
    assert [(row.clean_text, row.contaminated) for row in actual] == [
        (f"{filler}<> end", False),
        *[(f"{filler}a cat", False)] * 2,
        ("Is  here?", True),
    ]
    assert list(map(tuple, actual[0].spans)) == [(400, 415)]
    assert preserves_conflicting_columns(actual)
    assert "Exchange" not in physical_plan(result)


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_numbered_documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = decontaminate(
        make_numbered_documents(spark, ["a b"]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated, row.clean_text) == (
        2,
        0,
        False,
        "a b",
    )
