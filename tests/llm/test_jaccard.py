from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siptally.llm.arrays import lengths_to_offsets
from siptally.llm.batches import text_slices
from siptally.llm.components import label_components
from siptally.llm.jaccard import JaccardJoin
from siptally.llm.shingles import (
    ShingleSets,
    _bucket_shingles,
    _emit_overlapping_set_ids,
)
from siptally.llm.voronoi import BOTH, LEFT, RIGHT, Members, MetricJoin
from siptally.sources.tables import create_local_table
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    lower_ascii,
    make_numbered_documents,
    generate_words,
    split_words,
    with_conflicting_columns,
)


def shingles(text):
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs_brute_force(sets, threshold=Fraction(3, 4)):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    }


def connected_component_labels(size, edges):
    labels = list(range(size))
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def make_corpus():
    """Build borderline near-duplicates, an overlapping chain, shared boilerplate and edge cases."""
    rng = Random(2)
    base = generate_words(rng, 150)
    chain_words = generate_words(rng, 900)
    footer = generate_words(rng, 80)
    texts = [apply_random_edits(rng, base, rng.randrange(14)) for _ in range(120)]
    texts += [chain_words[start : start + 100] for start in range(0, 800, 9)]
    texts += [generate_words(rng, length) + footer for length in range(0, 40, 2)]
    texts += [generate_words(rng, length) for length in (1, 4, 5, 6, 300)]
    boundary_words = generate_words(rng, 16)
    texts += [boundary_words, boundary_words[:13], boundary_words[4:], base]
    case_variants = ["Two  WORDS", "two\nwords", "two words É", "two words é"]
    return [*map(" ".join, texts), *case_variants, *EDGE_CASE_TEXTS]


def assert_region_pairs(sets, sides, threshold, spanning):
    """Assert that the join has no false positives and covers every similar cross-side pair."""
    values = np.concatenate([sorted(elements) for elements in sets])
    members = Members(
        np.arange(len(sets)), sides, values, lengths_to_offsets(list(map(len, sets)))
    )

    actual = np.concatenate(
        list(MetricJoin(threshold, spanning).join(members))
    ).tolist()
    actual = {(min(a, b), max(a, b)) for a, b in actual if a != b}
    similar_pairs = find_similar_pairs_brute_force(sets, threshold)
    expected = {(a, b) for a, b in similar_pairs if sides[a] | sides[b] == BOTH}
    labels = connected_component_labels(len(sets), actual)
    assert actual <= similar_pairs
    assert (
        all(labels[a] == labels[b] for a, b in expected)
        if spanning
        else expected <= actual
    )
    return expected


@pytest.mark.parametrize("spanning", [False, True])
@pytest.mark.parametrize("sides", [[BOTH], [LEFT, RIGHT]])
@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(9, 10)])
def test_recursive_partitioning_covers_all_similar_pairs(spanning, sides, threshold):
    rng = Random(3)
    starts = [rng.randrange(600) for _ in range(700)]
    sets = [frozenset(range(start, start + rng.randrange(20, 40))) for start in starts]
    assert assert_region_pairs(
        sets, np.array([rng.choice(sides) for _ in sets]), threshold, spanning
    )


@given(st.lists(st.integers(0, 25), min_size=1, max_size=40), st.booleans())
@settings(deadline=None, max_examples=300)
def test_covers_similar_pairs_chained_across_pivots(starts, spanning):
    sets = [frozenset(range(start, start + 21)) for start in starts]
    assert_region_pairs(sets, np.full(len(sets), BOTH), Fraction(3, 4), spanning)


def test_near_duplicate_cluster_needs_one_edge_per_member():
    values = np.concatenate(
        [[*range(40), 100 + member_id] for member_id in range(3_000)]
    )
    cluster = Members(
        np.arange(3_000), np.full(3_000, BOTH), values, 41 * np.arange(3_001)
    )
    split = MetricJoin(Fraction(3, 4), spanning=True).split(cluster, np.arange(8))
    assert len(split.links) == (3_000 - 8) + 8 * 8 and set(split.sides.tolist()) == {
        LEFT
    }


def test_join_with_small_tasks_matches_brute_force(spark):
    texts = make_corpus()
    sets = list(map(shingles, texts))
    similar_pairs = find_similar_pairs_brute_force(sets)
    class_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    join = JaccardJoin(make_numbered_documents(spark, texts), task_load=25_000)

    sizes = list(map(len, sets))
    assert_rows(
        join.components(),
        list(
            zip(
                range(len(sets)),
                sizes,
                connected_component_labels(len(sets), similar_pairs),
            )
        ),
    )
    assert_rows(join.classes(), list(zip(range(len(sets)), sizes, class_ids)))
    assert_rows(
        join.pairs(),
        [(a, b) for a, b in similar_pairs if (class_ids[a], class_ids[b]) == (a, b)],
    )


def test_keeps_one_document_per_group_with_duplicate_rows_and_null_ids(spark):
    first, second, third = (
        " ".join(generate_words(Random(seed), 60)) for seed in range(3)
    )
    rows = [(5, first), (5, first), (None, first), (9, f"{first} more"), (5, second)]
    rows += [(None, third), (None, third), (1, None), (2, None), (3, "")]
    join = JaccardJoin(with_conflicting_columns(documents(spark, rows), "n_shingles"))
    deduplicated = join.one_per_group().collect()
    expected = {(5, first), (5, second), (None, third), (1, None), (2, None), (3, "")}
    assert (
        len(deduplicated) == 6
        and {(row.doc_id, row.text) for row in deduplicated} == expected
    )
    assert preserves_conflicting_columns(deduplicated)


def test_components_too_large_for_one_task_are_contracted_iteratively(spark):
    edges = [(node, node + 2) for node in range(8)]
    labels = dict(
        collect_rows(
            label_components(create_local_table(spark, edges, "a bigint, b bigint"), 2)
        )
    )
    assert labels == {node: node % 2 for node in range(10)}


def test_empty_table(spark):
    assert JaccardJoin(make_numbered_documents(spark, [])).components().collect() == []


def test_shared_shingles_are_counted_across_slices_and_batches():
    texts, threshold = make_corpus(), Fraction(3, 4)
    Random(5).shuffle(texts)
    sets = ShingleSets(pa.array(texts), 5)
    probed = sets.probed(threshold)
    set_ids = np.repeat(sets.ids(), sets.sizes)
    postings = set(zip(sets.values[probed].tolist(), set_ids[probed].tolist()))
    shingle_counts = Counter(shingle for shingle, _ in postings)
    expected = Counter(
        set_id for shingle, set_id in postings if shingle_counts[shingle] > 1
    )

    slices = text_slices(pa.record_batch({"text": texts}), 3_000)
    bucket_batches = (
        pa.record_batch(_bucket_shingles(text_slice, 5, threshold, buckets=1))
        for text_slice in slices
    )
    actual = Counter(
        set_id
        for batch in _emit_overlapping_set_ids(bucket_batches)
        for set_id in batch["set_id"].to_pylist()
    )
    assert actual >= expected and actual.keys() == expected.keys()
