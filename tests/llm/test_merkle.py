from hashlib import sha256
from random import Random

import pytest

from siptally.llm.merkle import (
    changed_paragraphs,
    first_diff_index,
    tree_similarity,
    merkle_tree,
    with_fingerprints,
)
from siptally.sources.tables import create_local_table
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_conflicting_columns,
    make_numbered_documents,
    generate_words,
    with_conflicting_columns,
)

PARAGRAPHS = [" ".join(generate_words(Random(seed), 6)) for seed in range(80)]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_root(text):
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(f"{digest(paragraph)[:32]}{len(paragraph)}")
        if not paragraph or digest(paragraph).startswith("0"):
            sections.append([])
    section_hashes = [
        digest(" ".join(["section", *leaves])) for leaves in sections if leaves
    ]
    return digest(" ".join(["root", *section_hashes]))


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "a b",
        "\n".join(PARAGRAPHS),
    ]
    trees = with_fingerprints(
        with_conflicting_columns(
            make_numbered_documents(spark, texts), "tree", "fingerprint"
        )
    )
    rows = collect_sorted_by_id(trees)
    assert [row.fingerprint for row in rows] == list(map(plain_root, texts))
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})
    assert preserves_conflicting_columns(rows) and "Python" not in physical_plan(trees)


def test_inserting_a_paragraph_changes_only_one_section_hash(spark):
    texts = ["\n".join(PARAGRAPHS), "\n".join(["new", *PARAGRAPHS])]
    rows = collect_sorted_by_id(
        with_fingerprints(make_numbered_documents(spark, texts))
    )
    before, after = ({section.hash for section in row.tree.sections} for row in rows)
    assert len(before) > 2 and len(before - after) == 1


def test_tree_similarity_and_first_diff_index(spark):
    full_text = "\n".join(PARAGRAPHS)
    cases = [
        ("abc\nde", "abc\nde", 1.0, None),
        (None, "", 1.0, None),
        ("abc", "xyz", 0.0, 0),
        ("abc\nde", "abc\nxy", 0.4, 1),
        ("abc\n", "abc\n\nxy", 5 / 8, 2),
    ]
    for num_paragraphs in range(1, 80, 3):
        prefix = "\n".join(PARAGRAPHS[:num_paragraphs])
        similarity = pytest.approx((len(prefix) + 1) / (len(full_text) + 1))
        cases += [
            (full_text, prefix, similarity, num_paragraphs),
            (prefix, full_text, similarity, num_paragraphs),
        ]
    pairs = create_local_table(
        spark, [case[:2] for case in cases], "a string, b string"
    )
    trees = pairs.select(merkle_tree("a").alias("a"), merkle_tree("b").alias("b"))
    actual = trees.select(
        tree_similarity("a", "b"), first_diff_index("a", "b")
    ).collect()
    assert list(map(tuple, actual)) == [case[2:] for case in cases]


def test_changed_paragraphs_between_snapshots(spark):
    revised = ["new", *PARAGRAPHS[:30], "other", *PARAGRAPHS[31:70], *PARAGRAPHS[71:]]
    old_rows = [
        (1, "\n".join(PARAGRAPHS)),
        (2, "same"),
        (3, "gone"),
        (3, "gone"),
        (None, "x"),
    ]
    new_rows = [(1, "\n".join(revised)), (2, "same"), (4, None), (None, "y")]
    assert_rows(
        changed_paragraphs(
            *(
                with_fingerprints(documents(spark, rows))
                for rows in (old_rows, new_rows)
            )
        ),
        [(1, "removed", 30), (1, "removed", 70), (1, "added", 0), (1, "added", 31)]
        + [(3, "removed", 0), (4, "added", 0)],
    )


def test_empty_table(spark):
    trees = with_fingerprints(make_numbered_documents(spark, []))
    assert trees.collect() == changed_paragraphs(trees, trees).collect() == []
