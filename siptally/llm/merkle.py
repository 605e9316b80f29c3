"""Merkle trees over the paragraphs and sections of a text, using only native Spark expressions.

Each leaf is a newline-delimited paragraph, which may be empty. A section ends at a blank line or
at a paragraph whose hash starts with ``0``. Boundaries are content-defined rather than positional,
so inserting a paragraph leaves the other sections unchanged. Equal roots mean equal texts; when
roots differ, only the differing subtrees need to be compared.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.functions.columns import ColumnOrName, as_column

# A leaf is this many hex digits of the paragraph's SHA-256, followed by the paragraph's length.
_LEAF_DIGITS = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _make_leaf(paragraph: Column) -> Column:
    digest = F.substring(F.sha2(paragraph, 256), 1, _LEAF_DIGITS)
    return F.concat(digest, F.length(paragraph).cast("string"))


def _leaf_length(leaf: Column) -> Column:
    return F.substring(leaf, _LEAF_DIGITS + 1, 10).cast("bigint")


def _total_length(leaves: Column) -> Column:
    """Sum the paragraph lengths of ``leaves`` in code points, counting one newline for each."""
    return F.aggregate(
        leaves, F.lit(0).cast("bigint"), lambda acc, leaf: acc + _leaf_length(leaf) + 1
    )


def _parent_hash(level: str, children: Column) -> Column:
    return F.sha2(F.concat_ws(" ", F.lit(level), children), 256)


def _build_sections(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        is_boundary = (
            (_leaf_length(leaf) == 0)
            | leaf.startswith("0")
            | (index == F.size(leaves) - 1)
        )
        return F.when(is_boundary, index + 1)

    def build_section(start: Column, stop: Column) -> Column:
        section_leaves = F.slice(leaves, start + 1, stop - start)
        digest = _parent_hash("section", section_leaves).alias("hash")
        return F.struct(digest, start.alias("start"), section_leaves.alias("leaves"))

    def split_at(ends: Column) -> Column:
        return F.zip_with(
            F.slice(F.array_prepend(ends, 0), 1, F.size(ends)), ends, build_section
        )

    return _let(F.array_compact(F.transform(leaves, get_section_end)), split_at)


def merkle_tree(text: ColumnOrName) -> Column:
    """Build the Merkle tree of ``text`` as a struct of ``root`` and ``sections``.

    Each section has a ``hash``, a ``start`` paragraph index and its ``leaves``.
    Null text is treated as an empty string.
    """

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _parent_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    leaves = F.transform(
        F.split(F.coalesce(as_column(text), F.lit("")), "\n"), _make_leaf
    )
    return _let(_let(leaves, _build_sections), build_tree)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace ``tree`` and its root hash, ``fingerprint``, for each row's full ``text``.

    Rows are processed independently, so duplicate rows and null or duplicate ids are safe.
    Empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """
    trees = docs.withColumn("tree", merkle_tree("text"))
    return trees.withColumn("fingerprint", F.col("tree.root"))


def _get_leaves(tree: ColumnOrName) -> Column:
    return F.flatten(as_column(tree)["sections"]["leaves"])


def _has_same_root(tree: ColumnOrName, other: ColumnOrName) -> Column:
    return as_column(tree)["root"] == as_column(other)["root"]


def tree_similarity(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of the trees' distinct paragraphs."""
    intersection_length = _total_length(
        F.array_intersect(_get_leaves(tree), _get_leaves(other))
    )
    union_length = _total_length(F.array_union(_get_leaves(tree), _get_leaves(other)))
    return F.when(_has_same_root(tree, other), 1.0).otherwise(
        intersection_length / union_length
    )


def first_diff_index(tree: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the zero-based index of the first differing paragraph, or null for equal texts.

    Only the leaves of the first differing section are compared.
    """

    def find_mismatch(left: Column, right: Column) -> Column:
        return (
            F.array_position(
                F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
            )
            - 1
        )

    sections = [as_column(side)["sections"] for side in (tree, other)]

    def find_diff_in_section(index: Column) -> Column:
        left, right = (F.get(side, index) for side in sections)
        offset = F.coalesce(find_mismatch(left["leaves"], right["leaves"]), F.lit(0))
        return F.coalesce(left["start"], right["start"]) + offset

    section_index = find_mismatch(*(side["hash"] for side in sections)).cast("int")
    return F.when(
        ~_has_same_root(tree, other), _let(section_index, find_diff_in_section)
    )


def changed_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots of ``doc_id`` and ``tree`` without reading their texts.

    Returns ``doc_id``, ``change`` and ``paragraph``, the index of each paragraph ``removed`` from
    the old text or ``added`` to the new one. Paragraphs that only moved are not reported. Rows with
    a null id cannot be matched and are dropped; rows with the same id are treated as one document.
    """

    def anti_join(left: DataFrame, right: DataFrame, hash_col: str) -> DataFrame:
        return left.join(
            right.select("doc_id", hash_col).distinct(),
            ["doc_id", hash_col],
            "left_anti",
        )

    sides = [
        side.filter("doc_id IS NOT NULL").select("doc_id", "tree.*")
        for side in (old, new)
    ]
    for hash_col, child_exprs in (
        ("root", ["inline(sections)"]),
        ("hash", ["start", "posexplode(leaves) AS (offset, leaf)"]),
        ("leaf", ["start + offset AS paragraph"]),
    ):
        unmatched = [
            anti_join(left, right, hash_col) for left, right in (sides, reversed(sides))
        ]
        sides = [side.selectExpr("doc_id", *child_exprs) for side in unmatched]
    removed, added = (
        side.select("doc_id", F.lit(change).alias("change"), "paragraph")
        for side, change in zip(sides, ("removed", "added"))
    )
    return removed.union(added).distinct()
