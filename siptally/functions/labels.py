"""Column expressions over a post's ``mentions`` array, which holds one category per mention."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from siptally.functions.columns import ColumnOrName


def _count_occurrences(mentions: ColumnOrName, category: Column | str) -> Column:
    return F.size(mentions) - F.size(F.array_remove(mentions, category))


def post_category_counts(mentions: ColumnOrName) -> Column:
    """Map each mentioned category to its count; the map is empty if there are no mentions."""
    categories = F.array_distinct(mentions)
    counts = F.transform(
        categories, lambda category: _count_occurrences(mentions, category)
    )
    return F.map_from_arrays(categories, counts)


def post_categories(mentions: ColumnOrName) -> Column:
    """Return the distinct categories, sorted so that equal sets compare equal."""
    return F.sort_array(F.array_distinct(mentions))


def join_labels(mentions: ColumnOrName, order: Sequence[str]) -> Column:
    """Join one label per mention with commas: those in ``order`` first, the rest by code point."""
    leading = [
        F.array_repeat(F.lit(label), _count_occurrences(mentions, label))
        for label in order
    ]
    remaining = F.sort_array(F.filter(mentions, lambda label: ~label.isin(*order)))
    return F.array_join(F.concat(*leading, remaining), ",")


def split_labels(labels: ColumnOrName) -> Column:
    """Split ``join_labels`` output. A post without mentions yields one empty label (volume 1)."""
    return F.split(labels, ",")
