"""Synthetic corpora and the edge-case rows that every operator must handle."""

import re

from pyspark.sql import functions as F

from siptally.sources.tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "naïve 語 😀\xa0x \x00",
    "w" * 70_000,
]

# Names that collide with the operators' internal columns or are awkward to reference.
CONFLICTING_COLUMNS = (
    "rank_id text_hash set_id salt count first row start earlier kind value a.b".split()
)


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_local_table(spark, rows, "doc_id bigint, text string")


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df, *output_columns):
    """Add columns whose names collide with an operator's internal columns and ``output_columns``."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *output_columns]}
    )


def preserves_conflicting_columns(rows):
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def generate_words(rng, length, vocabulary=5_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()
