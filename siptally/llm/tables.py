"""Document keys and helpers for materializing intermediate results."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siptally.llm.batches import temp_column_name
from siptally.operators.joins import HOT_KEY_ROWS
from siptally.sources.scratch import materialize_with_metrics

# Composite key that identifies and orders documents. Unlike a generated row number, it is
# deterministic across scans and task retries.
KEY = ["rank_id", "text_hash"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_columns() -> list[Column]:
    """Derive the ``KEY`` columns from ``doc_id`` and ``text``. Neither key column is ever null."""
    return [
        F.expr(f"coalesce(CAST(doc_id AS bigint), {2**63 - 1}) AS rank_id"),
        F.expr(
            "xxhash64(coalesce(text, ''), text IS NULL, doc_id IS NULL) AS text_hash"
        ),
    ]


def join_as_struct(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``annotations`` on ``KEY`` as a struct column; also return its generated name."""
    struct_col = temp_column_name()
    join_conditions = [
        key_expr == F.col(struct_col)[key] for key_expr, key in zip(key_columns(), KEY)
    ]
    return (
        docs.join(
            annotations.select(F.struct("*").alias(struct_col)), join_conditions, how
        ),
        struct_col,
    )


def find_hot_keys(counts: DataFrame, key: str, limit: int = 1_000) -> list[int]:
    """Return the hot key hashes for ``salted_join``, given the ``count`` of each ``key``."""
    most_frequent = counts.filter(F.col("count") >= HOT_KEY_ROWS).orderBy(
        F.desc("count")
    )
    return [row[0] for row in most_frequent.select(F.xxhash64(key)).take(limit)]


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and return a DataFrame that reads it."""
    return store_with_metrics(df, label, F.count("*"))[0]


def store_with_metrics(
    df: DataFrame, label: str, *totals: Column
) -> tuple[DataFrame, list[Any]]:
    """Like ``store``, but also return the ``totals`` aggregates, computed in the same pass.

    The step's shuffle files are never reused, so Spark is configured to clean them up immediately.
    A job then only needs enough local disk for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_with_metrics(df, label, *totals)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
