"""Scalable join helpers: size-checked broadcast joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 1024 * 1024

# A key is salted if it is among the HOT_KEYS most frequent and has at least HOT_KEY_ROWS rows.
HOT_KEYS = 100
HOT_KEY_ROWS = 10_000


def fits_broadcast(table: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Return whether ``table`` is at most ``limit`` bytes when serialized as JSON.

    Spark's own estimate is unreliable for a derived table, and by the time adaptive execution
    corrects it the other side of the join has been shuffled.
    """
    (size_bytes,) = table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return size_bytes <= limit


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if ``table`` fits within ``limit``; otherwise return it unchanged."""
    return F.broadcast(table) if fits_broadcast(table, limit) else table


def hot_keys(*key: str) -> Column:
    """Build an aggregate returning the hashes of skewed ``key`` values, for ``salted_join``.

    Uses a small sketch, intended to be collected as an observed metric while the table is written.
    """
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    key_hash = f"if({not_null}, xxhash64({', '.join(key)}), NULL)"
    top_keys = f"approx_top_k({key_hash}, {HOT_KEYS}, {20 * HOT_KEYS})"
    return F.expr(
        f"array_compact(filter({top_keys}, top -> top.count >= {HOT_KEY_ROWS}).item)"
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    hot_hashes: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or semi join, spreading the ``hot_keys`` of ``facts`` over all partitions.

    Only lookup rows with hot keys are replicated. The salt is a deterministic hash of the row, so
    a retried task sends each row to the same partition.
    """
    return join_salted(with_salt(facts, on, hot_hashes), lookup, on, hot_hashes, how)


def _get_salt_bucket_count(
    df: DataFrame, on: list[str], hot_hashes: Sequence[int]
) -> Column:
    n_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        F.when(F.xxhash64(*on).isin(*hot_hashes), n_buckets).otherwise(1).cast("bigint")
    )


def with_salt(facts: DataFrame, on: list[str], hot_hashes: Sequence[int]) -> DataFrame:
    """Add a ``salt`` column if there are hot keys. This is the first step of ``salted_join``."""
    if not hot_hashes:
        return facts
    return facts.withColumn(
        "salt",
        F.pmod(
            F.xxhash64(*facts.columns), _get_salt_bucket_count(facts, on, hot_hashes)
        ),
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    hot_hashes: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run the join step of ``salted_join``, so facts can be salted once and joined many times."""
    if not hot_hashes:
        return facts.join(lookup, on, how)
    replicated = lookup.withColumn(
        "salt",
        F.explode(
            F.sequence(F.lit(0), _get_salt_bucket_count(facts, on, hot_hashes) - 1)
        ),
    )
    return facts.join(replicated, [*on, "salt"], how).drop("salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast-join ``lookup`` if it fits; otherwise scan ``facts`` for hot keys and salt them."""
    if fits_broadcast(lookup, limit):
        return facts.join(F.broadcast(lookup), on, how)
    hot_hashes = [] if facts.isStreaming else facts.agg(hot_keys(*on)).first()[0]
    return salted_join(facts, lookup, on, hot_hashes, how)
