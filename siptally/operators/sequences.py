"""Skew-resistant windowing and sessionization of each author's posts in time order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siptally.functions.clock import seconds_interval
from siptally.functions.labels import post_categories
from siptally.sources.scratch import materialize

SESSION_SCHEMA = """
    user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, posts bigint,
    mentions bigint, drink_types array<string>
"""


def with_previous_value(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``: the last non-null ``value_col`` among earlier rows with the same ``key``.

    A window partitioned by ``key`` would send all rows of a hot key to one task. Instead, rows are
    range-partitioned by ``key`` and ``order``. Each partition is scanned independently and seeded
    with the last value from earlier partitions. Rows with different values must not tie on
    ``order``.
    """
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    by_range = df.repartitionByRange(key, *order).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned = materialize(by_range, "slices")

    def lag_non_null(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Only a partition's last key can continue into the next, so one row per partition is enough.
    boundary_values = (
        partitioned.groupBy("slice")
        .agg(
            F.max(
                F.when(F.isnotnull(value_col), F.struct(key, *order, value_col))
            ).alias("tail")
        )
        .select("slice", lag_non_null("tail", [], ["slice"]).alias("tail"))
    )
    previous_sql = f"coalesce(previous, if(tail.{key} = {key}, tail.{value_col}, NULL)) AS previous"
    return (
        partitioned.withColumn(
            "previous", lag_non_null(value_col, [key, "slice"], order)
        )
        .join(F.broadcast(boundary_values), "slice")
        .select(*df.columns, F.expr(previous_sql))
    )


def build_partial_sessions(posts: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate timestamped, tagged posts by author and tumbling window of ``gap_seconds``.

    An author's posts in one window always belong to the same session. The number of output rows
    per author is bounded by the time range rather than the number of posts.
    """
    single_post_sessions = posts.select(
        "user_id",
        F.window("created_ts", f"{gap_seconds} seconds").alias("session"),
        F.expr("created_ts AS session_start"),
        F.expr("created_ts AS session_end"),
        F.expr("1 AS posts"),
        F.expr("size(mentions) AS mentions"),
        post_categories("mentions").alias("drink_types"),
    )
    return _aggregate_sessions(single_post_sessions)


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each author's sessions that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "opens", F.col("session_start") > previous_end + seconds_interval(gap_seconds)
    )
    return _aggregate_sessions(
        flagged.withColumn("session", F.count_if("opens").over(window))
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate to one row per author and ``session``."""
    return (
        sessions.groupBy("user_id", "session")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(posts) AS posts"),
            F.expr("sum(mentions) AS mentions"),
            F.expr("array_distinct(flatten(collect_set(drink_types))) AS drink_types"),
        )
        .drop("session")
    )
