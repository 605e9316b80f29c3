"""Streaming jobs that track author activity over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.functions.clock import seconds_interval
from siptally.lexicon import Lexicon
from siptally.operators.authors import filter_known_authors
from siptally.operators.matching import match_terms
from siptally.operators.posts import parse_post_timestamps
from siptally.operators.sequences import (
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from siptally.sources.scratch import materialize_with_metrics
from siptally.streaming.base import MatchingJob


class DrinkSessions(MatchingJob):
    """Sessionize each author's posts with mentions, allowing gaps of up to ``gap_seconds``.

    Spark's session windows must either finalize sessions with a watermark or re-emit all of them.
    This job instead stores sessions in a table clustered by day, and each batch rewrites only the
    files around its date range. An arbitrarily late post can thus extend a session or merge two.
    """

    schema = f"{SESSION_SCHEMA}, end_day date"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        gap_seconds: int = 30 * 60,
    ):
        super().__init__(spark, output, lexicon)
        self.gap_seconds = gap_seconds

    def transform(self, posts_df: DataFrame) -> DataFrame:
        return self.candidates(
            parse_post_timestamps(filter_known_authors(posts_df)),
            "user_id",
            "created_ts",
        )

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        gap = seconds_interval(self.gap_seconds)
        partial_sessions_df, (first_day, last_day) = materialize_with_metrics(
            build_partial_sessions(self.confirmed(batch_df), self.gap_seconds),
            "session-pieces",
            F.to_date(F.min("session_start") - gap),
            F.to_date(F.max("session_end") + gap),
        )
        if first_day is None:
            return

        def filter_overlapping_sessions(existing_df: DataFrame) -> DataFrame:
            # Parquet data skipping works on date columns, but not on timestamp_ntz.
            recent_df = existing_df.filter(F.col("end_day") >= first_day)
            return recent_df.filter(F.to_date("session_start") <= last_day)

        def merge_partial_sessions(existing_df: DataFrame) -> DataFrame:
            sessions_df = merge_sessions(
                existing_df.drop("end_day").unionByName(partial_sessions_df),
                self.gap_seconds,
            )
            with_end_day_df = sessions_df.withColumn(
                "end_day", F.to_date("session_end")
            )
            return with_end_day_df.hint("rebalance", "end_day")

        self.table.rewrite(
            merge_partial_sessions, change_id, affected=filter_overlapping_sessions
        )

    def result(self) -> DataFrame:
        sessions_df = self.table.read().withColumn("categories", F.size("drink_types"))
        return sessions_df.drop("drink_types", "end_day")


class AudienceGrowth(MatchingJob):
    """Count the authors who mention each category for the first time, by day.

    The state holds each author's first mention date per category. To minimize writes, a batch
    appends a row only when it sets that date or finds an earlier mention.
    """

    schema = "user_id bigint, drink_type string, day date"
    output_mode = "update"

    def transform(self, posts_df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        return (
            parse_post_timestamps(
                match_terms(filter_known_authors(posts_df), self.lexicon)
            )
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("user_id", "drink_type")
            .agg(
                F.expr("to_date(min(created_ts)) AS day"),
                F.expr("min_by(batch_time, created_ts) AS changed_at"),
            )
            .filter("changed_at = current_timestamp()")
        )

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        self.table.append(batch_df, change_id)

    def first_days(self) -> DataFrame:
        """Return the earliest mention ``day`` for each author and category."""
        return (
            self.table.read()
            .groupBy("user_id", "drink_type")
            .agg(F.expr("min(day) AS day"))
        )

    def result(self) -> DataFrame:
        running_total_expr = "sum(new_authors) OVER (PARTITION BY drink_type ORDER BY day) AS total_authors"
        by_day = self.first_days().groupBy("drink_type", "day")
        return by_day.agg(F.expr("count(*) AS new_authors")).selectExpr(
            "*", running_total_expr
        )
