"""Streaming jobs that produce post-level output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.functions.clock import epoch_seconds, seconds_interval
from siptally.lexicon import Lexicon
from siptally.operators.matching import explode_category_counts
from siptally.streaming.base import MatchingJob, deduplicate_within_batches


class MentionFeed(MatchingJob):
    """Emit one row per post and mentioned category, deduplicating redelivered posts."""

    schema = """
        post_id bigint, drink_type string, mentions int, user_id bigint, lang string,
        received_at timestamp_ntz
    """

    def transform(self, posts: DataFrame) -> DataFrame:
        return self.candidates(posts, "user_id", "received_at")

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        counts = explode_category_counts(self.confirmed(batch_df))
        self.table.append(counts.withColumnRenamed("n", "mentions"), change_id)


class DeletedMentions(MatchingJob):
    """Find posts with mentions that were deleted within ``within_seconds`` of being received.

    The delete notice may be timestamped before or after the post was received, and either may
    arrive first. Each matching pair is appended to the table as it is found, and the result keeps
    the earliest notice for each post.
    """

    schema = """
        post_id bigint, lang string, mentions int, received_at timestamp_ntz,
        deleted_at timestamp_ntz
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        within_seconds: int = 24 * 3600,
    ):
        super().__init__(spark, output, lexicon)
        self.within_seconds = within_seconds

    def transform(self, posts: DataFrame, notices: DataFrame) -> DataFrame:
        max_gap = seconds_interval(self.within_seconds)

        def time_bucket(timestamp: Column) -> Column:
            return F.floor(epoch_seconds(timestamp) / (2 * self.within_seconds + 1))

        # Adding a time bucket to the join key reduces skew from posts with many delete notices.
        deleted_at = F.col("deleted_at")
        received_at = F.col("received_at")
        candidate_buckets = F.explode(
            F.sequence(
                time_bucket(deleted_at - max_gap), time_bucket(deleted_at + max_gap)
            )
        )
        deletions = deduplicate_within_batches(
            notices.select("post_id", "deleted_at"), "post_id", "deleted_at"
        )
        return (
            self.candidates(posts, "received_at")
            .withColumn("period", time_bucket(received_at))
            .join(
                deletions.withColumn("period", candidate_buckets), ["post_id", "period"]
            )
            .filter(F.abs(deleted_at - received_at) <= max_gap)
        )

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        self.table.append(
            self.confirmed(batch_df).withColumn("mentions", F.size("mentions")),
            change_id,
        )

    def result(self) -> DataFrame:
        pairs_by_post = self.table.read().groupBy(
            "post_id", "lang", "mentions", "received_at"
        )
        return pairs_by_post.agg(F.expr("min(deleted_at) AS deleted_at"))
