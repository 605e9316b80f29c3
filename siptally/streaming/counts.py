"""Streaming count aggregations. State is keyed by category and language or time, not by post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.functions.clock import seconds_interval
from siptally.functions.numbers import ratio
from siptally.lexicon import FULL, Lexicon, Profile
from siptally.operators.cube import (
    CUBE_SCHEMA,
    mention_cube,
    merge_cubes,
    sum_counts,
    clean_cube,
)
from siptally.operators.matching import find_terms, tag_mentions
from siptally.operators.ordering import top_ranked
from siptally.operators.posts import filter_lexicon_languages, parse_post_timestamps
from siptally.operators.shares import language_category_share
from siptally.sources.stored import StoredTable
from siptally.sources.tables import SCHEMAS
from siptally.streaming.base import MatchingJob, StreamJob


class MentionCube(MatchingJob):
    """Maintain a cumulative mention cube by merging each batch's cube into the table."""

    schema = CUBE_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        profile: Profile = FULL,
    ):
        super().__init__(spark, output, lexicon)
        self.profile = profile

    def transform(self, posts_df: DataFrame) -> DataFrame:
        return posts_df

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        batch_cube_df = mention_cube(batch_df, self.lexicon, self.profile)
        self.table.rewrite(
            lambda existing_df: merge_cubes(existing_df, batch_cube_df), change_id
        )


class LanguageReport(StreamJob):
    """Maintain the language share report over all ingested cube rows.

    New input changes a language's total volume, and therefore every report row for that language.
    """

    schema = (
        "lang string, drink_type string, count bigint, num bigint, percentage double"
    )
    output_mode = "complete"

    def transform(self, raw_cube_df: DataFrame) -> DataFrame:
        return sum_counts(clean_cube(raw_cube_df), ["lang", "drink_type"])

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        self.table.upsert(
            language_category_share(batch_df), ["lang", "drink_type"], change_id
        )


class HourlyShare(MatchingJob):
    """Compute the mention rate per UTC hour of event time, excluding late posts.

    A post is late if it was received more than ``lateness_seconds`` after it was created. Unlike a
    watermark, this check depends only on the row and not on arrival order. Late posts are counted
    separately and stored in the ``late_posts`` table.
    """

    schema = """
        window_start timestamp_ntz, posts bigint, late_posts bigint, mentions bigint, volume bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        lateness_seconds: int = 2 * 3600,
    ):
        super().__init__(spark, output, lexicon)
        self.lateness_seconds = lateness_seconds
        self.late_posts = StoredTable(
            spark, f"{output}/late", SCHEMAS["posts"], memory=1
        )

    def transform(self, posts_df: DataFrame) -> DataFrame:
        deadline = F.col("created_ts") + seconds_interval(self.lateness_seconds)
        timestamped_df = parse_post_timestamps(
            filter_lexicon_languages(posts_df, self.lexicon)
        )
        return timestamped_df.withColumn("late", F.col("received_at") > deadline)

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        self.late_posts.append(batch_df.filter("late"), change_id)
        increments_df = (
            tag_mentions(batch_df, self.lexicon)
            .withColumn("window", F.window("created_ts", "1 hour"))
            .selectExpr(
                "window.start AS window_start",
                "if(late, 0, 1) AS posts",
                "if(late, 1, 0) AS late_posts",
                "if(late, 0, size(mentions)) AS mentions",
                "if(late, 0, greatest(size(mentions), 1)) AS volume",
            )
        )
        sum_exprs = [
            F.sum(measure).alias(measure) for measure in increments_df.columns[1:]
        ]
        self.table.rewrite(
            lambda existing_df: existing_df.unionByName(increments_df)
            .groupBy("window_start")
            .agg(*sum_exprs),
            change_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn("percentage", ratio("mentions", "volume"))


class SlidingTopTerms(MatchingJob):
    """Rank each language's ``top`` terms in ``days``-day windows starting at every UTC midnight.

    The state holds daily counts. Sliding windows aggregate those counts rather than raw posts.
    """

    schema = "window_start timestamp_ntz, lang string, term string, occurrences bigint, rank int"
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lexicon: Lexicon,
        days: int = 7,
        top: int = 3,
    ):
        super().__init__(spark, output, lexicon)
        self.days = days
        self.top = top

    def transform(self, posts_df: DataFrame) -> DataFrame:
        matches_df = parse_post_timestamps(find_terms(posts_df, self.lexicon))
        return matches_df.groupBy(
            F.to_date("created_ts").alias("day"), "lang", "term"
        ).count()

    def store(self, batch_df: DataFrame, change_id: str) -> None:
        window = F.window(
            F.col("day").cast("timestamp_ntz"), f"{self.days} days", "1 day"
        )
        windowed_df = batch_df.withColumn("window", window).selectExpr(
            "*", "window.start window_start"
        )
        counts_df = sum_counts(
            windowed_df, ["window_start", "lang", "term"], "occurrences"
        )
        sort_order = [F.desc("occurrences"), "term"]
        ranked_df = top_ranked(
            counts_df, ["window_start", "lang"], sort_order, self.top
        )
        self.table.rewrite(lambda _: ranked_df, change_id)
