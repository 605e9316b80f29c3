"""Base classes for streaming jobs, with checkpointing, an output table and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siptally.lexicon import Lexicon
from siptally.operators.matching import find_posts_with_mentions
from siptally.operators.posts import filter_lexicon_languages
from siptally.session import STREAM_DEFAULTS, apply_default_settings
from siptally.sources.scratch import materialize
from siptally.sources.stored import StoredTable


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and table under ``output``.

    Each micro-batch commits with its own change ID, so replaying the last batch after a failure is
    idempotent. No job sets a watermark, so late data is never dropped.
    """

    schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = StoredTable(spark, f"{output}/table", self.schema, memory=1)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, change_id: str) -> None:
        """Apply one micro-batch of query output to the table."""

    def result(self) -> DataFrame:
        """Return the current result. Safe to call while the job is running."""
        return self.table.read()

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        With a trigger ``interval`` such as ``"1 minute"``, the job runs indefinitely. Otherwise it
        processes all available data and stops, which suits scheduled runs. The state store defaults
        to RocksDB unless the session configures another provider.
        """
        apply_default_settings(streams[0].sparkSession, STREAM_DEFAULTS)
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self._store_once)
            .trigger(**trigger)
            .start()
        )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        change_id = f"batch-{batch_id}"
        if self.table.has_applied(change_id):
            # Force evaluation, because Spark updates the state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, change_id)


class MatchingJob(StreamJob):
    """Base class for jobs that match posts against a lexicon that is fixed at startup.

    Posts are tagged before any stateful operator, so the state holds only posts with mentions. If
    the lexicon is too large for that, the post text is retained and matched by a per-batch join.
    """

    def __init__(self, spark: SparkSession, output: str, lexicon: Lexicon):
        super().__init__(spark, output)
        self.lexicon = lexicon

    def candidates(self, posts_df: DataFrame, *columns: str) -> DataFrame:
        """Return deduplicated candidate posts with ``lang``, ``columns``, and mentions or text."""
        if self.lexicon.in_place:
            return deduplicate_post_stream(
                find_posts_with_mentions(posts_df, self.lexicon),
                "lang",
                "mentions",
                *columns,
            )
        filtered_df = filter_lexicon_languages(posts_df, self.lexicon)
        return deduplicate_post_stream(filtered_df, "lang", "text", *columns)

    def confirmed(self, batch_df: DataFrame) -> DataFrame:
        """Filter a batch of ``candidates`` to the posts that have ``mentions``."""
        if self.lexicon.in_place:
            return batch_df
        return find_posts_with_mentions(
            materialize(batch_df, "candidates"), self.lexicon
        )


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate rows by ``keys`` within each Arrow batch, without a shuffle.

    Streaming joins and deduplication have no partial aggregation before their shuffle. This step
    prevents a row with millions of duplicates from skewing a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_post_stream(posts_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``post_id`` and ``columns`` and deduplicate by ``post_id``, with no time limit."""
    return deduplicate_within_batches(
        posts_df.select("post_id", *columns), "post_id"
    ).dropDuplicates(["post_id"])
