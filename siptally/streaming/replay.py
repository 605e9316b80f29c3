"""Replay historical data through a streaming job to backfill its state or test it."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siptally.sources.archive import stream_posts, write_archive
from siptally.sources.cubes import stream_cube_rows, write_cube_rows
from siptally.sources.files import Storage
from siptally.sources.tables import stream_table
from siptally.streaming.base import StreamJob


@dataclass(frozen=True)
class Feed:
    """Files staged in ``outbox``, and the ``stream`` that reads them once moved to ``inbox``."""

    outbox: str
    inbox: str
    stream: DataFrame

    def deliver(self, remaining_deliveries: int) -> None:
        """Move the next files to ``inbox`` in name order, split evenly over remaining deliveries."""
        storage = Storage(self.stream.sparkSession, self.outbox)
        pending_files = storage.names(self.outbox)
        for name in pending_files[
            : math.ceil(len(pending_files) / remaining_deliveries)
        ]:
            storage.rename(f"{self.outbox}/{name}", f"{self.inbox}/{name}")


def _prepare_feed_folders(df: DataFrame, base_dir: str) -> tuple[str, str]:
    inbox = f"{base_dir}/inbox"
    Storage(df.sparkSession, base_dir).make_folder(inbox)
    return f"{base_dir}/outbox", inbox


def create_log_feed(lines: DataFrame, base_dir: str) -> Feed:
    """Stage log lines as daily gzip files and return a feed that streams them as posts."""
    outbox, inbox = _prepare_feed_folders(lines, base_dir)
    write_archive(lines, outbox)
    return Feed(outbox, inbox, stream_posts(lines.sparkSession, inbox))


def create_cube_feed(cube_rows: DataFrame, base_dir: str) -> Feed:
    """Stage cube rows as monthly CSV files and return a feed that streams them."""
    outbox, inbox = _prepare_feed_folders(cube_rows, base_dir)
    write_cube_rows(cube_rows, outbox, by="cube_month")
    return Feed(outbox, inbox, stream_cube_rows(cube_rows.sparkSession, inbox))


def create_table_feed(
    df: DataFrame, base_dir: str, min_files: int = 6, schema: str | None = None
) -> Feed:
    """Stage ``df`` as enough Parquet files for several deliveries, streamed with ``schema``."""
    outbox, inbox = _prepare_feed_folders(df, base_dir)
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_files))
    # Small row groups let many tasks read the few files of one delivery in parallel.
    writer.option("parquet.block.size", 8 * 1024 * 1024).parquet(outbox)
    return Feed(
        outbox, inbox, stream_table(df.sparkSession, inbox, schema or df.schema)
    )


def replay(job: StreamJob, *feeds: Feed, deliveries: int = 3) -> DataFrame:
    """Run ``job`` over all data in ``feeds`` and return its result.

    The job stops after each delivery and resumes from its checkpoint, as a scheduled job would.
    """
    for remaining_deliveries in range(deliveries, 0, -1):
        for feed in feeds:
            feed.deliver(remaining_deliveries)
        job.start(*(feed.stream for feed in feeds)).awaitTermination()
    return job.result()
