"""Tests for streaming jobs, covering late, duplicate and out-of-order data and failure recovery."""

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from siptally.sources.archive import stream_posts
from siptally.sources.cubes import stream_cube_rows
from siptally.sources.tables import SCHEMAS, create_local_table, stream_table
from siptally.streaming.authors import AudienceGrowth, DrinkSessions
from siptally.streaming.base import deduplicate_within_batches
from siptally.streaming.counts import (
    HourlyShare,
    LanguageReport,
    MentionCube,
    SlidingTopTerms,
)
from siptally.streaming.posts import DeletedMentions, MentionFeed
from tests.helpers import (
    MORNING,
    assert_rows,
    make_log_line,
    make_post,
    make_posts_df,
    collect_rows,
    stop,
    write_log,
)


class ParquetStreamSource:
    """A streaming test source backed by a directory of Parquet files."""

    def __init__(self, spark, source_dir, table):
        source_dir.mkdir()
        self.spark, self.folder = spark, str(source_dir)
        self.stream = stream_table(spark, self.folder, SCHEMAS[table])

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def deliver_posts(self, *posts):
        self.deliver(make_posts_df(self.spark, posts))


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "posts", "posts")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run(job, *sources):
    job.start(*(source.stream for source in sources)).awaitTermination()
    return job.result()


def timestamp_after(**duration):
    return MORNING + timedelta(**duration)


@pytest.mark.parametrize(
    "kind",
    [
        MentionCube,
        HourlyShare,
        SlidingTopTerms,
        MentionFeed,
        DrinkSessions,
        AudienceGrowth,
    ],
)
def test_job_recovers_from_failures_before_and_after_write(
    spark, inbox, output, lexicon, kind
):
    first_post = make_post(1, "tea cola")
    inbox.deliver_posts(first_post, make_post(2, "", at=timestamp_after(hours=1)))
    run(kind(spark, output, lexicon), inbox)
    inbox.deliver_posts(
        first_post,
        make_post(
            3, "tea", at=timestamp_after(days=-1), received_at=timestamp_after(days=1)
        ),
    )

    def store_then_fail(batch_df, change_id):
        kind(spark, output, lexicon).store(batch_df, change_id)
        stop()

    for failing_store in (stop, store_then_fail):
        failing_job = kind(spark, output, lexicon)
        failing_job.store = failing_store
        with pytest.raises(StreamingQueryException, match="stopped"):
            run(failing_job, inbox)

    inbox.deliver_posts(
        make_post(4, "tea", at=timestamp_after(minutes=5)),
        make_post(5, "tea", user_id=2),
    )
    expected_df = run(kind(spark, f"{output}-unbroken", lexicon), inbox)
    assert_rows(run(kind(spark, output, lexicon), inbox), collect_rows(expected_df))


def test_running_job_updates_table_after_each_batch(spark, inbox, output, lexicon):
    job = MentionCube(spark, output, lexicon)
    query = job.start(inbox.stream, interval="100 milliseconds")
    try:
        for total in (1, 2):
            inbox.deliver_posts(make_post(total, "tea"))
            query.processAllAvailable()
            assert collect_rows(job.result()) == [("tea", "en", 0, "08", total)]
    finally:
        query.stop()


def test_files_are_processed_regardless_of_age(spark, tmp_path, output, lexicon):
    job = MentionCube(spark, output, lexicon)
    log_dir = tmp_path / "logs"
    for day in ("2014-10-02", "2014-10-03"):
        write_log(log_dir, day, [make_log_line("tea")])
    log_stream = stream_posts(spark, str(log_dir), files_per_batch=1)
    job.start(log_stream).awaitTermination()
    assert job.table.has_applied("batch-1")

    write_log(log_dir, "2014-10-01", [make_log_line("tea")])
    os.utime(log_dir / "statuses.log.2014-10-01.gz", (MORNING.timestamp(),) * 2)
    job.start(log_stream).awaitTermination()
    assert collect_rows(job.result()) == [("tea", "en", 0, "08", 3)]


def test_batch_without_mentions_updates_language_shares(spark, tmp_path, output):
    job = LanguageReport(spark, output)
    cube_dir = tmp_path / "cubes"
    cube_dir.mkdir()
    for name, rows in [("a", "tea,en,0,08,1\ntea,es,0,08,1\n"), ("b", ",en,,,3\n")]:
        (cube_dir / f"{name}.csv").write_text("col,lang,utc_offset,hour,count\n" + rows)
        job.start(stream_cube_rows(spark, str(cube_dir))).awaitTermination()
    assert_rows(job.result(), [("en", "tea", 1, 4, 0.25), ("es", "tea", 1, 1, 1.0)])


def test_late_posts_are_routed_to_separate_table(spark, inbox, output, lexicon):
    late_post = make_post(2, "tea", received_at=timestamp_after(hours=2, seconds=1))
    inbox.deliver_posts(
        make_post(1, "tea tea", received_at=timestamp_after(hours=2)),
        late_post,
        make_post(3, None),
    )
    job = HourlyShare(spark, output, lexicon)
    assert collect_rows(run(job, inbox)) == [
        (MORNING.replace(minute=0), 2, 1, 2, 3, 2 / 3)
    ]
    assert collect_rows(job.late_posts.read()) == collect_rows(
        make_posts_df(spark, [late_post])
    )


def test_late_post_merges_two_sessions_across_midnight(spark, inbox, output, lexicon):
    midnight = MORNING.replace(hour=0, minute=0)
    gap = timedelta(minutes=30)
    job = DrinkSessions(spark, output, lexicon)
    next_session_start = midnight + 2 * gap + timedelta(seconds=1)
    inbox.deliver_posts(make_post(1, "tea", at=midnight - gap))
    run(job, inbox)
    inbox.deliver_posts(
        make_post(2, "cola tea", at=midnight + gap),
        make_post(3, "tea", at=next_session_start),
    )
    assert run(job, inbox).count() == 3

    inbox.deliver_posts(
        make_post(4, "tea", at=midnight), make_post(1, "tea", at=midnight - gap)
    )
    expected = [
        (1, midnight - gap, midnight + gap, 3, 4, 2),
        (1, next_session_start, next_session_start, 1, 1, 1),
    ]
    assert_rows(run(job, inbox), expected)


def test_sessions_of_other_days_are_not_rewritten(spark, inbox, output, lexicon):
    job = DrinkSessions(spark, output, lexicon)
    for day in (0, 5):
        inbox.deliver_posts(make_post(day, "tea", at=timestamp_after(days=day)))
        run(job, inbox)
    assert job.result().count() == 2
    assert job.table.unused_files() == []


def test_late_post_backdates_first_seen_date(spark, inbox, output, lexicon):
    job = AudienceGrowth(spark, output, lexicon)
    inbox.deliver_posts(make_post(1, "tea"), make_post(2, "tea", user_id=2))
    assert collect_rows(run(job, inbox)) == [("tea", date(2014, 10, 1), 2, 2)]

    inbox.deliver_posts(make_post(3, "tea", at=timestamp_after(days=-9)))
    inbox.deliver_posts(make_post(4, "tea", at=timestamp_after(days=1), user_id=2))
    expected = [("tea", date(2014, 9, 22), 1, 1), ("tea", date(2014, 10, 1), 1, 2)]
    assert_rows(run(job, inbox), expected)
    assert job.table.read().count() == 3


def test_posts_join_delete_notices_in_either_arrival_order(
    spark, tmp_path, inbox, output, lexicon
):
    job = DeletedMentions(spark, output, lexicon)
    notice_source = ParquetStreamSource(spark, tmp_path / "notices", "delete_notices")

    def deliver_notices(*notices):
        rows = [(post_id, None, timestamp) for post_id, timestamp in notices]
        notice_source.deliver(
            create_local_table(spark, rows, SCHEMAS["delete_notices"])
        )

    inbox.deliver_posts(make_post(1, "tea tea"), make_post(3, "nothing"))
    deliver_notices(
        (1, timestamp_after(hours=24)),
        (2, timestamp_after(hours=-25)),
        (2, timestamp_after(hours=1)),
        (3, MORNING),
    )
    assert collect_rows(run(job, inbox, notice_source)) == [
        (1, "en", 2, MORNING, timestamp_after(hours=24))
    ]

    inbox.deliver_posts(make_post(1, "tea tea"), make_post(2, "tea"))
    deliver_notices((1, timestamp_after(hours=-24)))
    expected = [
        (1, "en", 2, MORNING, timestamp_after(hours=-24)),
        (2, "en", 1, MORNING, timestamp_after(hours=1)),
    ]
    assert_rows(run(job, inbox, notice_source), expected)


def test_deduplicate_within_batches_reduces_duplicates_and_preserves_values(spark):
    df = spark.range(0, 100_000, 1, 2).selectExpr(
        f"if(id % 2 = 0, NULL, {2**63 - 1}) AS n", f"TIMESTAMP_NTZ '{MORNING}' AS time"
    )
    deduplicated_rows = collect_rows(deduplicate_within_batches(df, "n", "time"))
    assert set(deduplicated_rows) == {(None, MORNING), (2**63 - 1, MORNING)}
    assert len(deduplicated_rows) < 100
