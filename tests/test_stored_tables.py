from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from siptally.jobs import upkeep
from siptally.operators.cube import build_daily_cube
from siptally.plans.inputs import load_posts_and_lexicon
from siptally.sources.files import Storage
from siptally.sources.stored import StoredTable
from siptally.sources.tables import create_local_table, read_table
from tests.helpers import (
    MORNING,
    assert_rows,
    make_post,
    make_posts_df,
    collect_rows,
    stop,
)

SCHEMA = "key string, n int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA)


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("key", "string"), ("n", "int")]
    assert table.read().isEmpty()
    assert table.unused_files() == []


def test_append_is_idempotent_only_with_change_id(spark, table):
    for change_id in ("load", "load", None, None):
        table.append(create_local_table(spark, [(change_id, 1)], SCHEMA), change_id)
    assert_rows(table.read(), [("load", 1), (None, 1), (None, 1)])


def test_history_limit_retains_only_latest_change_ids(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, memory=2)
    for change_id in "abcde":
        table.append(create_local_table(spark, [(change_id, 1)], SCHEMA), change_id)
    assert [change_id for change_id in "abcde" if table.has_applied(change_id)] == [
        "d",
        "e",
    ]
    assert table.read().count() == 5


def test_appends_compact_small_files_and_remain_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("siptally.sources.stored.COMPACT_EVERY", 3)
    table = StoredTable(spark, str(tmp_path), SCHEMA, memory=1)
    for change_id in "abccdee":
        table.append(create_local_table(spark, [(change_id, 1)], SCHEMA), change_id)
    assert_rows(table.read(), [(change_id, 1) for change_id in "abcde"])
    assert len(table.read().inputFiles()) == 1


def test_compaction_preserves_large_files_and_earlier_snapshots(spark, table):
    table.compact()
    table.append(
        spark.range(0, 2_000, 1, 1).selectExpr("md5(string(id)) AS key", "1 AS n")
    )
    (large_file,) = table.read().inputFiles()
    for key in ("a", None):
        table.append(create_local_table(spark, [(key, 2)], SCHEMA))
    snapshot_df = table.read()
    table.compact(small_bytes=10_000)
    assert (
        len(table.read().inputFiles()) == 2 and large_file in table.read().inputFiles()
    )
    assert_rows(table.read(), collect_rows(snapshot_df))


def test_upsert_replaces_matching_keys_and_preserves_earlier_snapshots(spark, table):
    original_rows = [("a", 1), ("b", 1), (None, 1)]
    table.append(create_local_table(spark, original_rows, SCHEMA))
    snapshot_df = table.read()
    table.upsert(
        create_local_table(spark, [("b", None), ("c", 2), (None, 2)], SCHEMA), ["key"]
    )
    assert_rows(table.read(), [("a", 1), ("b", None), ("c", 2), (None, 2)])
    assert_rows(snapshot_df, original_rows)


def test_later_concurrent_commit_fails(spark, table):
    def append_concurrently(existing_df):
        table.append(create_local_table(spark, [("first", 1)], SCHEMA))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite(append_concurrently)
    assert collect_rows(table.read()) == [("first", 1)]


def test_out_of_order_and_repeated_loads_match_full_recompute(
    spark, tmp_path, awkward_dir
):
    posts, lexicon = load_posts_and_lexicon(spark, awkward_dir)
    table = upkeep.daily_count_table(spark, str(tmp_path))
    for load_id in "20120":
        upkeep.merge_load(
            table, posts.filter(f"pmod(post_id, 3) = {load_id}"), lexicon, load_id
        )
    assert_rows(
        table.read(),
        collect_rows(build_daily_cube(posts, lexicon).select(table.read().columns)),
    )


def test_failed_load_can_be_retried(spark, tmp_path, lexicon):
    table = upkeep.daily_count_table(spark, str(tmp_path))
    upkeep.merge_load(
        table, make_posts_df(spark, [make_post(1, "tea")]), lexicon, "october"
    )
    late_posts = make_posts_df(
        spark, [make_post(2, "tea"), make_post(3, "", at=MORNING + timedelta(40))]
    )
    failing_posts = late_posts.repartition(2).withColumn(
        "text", F.expr("if(post_id = 3, raise_error('stopped'), text)")
    )
    with pytest.raises(PySparkException):
        upkeep.merge_load(table, failing_posts, lexicon, "november")
    assert collect_rows(table.read()) == [(date(2014, 10, 1), "en", "tea", 1)]

    upkeep.merge_load(table, late_posts, lexicon, "november")
    expected = [
        (date(2014, 10, 1), "en", "tea", 2),
        (date(2014, 11, 10), "en", None, 1),
    ]
    assert_rows(table.read(), expected)


@pytest.fixture
def stored_posts(spark, tmp_path):
    table = upkeep.post_table(spark, str(tmp_path))
    for post_ids in ([1, 1, 2], [2, 3], [4]):
        upkeep.store_posts(
            table,
            make_posts_df(spark, [make_post(post_id, "tea") for post_id in post_ids]),
        )
    return table


def notices(spark, *post_ids):
    return create_local_table(
        spark, [(post_id,) for post_id in post_ids], "post_id bigint"
    )


def test_delete_notices_rewrite_only_affected_files(spark, stored_posts):
    files_before = set(stored_posts.read().inputFiles())
    upkeep.apply_delete_notices(stored_posts, notices(spark, 1, 1, 4, 99))
    files_after = set(stored_posts.read().inputFiles())
    assert_rows(stored_posts.read().select("post_id"), [(2,), (3,)])
    assert collect_rows(
        spark.read.parquet(*files_before & files_after).select("post_id")
    ) == [(3,)]
    superseded_df = spark.read.parquet(*stored_posts.unused_files())
    assert_rows(superseded_df.select("post_id"), [(1,), (2,), (4,)])

    upkeep.apply_delete_notices(stored_posts, notices(spark, 1, 1, 4, 99))
    assert set(stored_posts.read().inputFiles()) == files_after


def test_failed_delete_causes_no_data_loss(spark, stored_posts, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Storage, "rename", stop)
        upkeep.apply_delete_notices(stored_posts, notices(spark, 1))
    assert stored_posts.read().count() == 4

    upkeep.apply_delete_notices(stored_posts, notices(spark, 1))
    assert_rows(stored_posts.read().select("post_id"), [(2,), (3,), (4,)])


def test_merge_term_changes_is_idempotent(spark, tmp_path, awkward_dir, lexicon):
    changes = read_table(spark, awkward_dir, "term_changes")
    merged_once, merged_twice = (
        upkeep.merge_term_changes(
            upkeep.lexicon_table(spark, str(tmp_path), lexicon), changes
        )
        for _ in range(2)
    )
    assert merged_once.inline == merged_twice.inline != lexicon.inline
