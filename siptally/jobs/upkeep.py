"""Incremental maintenance of the daily counts, posts and lexicon tables."""

from pyspark.sql import DataFrame, SparkSession

from siptally.lexicon import Lexicon
from siptally.lexicon.entries import ENTRY_SCHEMA
from siptally.operators.cube import build_daily_cube, sum_counts
from siptally.operators.lexicon_changes import apply_changes
from siptally.sources.stored import StoredTable
from siptally.sources.tables import SCHEMAS


def daily_count_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the table of counts by post creation date, language and category."""
    return StoredTable(
        spark, table_dir, "day date, lang string, drink_type string, count bigint"
    )


def merge_load(
    table: StoredTable, posts: DataFrame, lexicon: Lexicon, load_id: str
) -> None:
    """Merge the counts from a batch of posts, which may span any dates, into the daily table.

    Idempotent and atomic: a repeated ``load_id`` or an interrupted run leaves the table unchanged.
    """

    def merge_counts(existing: DataFrame) -> DataFrame:
        combined = existing.unionByName(build_daily_cube(posts, lexicon))
        return sum_counts(combined, ["day", "lang", "drink_type"])

    table.rewrite(merge_counts, change=load_id)


def post_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the posts table."""
    return StoredTable(spark, table_dir, SCHEMAS["posts"])


def store_posts(table: StoredTable, posts: DataFrame) -> None:
    """Deduplicate ``posts`` and append those whose ``post_id`` is not already in the table."""
    existing_ids = table.read().select("post_id")
    table.append(posts.distinct().join(existing_ids, "post_id", "left_anti"))


def apply_delete_notices(table: StoredTable, notices: DataFrame) -> None:
    """Delete the posts listed in ``notices``, rewriting only the affected files.

    A notice can arrive before its post, so pass all notices received so far. Deleted data remains
    in ``table.unused_files()`` until a retention job purges those files.
    """
    deleted_ids = notices.select("post_id").distinct()
    table.rewrite(
        lambda existing: existing.join(deleted_ids, "post_id", "left_anti"),
        affected=lambda existing: existing.join(deleted_ids, "post_id", "left_semi"),
    )


def lexicon_table(spark: SparkSession, table_dir: str, initial: Lexicon) -> StoredTable:
    """Return the lexicon table, seeding it with ``initial`` if it is new."""
    table = StoredTable(spark, table_dir, ENTRY_SCHEMA)
    table.append(initial.entries, change="initial")
    return table


def merge_term_changes(table: StoredTable, changes: DataFrame) -> Lexicon:
    """Apply the latest change for each entry to the table and return the updated lexicon."""
    table.rewrite(lambda entries: apply_changes(entries, changes))
    return Lexicon(table.read())
