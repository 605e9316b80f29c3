"""Maintenance of a stored copy of the ``posts`` table."""

from pyspark.sql import DataFrame, SparkSession

from siptally.jobs import upkeep
from siptally.sources.scratch import make_scratch_path
from siptally.sources.tables import read_table


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``delete_notices`` to a stored copy of ``posts`` and return the remaining posts."""
    table = upkeep.post_table(spark, make_scratch_path(spark, "stored-posts"))
    upkeep.store_posts(table, read_table(spark, data_dir, "posts"))
    upkeep.apply_delete_notices(table, read_table(spark, data_dir, "delete_notices"))
    return table.read().select("post_id", "user_id", "lang", "text", "received_at")


APPLY_DELETE_NOTICES_SQL = """
    SELECT DISTINCT post_id, user_id, lang, text, received_at FROM posts
    WHERE post_id NOT IN (SELECT post_id FROM delete_notices)
"""
