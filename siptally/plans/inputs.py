"""Shared helpers for loading and exporting query inputs."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.lexicon import Lexicon
from siptally.operators.cube import clean_cube
from siptally.sources.archive import LOG_PREFIX, list_month_files, write_archive
from siptally.sources.cubes import write_cube_rows
from siptally.sources.scratch import make_scratch_path
from siptally.sources.tables import read_table


def load_drink_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the lexicon from the ``drink_terms`` table."""
    return Lexicon(read_table(spark, data_dir, "drink_terms"))


def load_posts_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    """Load the ``posts`` table and the lexicon to match it against."""
    return read_table(spark, data_dir, "posts"), load_drink_lexicon(spark, data_dir)


def load_monthly_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of ``monthly_counts``, including ``feed_id`` and ``cube_month``."""
    return clean_cube(read_table(spark, data_dir, "monthly_counts"))


def export_archive(
    spark: SparkSession, data_dir: str, months: Sequence[str]
) -> tuple[str, list[str]]:
    """Export ``months`` as daily gzip files; return the directory and the months that have data."""
    archive_dir = make_scratch_path(spark, "archive")
    month_filters = (
        F.col("file_name").startswith(LOG_PREFIX + month) for month in months
    )
    write_archive(
        read_table(spark, data_dir, "status_lines").filter(reduce(or_, month_filters)),
        archive_dir,
    )
    return archive_dir, [
        month for month in months if list_month_files(spark, archive_dir, month)
    ]


def export_cubes(spark: SparkSession, data_dir: str) -> list[str]:
    """Export ``monthly_counts`` as one CSV directory per month and return the paths."""
    monthly_counts = read_table(spark, data_dir, "monthly_counts")
    return write_cube_rows(
        monthly_counts, make_scratch_path(spark, "cubes"), by="cube_month"
    )
