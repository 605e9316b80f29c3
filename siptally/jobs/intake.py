"""Ingestion jobs for external log lines, cube files and dictionaries.

Each job keeps valid records and quarantines the rest with a rejection reason.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.operators.archive_quality import classify_lines
from siptally.operators.cube import normalize_cube, with_validation_verdict
from siptally.operators.dictionaries import clean_entries, with_rejection_reason
from siptally.sources.files import Storage, prepare_output_folder
from siptally.sources.stored import write_table

_INGESTED_SCHEMA = """
    line_id bigint, file_name string, line string, outcome string, post_id bigint, text string,
    lang string, created_ts timestamp_ntz, utc_offset int, load string, area string, day date
"""


def ingest_lines(lines: DataFrame, root: str, load: str) -> None:
    """Validate one ``load`` of log lines and write it under ``root``, unless already ingested.

    A single pass writes three areas: ``posts`` (typed and partitioned by UTC creation date),
    ``quarantine`` (the raw text of invalid lines) and ``skipped`` (blank lines and notices).
    """
    if not re.fullmatch(r"[\w.-]+", load):
        raise ValueError(
            f"a load is named by letters, digits, dots and hyphens, not {load!r}"
        )
    spark = lines.sparkSession
    load_dir = f"{root}/load={load}"
    if not prepare_output_folder(spark, load_dir):
        return
    area_sql = """
        CASE WHEN outcome = 'post' THEN 'posts'
             WHEN outcome IN ('blank', 'notice') THEN 'skipped'
             ELSE 'quarantine' END
    """
    routed_lines = (
        classify_lines(lines.select("line_id", "file_name", "line"))
        .withColumns({"area": F.expr(area_sql), "day": F.to_date("created_ts")})
        .withColumn("line", F.expr("if(area = 'quarantine', line, NULL)"))
    )
    with Storage(spark, root).publishing(load_dir) as staging_dir:
        routed_lines.hint("rebalance", "area", "day").write.partitionBy(
            "area", "day"
        ).parquet(staging_dir)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Read all completed loads. Filters on ``load``, ``area`` and ``day`` prune partitions."""
    storage = Storage(spark, root)
    load_dirs = [f"{root}/{name}" for name in storage.names(root)]
    reader = spark.read.schema(_INGESTED_SCHEMA).option("basePath", root)
    return reader.parquet(*filter(storage.is_complete, load_dirs))


def read_ingested_posts(spark: SparkSession, root: str) -> DataFrame:
    """Read the typed posts from all completed loads."""
    posts = read_ingested(spark, root).filter("area = 'posts'")
    return posts.select(
        "day", "post_id", "text", "lang", "created_ts", "utc_offset", "line_id"
    )


def read_quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read quarantined lines from all completed loads, with their source file and ``reason``."""
    quarantined = read_ingested(spark, root).filter("area = 'quarantine'")
    return quarantined.selectExpr(
        "load", "line_id", "file_name", "line", "outcome AS reason"
    )


def validate_cube_rows(raw_rows: DataFrame, output_dir: str) -> DataFrame:
    """Split external cube rows into ``cells`` (valid, typed) and ``quarantine`` (invalid, raw).

    Returns the row count and volume written per ``feed_id``, ``cube_month`` and ``verdict``.
    """
    classified_rows = with_validation_verdict(raw_rows)
    valid_rows = normalize_cube(
        classified_rows.filter("verdict = 'ok'").drop("verdict")
    )
    cells = write_table(valid_rows, f"{output_dir}/cells")
    quarantined = write_table(
        classified_rows.filter("verdict != 'ok'"), f"{output_dir}/quarantine"
    )
    return (
        cells.withColumn("verdict", F.lit("ok"))
        .unionByName(normalize_cube(quarantined))
        .groupBy("feed_id", "cube_month", "verdict")
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(count) AS volume"))
    )


def validate_dictionaries(terms: DataFrame, rejects_dir: str) -> DataFrame:
    """Write rejected dictionary rows with a ``reason`` and return the clean entries."""
    write_table(with_rejection_reason(terms).filter("reason IS NOT NULL"), rejects_dir)
    return clean_entries(terms)
