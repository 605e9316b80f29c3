"""Schemas and readers for the Parquet source tables, plus local table and checksum helpers."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siptally.sources.files import create_file_stream_reader

# Explicit schemas avoid a schema inference pass and are required for streaming reads.
SCHEMAS = {
    "posts": """
        post_id bigint, user_id bigint, text string, lang string, created_at string,
        user struct<utc_offset: int, followers_count: int>, reply_to_id bigint,
        repost_of_id bigint, repost_of_user_id bigint, hashtags array<string>, client string,
        country string, received_at timestamp_ntz
    """,
    "status_lines": "line_id bigint, file_name string, line string",
    "monthly_counts": """
        feed_id bigint, cube_month string, col string, lang string, utc_offset string,
        hour string, count string
    """,
    "delete_notices": "post_id bigint, user_id bigint, deleted_at timestamp_ntz",
    "sense_labels": "post_id bigint, reviewer string, about_drink boolean",
    "drink_terms": "lang string, drink_type string, term string",
    "term_changes": """
        change_id bigint, changed_at timestamp_ntz, op string, lang string, drink_type string,
        term string
    """,
    "custom_terms": "dict_name string, lang string, category string, term string",
    "language_names": "lang string, lang_name string",
    "documents": "doc_id bigint, text string, lang string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows``, using Arrow so its plan needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def compute_table_checksum(df: DataFrame) -> str:
    """Compute a checksum of ``df`` that is independent of row order and partitioning."""
    hash_sum_expr = "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38, 0)))"
    return df.selectExpr(f"concat_ws(':', count(*), {hash_sum_expr})").first()[0]
