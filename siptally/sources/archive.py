"""The raw archive: one gzip file of JSON lines per day, named ``statuses.log.YYYY-MM-DD.gz``."""

import re
import shutil
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from siptally.sources.files import Storage, create_file_stream_reader
from siptally.sources.json_lines import infer_fields, parse_lines
from siptally.sources.tables import create_local_table

LOG_PREFIX = "statuses.log."
LOG_SUFFIX = ".gz"

# Only these four fields are needed for counting; the parser skips all others.
POST_SCHEMA = (
    "text string, lang string, created_at string, user struct<utc_offset: int>"
)


def check_month(month: str) -> str:
    """Validate and return a ``YYYY-MM`` month, since it is used in paths and glob patterns."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    return month


def parse_posts(lines_df: DataFrame, schema: str = POST_SCHEMA) -> DataFrame:
    """Parse ``line`` with ``schema``, dropping lines that are not a single JSON object."""
    return (
        parse_lines(lines_df.select("line"), schema)
        .filter("is_object")
        .drop("line", "is_object")
    )


def read_posts(
    spark: SparkSession, path: str | list[str], schema: str | None = POST_SCHEMA
) -> DataFrame:
    """Read posts from plain or compressed JSON Lines files, folders or glob patterns.

    With ``schema=None``, the ``POST_SCHEMA`` fields keep their declared types and all other fields
    are inferred. This requires an extra scan of the files and returns the same set of posts.
    """
    lines_df = (
        spark.read.option("recursiveFileLookup", True)
        .format("text")
        .load(path)
        .toDF("line")
    )
    if schema is not None:
        return parse_posts(lines_df, schema)
    declared_schema = StructType.fromDDL(POST_SCHEMA)
    inferred_post_schema, inferred_user_schema = infer_fields(lines_df, "$", "$.user")
    user = F.struct(
        "user.*",
        *_extract_extra_fields(
            "$.user", inferred_user_schema, declared_schema["user"].dataType
        ),
    )
    posts_df = parse_lines(lines_df, POST_SCHEMA).filter("is_object")
    posts_df = posts_df.withColumn("user", F.when(F.isnotnull("user"), user))
    return posts_df.select(
        *declared_schema.names,
        *_extract_extra_fields("$", inferred_post_schema, declared_schema),
    )


def _extract_extra_fields(
    json_path: str, inferred_schema: StructType, declared_schema: StructType
) -> Iterator[Column]:
    """Yield the undeclared fields at ``json_path``, deduplicated by case-insensitive name."""
    # Access fields by position, because some names may differ only in case.
    positional_schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(inferred_schema)]
    )
    value = F.try_variant_get(F.try_parse_json("line"), json_path, "variant")
    seen_names = {name.lower() for name in declared_schema.names}
    for index, name in enumerate(inferred_schema.names):
        if name.lower() not in seen_names:
            seen_names.add(name.lower())
            yield value.try_cast(inferred_schema).cast(positional_schema)[
                str(index)
            ].alias(name)


def list_month_files(spark: SparkSession, archive_path: str, month: str) -> list[str]:
    """List the archive file names for ``month``, matching on file name, not ``created_at``."""
    pattern = f"{LOG_PREFIX}{check_month(month)}*{LOG_SUFFIX}"
    return Storage(spark, archive_path).matching(archive_path, pattern)


def read_posts_month(
    spark: SparkSession,
    archive_path: str,
    month: str,
    file_names: list[str] | None = None,
) -> DataFrame:
    """Read one month of posts, optionally reusing ``file_names`` from ``list_month_files``.

    Raises ``FileNotFoundError`` if the month has no files. Otherwise it would produce an empty
    result and be treated as complete.
    """
    file_names = file_names or list_month_files(spark, archive_path, month)
    if not file_names:
        raise FileNotFoundError(f"{archive_path} holds no files for {month}")
    escaped_names = (re.sub(r"[][{}*?\\]", r"\\\g<0>", name) for name in file_names)
    return read_posts(spark, [f"{archive_path}/{name}" for name in escaped_names])


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log lines with their ``file_name`` and a unique ``line_id``.

    IDs increase within a file and depend only on the file scan, so they are stable on task retry.
    """
    lines_df = spark.read.option("recursiveFileLookup", True).format("text").load(path)
    return lines_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def stream_posts(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the log files that land in ``folder`` as a stream of posts."""
    lines_df = (
        create_file_stream_reader(spark, files_per_batch).format("text").load(folder)
    )
    return parse_posts(lines_df.toDF("line"))


def write_archive(lines_df: DataFrame, archive_path: str) -> None:
    """Write log lines to a new folder, one file per ``file_name`` regardless of size.

    Large days are compressed in parallel as part files, since concatenated gzip members form a
    valid gzip file. Readers infer the codec from the extension, so names without ``.gz`` are
    written as plain text. Names with a leading dot or underscore are prefixed with ``log`` so that
    Spark does not skip them as hidden files.
    """
    storage = Storage(lines_df.sparkSession, archive_path)
    with storage.staging(archive_path) as staging_path:
        rebalanced_df = lines_df.select("file_name", "line").hint(
            "rebalance", "file_name"
        )
        writer = rebalanced_df.write.partitionBy("file_name").option(
            "zlib.compress.level", "BEST_SPEED"
        )
        writer.text(staging_path, compression="gzip")
        staged_files, files_to_concat = {}, []
        for partition in storage.names(staging_path):
            name = re.sub(
                r"\A(?=[._])", "log", unquote(partition.removeprefix("file_name="))
            )
            part_files = [
                f"{partition}/{part_file}"
                for part_file in storage.names(f"{staging_path}/{partition}")
            ]
            if len(part_files) == 1 and name.endswith(LOG_SUFFIX):
                staged_files[name] = part_files[0]
            else:
                files_to_concat.append((name, part_files))
        if files_to_concat:
            staged_files.update(
                _concatenate_parts(
                    lines_df.sparkSession, storage.uri(staging_path), files_to_concat
                )
            )
        storage.make_folder(archive_path)
        for name, file in staged_files.items():
            storage.rename(f"{staging_path}/{file}", f"{archive_path}/{name}")


def _concatenate_parts(
    spark: SparkSession, uri: str, file_groups: list[tuple[str, list[str]]]
) -> dict[str, str]:
    """Concatenate each day's part files on the executors; map target names to the new files."""

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for group in (group for batch in batches for group in batch.to_pylist()):
            codec = None if group["name"].endswith(LOG_SUFFIX) else "gzip"
            file = uuid.uuid4().hex
            with fs.open_output_stream(f"{root}/{file}") as output_stream:
                for part_file in group["parts"]:
                    with fs.open_input_stream(
                        f"{root}/{part_file}", codec
                    ) as input_stream:
                        shutil.copyfileobj(input_stream, output_stream, 1 << 22)
            yield pa.record_batch({"name": [group["name"]], "file": [file]})

    file_groups_df = create_local_table(
        spark, file_groups, "name string, parts array<string>"
    )
    return dict(
        file_groups_df.mapInArrow(concatenate, "name string, file string").collect()
    )
