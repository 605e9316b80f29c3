"""Read and write cubes and reports in their exchange formats, CSV and text."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.sources.archive import check_month
from siptally.sources.files import Storage, create_file_stream_reader

# CSV header for cube files; "col" holds the category.
CUBE_HEADER = ("col", "lang", "utc_offset", "hour", "count")
CUBE_FILE_SCHEMA = ", ".join(f"{name} string" for name in CUBE_HEADER)

# Use standard CSV quoting and preserve values exactly, including whitespace and line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Metadata file that marks a cube as written by this package and lists its inputs. Spark ignores it.
_INPUTS_FILE = "_inputs.json"

_TEXT_FORMAT = "((%s,%s,%s,%s),%s)"


def get_cube_path(root: str, month: str) -> str:
    """Return the path of the cube for ``month`` under ``root``."""
    return f"{root}/{check_month(month)}"


def write_cube(
    cube_df: DataFrame, root: str, month: str, inputs: Mapping | None = None
) -> str:
    """Write a monthly cube and its ``inputs`` metadata to a CSV folder and return the path.

    Raises ``FileExistsError`` before any computation if output for the month already exists.
    """
    folder = get_cube_path(root, month)
    storage = Storage(cube_df.sparkSession, root)
    with storage.publishing(folder) as staging_path:
        output_df = cube_df.withColumnRenamed("drink_type", "col").select(*CUBE_HEADER)
        output_df.write.options(**_CSV_OPTIONS).csv(staging_path)
        storage.write_text(f"{staging_path}/{_INPUTS_FILE}", json.dumps(inputs or {}))
    return folder


def read_recorded_inputs(spark: SparkSession, folder: str) -> dict | None:
    """Return the input metadata saved by ``write_cube``, or None for a cube written elsewhere."""
    storage = Storage(spark, folder)
    path = f"{folder}/{_INPUTS_FILE}"
    return json.loads(storage.read_text(path)) if storage.exists(path) else None


def read_native_cube_rows(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read ``write_cube`` output folders as strings in a single scan, using their known schema."""
    return (
        spark.read.options(**_CSV_OPTIONS).schema(CUBE_FILE_SCHEMA).csv(list(folders))
    )


def write_cube_rows(df: DataFrame, root: str, by: str) -> list[str]:
    """Write raw cube rows unchanged as CSV, partitioned on ``by``; return the partition paths."""
    df.select(by, *CUBE_HEADER).write.partitionBy(by).options(**_CSV_OPTIONS).csv(root)
    return [f"{root}/{name}" for name in Storage(df.sparkSession, root).names(root)]


def read_cube_rows(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read cube folders as unvalidated strings and union them by column name.

    Column order may differ between folders but must be consistent within each folder.
    """
    cube_dfs = [
        spark.read.options(**_CSV_OPTIONS).csv(folder).select(*CUBE_HEADER)
        for folder in folders
    ]
    return reduce(DataFrame.unionByName, cube_dfs or [read_native_cube_rows(spark, [])])


def stream_cube_rows(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the cube files that land in ``folder`` as a stream with string columns.

    Every file must have the columns of ``CUBE_HEADER``, in that order.
    """
    reader = create_file_stream_reader(spark, files_per_batch).schema(CUBE_FILE_SCHEMA)
    return reader.options(**_CSV_OPTIONS).csv(folder)


def with_text_line(cube_df: DataFrame) -> DataFrame:
    """Add ``line``, a cell in the form ``((tea,en,08,-18000),3)``; nulls are spelt ``null``."""
    columns = ("drink_type", "lang", "hour", "utc_offset", "count")
    return cube_df.select(
        *columns, F.format_string(_TEXT_FORMAT, *columns).alias("line")
    )


def write_cube_text(cube_df: DataFrame, folder: str) -> None:
    """Write a cube to a new folder as text, one line per cell in the ``with_text_line`` format."""
    with Storage(cube_df.sparkSession, folder).publishing(folder) as staging_path:
        with_text_line(cube_df).select("line").write.text(staging_path)


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a report already sorted by ``operators.ordering`` to one new CSV file with a header."""
    storage = Storage(report_df.sparkSession, path)
    with storage.staging(path) as staging_path:
        report_df.coalesce(1).write.options(maxRecordsPerFile=0, **_CSV_OPTIONS).csv(
            staging_path
        )
        (part_file,) = storage.names(staging_path)
        storage.rename(f"{staging_path}/{part_file}", path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report file as a single partition, preserving row order."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
