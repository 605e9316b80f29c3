"""Aggregate the raw archive into monthly cubes and generate reports from them."""

import zlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siptally.functions.numbers import ALL_DIGITS
from siptally.jobs.reports import (
    ALL_REPORTS,
    hour_report,
    language_report,
    write_reports,
)
from siptally.lexicon import BILINGUAL, FULL, Lexicon, Profile
from siptally.operators.cube import (
    build_matched_cube,
    mention_cube,
    normalize_cube,
    union_cubes,
    clean_cube,
)
from siptally.sources.archive import (
    POST_SCHEMA,
    list_month_files,
    read_posts,
    read_posts_month,
)
from siptally.sources.cubes import (
    get_cube_path,
    read_cube_rows,
    read_native_cube_rows,
    read_recorded_inputs,
    with_text_line,
    write_cube,
    write_cube_text,
    write_report,
)
from siptally.sources.files import Storage, prepare_output_folder
from siptally.sources.scratch import materialize
from siptally.sources.tables import compute_table_checksum

CUBES = "cubes"


class StaleCubeError(FileExistsError):
    """Raised when a completed cube was built from inputs that differ from the requested ones."""


def _describe_inputs(
    spark: SparkSession, archive: str, month: str, lexicon: Lexicon, profile: Profile
) -> dict:
    files = list_month_files(spark, archive, month)
    return {"lexicon": lexicon.digest, "profile": repr(profile), "files": files}


def build_month(
    spark: SparkSession,
    archive: str,
    month: str,
    lexicon: Lexicon,
    root: str,
    profile: Profile = FULL,
) -> str:
    """Aggregate one month of the archive into a new CSV cube under ``root`` and return its path."""
    inputs = _describe_inputs(spark, archive, month, lexicon, profile)
    cube = mention_cube(
        read_posts_month(spark, archive, month, inputs["files"]), lexicon, profile
    )
    return write_cube(cube, root, month, inputs)


def backfill(
    spark: SparkSession,
    archive: str,
    months: Sequence[str],
    lexicon: Lexicon,
    root: str,
    profile: Profile = FULL,
    concurrent_months: int = 6,
) -> list[str]:
    """Build missing or incomplete cubes for ``months`` and return the months that were built.

    Gzip files are not splittable, so one month uses at most 31 tasks. Several months are therefore
    submitted concurrently. Raises ``StaleCubeError`` before submitting any if a completed month was
    built with a different lexicon or profile, or if its archive files have since changed.
    """
    pending = [
        m
        for m in dict.fromkeys(months)
        if prepare_output_folder(spark, get_cube_path(root, m))
    ]
    for month in sorted(set(months) - set(pending)):
        cube_dir, expected = get_cube_path(root, month), _describe_inputs(
            spark, archive, month, lexicon, profile
        )
        recorded = read_recorded_inputs(spark, cube_dir) or {}
        if changed := [
            name for name in expected if recorded.get(name) != expected[name]
        ]:
            raise StaleCubeError(
                f"{cube_dir} was not counted from the same {' and '.join(changed)}; "
                "move it away or choose another output folder"
            )
    with ThreadPoolExecutor(concurrent_months) as pool:
        futures = []
        for month in pending:
            # Wrap once per month; otherwise the threads would share one set of job properties.
            build_fn = inheritable_thread_target(spark)(build_month)
            futures.append(
                pool.submit(build_fn, spark, archive, month, lexicon, root, profile)
            )
        for future in futures:
            future.result()
    return pending


def read_cubes(spark: SparkSession, cube_dirs: Sequence[str]) -> DataFrame:
    """Read the valid, typed cells from native or external CSV cube directories.

    Counts of any size are trusted in cubes written by this package; external counts are validated.
    """
    native_dirs = [
        path for path in cube_dirs if read_recorded_inputs(spark, path) is not None
    ]
    cells = clean_cube(read_native_cube_rows(spark, native_dirs), ALL_DIGITS)
    if external_dirs := [path for path in cube_dirs if path not in native_dirs]:
        return union_cubes(cells, clean_cube(read_cube_rows(spark, external_dirs)))
    return cells


def read_months(spark: SparkSession, root: str, months: Sequence[str]) -> DataFrame:
    """Read monthly cubes under ``root``, adding a ``cube_month`` column. All must be complete."""
    storage = Storage(spark, root)
    if incomplete := [
        m for m in months if not storage.is_complete(get_cube_path(root, m))
    ]:
        raise FileNotFoundError(
            f"{root} holds no finished cube for {', '.join(incomplete)}"
        )

    def read_with_month(cube_dirs: list[str], month: str) -> DataFrame:
        return read_native_cube_rows(spark, cube_dirs).select(
            F.lit(month).alias("cube_month"), "*"
        )

    cubes = [
        read_with_month([get_cube_path(root, month)], month)
        for month in dict.fromkeys(months)
    ]
    return normalize_cube(
        union_cubes(*cubes) if cubes else read_with_month([], ""), ALL_DIGITS
    )


def write_matched_counts(
    spark: SparkSession,
    input_path: str,
    lexicon: Lexicon,
    output_dir: str,
    infer_schema: bool = False,
    profile: Profile = BILINGUAL,
) -> DataFrame:
    """Count mentions in the JSON posts at ``input_path`` and write the counts as text lines.

    Returns the cube cells, each with its output ``line``.
    """
    posts = read_posts(spark, input_path, None if infer_schema else POST_SCHEMA)
    cube = materialize(build_matched_cube(posts, lexicon, profile), "matched-cube")
    write_cube_text(cube, output_dir)
    return with_text_line(cube)


def write_language_report(
    spark: SparkSession,
    cube_dirs: Sequence[str],
    path: str,
    names: DataFrame | None = None,
) -> None:
    """Write the language report for the CSV cubes in ``cube_dirs`` to the file ``path``."""
    write_report(language_report(read_cubes(spark, cube_dirs), names), path)


def write_hour_report(spark: SparkSession, cube_dirs: Sequence[str], path: str) -> None:
    """Write the local-hour report for the CSV cubes in ``cube_dirs`` to the file ``path``."""
    write_report(hour_report(read_cubes(spark, cube_dirs)), path)


def run_study(
    spark: SparkSession,
    archive: str,
    months: Sequence[str],
    lexicon: Lexicon,
    output_dir: str,
    profile: Profile = FULL,
    files: Sequence[str] = ALL_REPORTS,
    names: DataFrame | None = None,
) -> str:
    """Build monthly cubes and report ``files`` under ``output_dir``; return the report directory.

    Raw posts are read once, and reports are computed from the written cubes. Reruns reuse completed
    cubes, so a study can be resumed or extended with more months as long as its inputs are the same
    (see ``backfill``). The directory name is derived from the months and any language ``names``.
    """
    if not profile.keep_unmatched:
        raise ValueError(
            f"profile {profile.name!r} counts no volume, so it gives no shares"
        )
    root = f"{output_dir}/{CUBES}"
    study_months = sorted(set(months))
    backfill(spark, archive, study_months, lexicon, root, profile)

    cube_dirs = [get_cube_path(root, month) for month in study_months]
    # The checksum distinguishes month ranges with different gaps and cubes rebuilt from new inputs.
    lineage = [
        study_months,
        [read_recorded_inputs(spark, cube_dir) for cube_dir in cube_dirs],
    ]
    checksum = zlib.crc32(
        repr(
            [lineage, None if names is None else compute_table_checksum(names)]
        ).encode()
    )
    report_dir = f"{output_dir}/reports/" + "_".join(
        [*study_months[:1], *study_months[-1:], f"{checksum:08x}"]
    )
    storage = Storage(spark, output_dir)
    missing_files = [
        name for name in files if not storage.exists(f"{report_dir}/{name}")
    ]
    write_reports(read_cubes(spark, cube_dirs), report_dir, missing_files, names)
    return report_dir
