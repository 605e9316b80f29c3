"""Study reports, each computed from a cube and written as a single sorted CSV file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siptally.operators import totals
from siptally.operators.cube import merge_cubes
from siptally.operators.findings import with_language_names
from siptally.operators.ordering import (
    select_report_columns,
    sort_by_count,
    sort_by_rate,
    sort_hour_report,
    sort_language_report,
    with_position,
)
from siptally.operators.shares import (
    hour_category_share,
    language_category_share,
    compute_language_mention_rate,
)
from siptally.sources import cubes
from siptally.sources.scratch import materialize

LANGUAGE_REPORT = "language_share.csv"
HOUR_REPORT = "hour_share.csv"
TOTALS = "totals.csv"
CATEGORY_TOTALS = "category_totals.csv"
LANGUAGE_RATES = "language_rates.csv"

REPORT_SCHEMAS = {
    LANGUAGE_REPORT: "lang string, drink_type string, count bigint, num bigint, percentage double",
    HOUR_REPORT: "drink_type string, true_hour int, percentage double",
    TOTALS: "mentions bigint, volume bigint, percentage double",
    CATEGORY_TOTALS: "drink_type string, count bigint",
    LANGUAGE_RATES: "lang string, lang_num bigint, num bigint, percentage double",
}
ALL_REPORTS = tuple(REPORT_SCHEMAS)


def language_report(cube: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Return sorted category shares of each language's volume, using display ``names`` if given."""
    shares = language_category_share(cube)
    if names is None:
        return sort_language_report(shares)
    named_shares = sort_language_report(with_language_names(shares, names)).drop("lang")
    return select_report_columns(named_shares, shares.columns, {"lang_name": "lang"})


def hour_report(cube: DataFrame) -> DataFrame:
    """Return sorted category shares of each local hour's volume."""
    shares = hour_category_share(cube)
    return sort_hour_report(
        select_report_columns(shares, ["drink_type", "true_hour", "percentage"])
    )


def write_reports(
    cube: DataFrame,
    report_dir: str,
    files: Sequence[str] = ALL_REPORTS,
    names: DataFrame | None = None,
) -> None:
    """Write the report ``files`` to ``report_dir``, scanning ``cube`` only once.

    If ``names`` (a lookup table of ``lang`` and ``lang_name``) is given, the language report shows
    display names instead of codes.
    """
    if len(files) > 1:
        cube = materialize(merge_cubes(cube), "merged-cube")
    report_builders = {
        LANGUAGE_REPORT: lambda: language_report(cube, names),
        HOUR_REPORT: lambda: hour_report(cube),
        TOTALS: lambda: totals.overall_mention_rate(cube),
        CATEGORY_TOTALS: lambda: sort_by_count(totals.sum_mentions_by_category(cube)),
        LANGUAGE_RATES: lambda: sort_by_rate(compute_language_mention_rate(cube)),
    }
    for file_name in files:
        cubes.write_report(report_builders[file_name](), f"{report_dir}/{file_name}")


def read_report(spark: SparkSession, report_dir: str, file_name: str) -> DataFrame:
    """Read a report and add each row's ``position`` in the file."""
    return with_position(
        cubes.read_report(spark, f"{report_dir}/{file_name}", REPORT_SCHEMAS[file_name])
    )
