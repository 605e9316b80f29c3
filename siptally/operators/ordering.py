"""Report sorting, column selection and top-k ranking.

A report has one row per category and language or hour, regardless of input size. It is sorted in a
single partition because it is written to a single file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siptally.functions.columns import ColumnOrName


def _sort_report(report: DataFrame, *order: ColumnOrName) -> DataFrame:
    return report.repartition(1).sortWithinPartitions(*order)


def sort_by_rate(report: DataFrame) -> DataFrame:
    """Sort by ``percentage`` descending, then by language."""
    return _sort_report(report, F.desc("percentage"), "lang")


def sort_by_count(report: DataFrame) -> DataFrame:
    """Sort by ``count`` descending, then by category."""
    return _sort_report(report, F.desc("count"), "drink_type")


def sort_by_language(report: DataFrame) -> DataFrame:
    """Sort by language descending."""
    return _sort_report(report, F.desc("lang"))


def sort_language_report(report: DataFrame) -> DataFrame:
    """Sort by category and ``percentage``, both descending, then by language."""
    return _sort_report(report, F.desc("drink_type"), F.desc("percentage"), "lang")


def sort_hour_report(report: DataFrame) -> DataFrame:
    """Sort by category descending, if present, then by local hour."""
    category_order = [F.desc("drink_type")] if "drink_type" in report.columns else []
    return _sort_report(report, *category_order, "true_hour")


def with_position(report: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to a report that was just sorted or read from its file."""
    position = F.expr("CAST(monotonically_increasing_id() + 1 AS int)")
    return report.coalesce(1).withColumn("position", position)


def select_report_columns(
    report: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``rename``, then select ``columns`` in the given order."""
    return report.withColumnsRenamed(dict(rename or {})).select(*columns)


def top_ranked(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in column ``name``.

    For ``k`` up to 1,000, Spark applies the limit within each task before the shuffle, so this
    scales to very large groups.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= k)
