"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings, which represent missing values in CSV files, to null."""
    return F.nullif(text, F.lit(""))


def sql_string(value: str) -> str:
    """Quote ``value`` as a Spark SQL literal; ``$`` is escaped to prevent variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
