"""Helpers for referencing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
