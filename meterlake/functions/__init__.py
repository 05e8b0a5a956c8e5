"""Column expressions using Spark built-in functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a Spark identifier so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
