"""Versioning of files resent by the publisher. Each published_at is a complete file version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.columns import FILE_KEY
from meterlake.scratch import materialize

PUBLISHED_AT = "published_at"


class ResentFileVersions:
    """The rows from all versions of the resent files, in any order.

    The file list is materialized once so the planner knows its size. Joins against it can then
    avoid shuffling trips by file, where one large file would cause a skewed partition.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.files = materialize(
            rows.groupBy(*FILE_KEY).agg(F.max(PUBLISHED_AT).alias(PUBLISHED_AT))
        )

    def latest(self) -> DataFrame:
        """Return the rows from each file's latest version."""
        return self.rows.join(
            self.files, [*FILE_KEY, PUBLISHED_AT], "left_semi"
        ).select(self.rows.columns)

    def superseded(self, original_df: DataFrame) -> DataFrame:
        """Return the original rows whose file was resent."""
        return original_df.join(self.files, list(FILE_KEY), "left_semi")

    def applied_to(self, original_df: DataFrame) -> DataFrame:
        """Replace each resent file's rows with its latest version, keeping all other rows."""
        unchanged_df = original_df.join(self.files, list(FILE_KEY), "left_anti")
        return unchanged_df.unionByName(self.latest().drop(PUBLISHED_AT))
