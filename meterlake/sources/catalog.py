"""Create, append to, overwrite and replace catalog tables in a single namespace."""

import posixpath
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nullif, substring_index, to_date
from pyspark.sql.types import StructType

from meterlake.functions import quoted
from meterlake.scratch import new_scratch_path
from meterlake.session import in_own_session
from meterlake.sources.folders import Folder, WorkingFolder, escape_glob

OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default, Spark assigns at most 32 input files to a task.
MAX_OPEN_FILES = 40


def sql_literal(value: str | date | None) -> str:
    """Format a value as an escaped SQL literal for DDL that cannot be parameterized."""
    if value is None:
        return "NULL"
    escaped = (
        str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"'{escaped}'"


def collect_distinct_days(rows: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates as partition values. Low cardinality makes this safe."""
    return {row[0] for row in rows.select(to_date(column)).distinct().collect()}


def day_partition_filter(column: str, days: Iterable[date | None]) -> Column:
    """Build a date filter that supports partition pruning. None matches null dates."""
    days = set(days)
    in_days = col(column).isin(sorted(day for day in days if day))
    return in_days | col(column).isNull() if None in days else in_days


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by partition column to avoid small files. Spark splits skewed partitions."""
    return rows.hint("rebalance", column)


def use_concurrent_writers(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Enable concurrent writers, so a task sorts only once it has MAX_OPEN_FILES files open."""
    return in_own_session(rows, _OPEN_FILES_SETTING, str(MAX_OPEN_FILES))


class Warehouse:
    """Manages the tables in a namespace, which is created on first write if needed.

    The namespace is an unqualified name in the current catalog, or `catalog.name`. The provider is
    the format for new tables. Existing rows are untouched until all new rows are stored, so a write
    that fails midway leaves the table unchanged. Plain file tables have no other transactional
    guarantees: use one writer per date partition at a time, and rerun interrupted jobs to recover.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        provider: str = "parquet",
    ):
        self.spark = spark
        self.namespace = ".".join(quoted(part) for part in namespace.split("."))
        self.provider = provider
        self._location = location

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "silver") -> "Warehouse":
        """Return an empty warehouse in the shared scratch folder, isolated from live tables."""
        return cls(
            spark, f"{label}_{uuid.uuid4().hex[:12]}", new_scratch_path(spark, label)
        )

    @property
    def keeps_plain_files(self) -> bool:
        """Whether partitions are tracked by the catalog rather than by a table format."""
        return self.provider == "parquet"

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{quoted(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def read_all(self) -> dict[str, DataFrame]:
        """Return every table in the namespace, keyed by name."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.namespace}").filter(
            "NOT isTemporary"
        )
        return {
            table.tableName: self.read(table.tableName) for table in tables.collect()
        }

    def refresh(self, name: str) -> None:
        """Make writes from a stream or another session visible to this session."""
        self.spark.catalog.refreshTable(self.qualified(name))

    def location(self, name: str) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return details.filter(col("col_name") == "Location").tail(1)[0]["data_type"]

    def days(self, name: str, column: str) -> set[date | None]:
        """Return a table's partition dates. `column` must be its first partition column."""
        if not self.keeps_plain_files:
            return collect_distinct_days(self.read(name), column)
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}")
        folder = substring_index("partition", "/", 1)
        days = partitions.select(substring_index(folder, "=", -1).try_cast("date"))
        return {row[0] for row in days.collect()}

    def ensure_namespace(self) -> None:
        location_clause = (
            f"LOCATION {sql_literal(self._location)}" if self._location else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} {location_clause}"
        )

    def ensure_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist. An existing table keeps its schema."""
        if self.exists(name):
            return
        self.ensure_namespace()
        partition_clause = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema.toNullable().toDDL()}) "
            f"USING {self.provider} {partition_clause if partition_by else ''}"
        )

    @contextmanager
    def without_sort(self, name: str, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield a DataFrame that skips the partition sort when written inside the block.

        Use this when each task writes to few partitions. By default, Spark sorts a task's rows by
        partition, using many times their on-disk size in memory. Concurrent writers instead keep
        one file open per partition and fall back to sorting only beyond MAX_OPEN_FILES.
        """
        if not self.keeps_plain_files:
            yield rows
            return
        with use_concurrent_writers(rows) as isolated_df:
            yield isolated_df
        self.refresh(name)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append all rows without deduplicating against the table."""
        self._aligned(name, rows, partition_by).write.insertInto(self.qualified(name))

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        partition_spec: Mapping[str, int | date] | None = None,
    ) -> None:
        """Overwrite all rows in all partitions, preserving the table schema.

        `partition_spec` limits the overwrite to matching partitions. The input rows must match it.
        """
        partition_spec = partition_spec or {}
        if not self.exists(name):
            self.append(name, rows, partition_by)
        elif not self.keeps_plain_files:
            predicates = [
                f"{quoted(c)} = {sql_literal(v)}" for c, v in partition_spec.items()
            ]
            writer = self._aligned(name, rows).writeTo(self.qualified(name))
            writer.overwrite(expr(" AND ".join(["true", *predicates])))
        elif columns := self._partition_columns(name):
            value_exprs = (
                nullif(col(quoted(c)).cast("string"), lit("")) for c in columns
            )
            written_partitions = set(
                map(tuple, rows.select(*value_exprs).distinct().collect())
            )
            self.replace_partitions(name, rows, columns)
            stale_partitions = [
                folder
                for folder, values in self._partitions(name).items()
                if tuple(values.values()) not in written_partitions
                and all(
                    values[column] == str(value)
                    for column, value in partition_spec.items()
                )
            ]
            self._drop_partitions(name, stale_partitions)
        else:
            self._overwrite_by_detour(name, self._aligned(name, rows))

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        rows = self._aligned(name, rows, partition_by)
        if not self.keeps_plain_files:
            rows.writeTo(self.qualified(name)).overwritePartitions()
            return
        # insertInto uses the session's overwrite mode and ignores the writer option.
        with in_own_session(rows, OVERWRITE_MODE_SETTING, "dynamic") as isolated_df:
            isolated_df.write.insertInto(self.qualified(name), overwrite=True)
        self.refresh(name)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write rows from another source to a staging table, then swap it in for the target."""
        if not self.exists(name):
            self.append(name, rows, partition_by)
            return
        table = self.qualified(name)
        staging_name = f"{name}_{uuid.uuid4().hex[:12]}"
        try:
            self.append(staging_name, rows, partition_by)
        except BaseException:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staging_name)}")
            raise
        self.spark.sql(f"DROP TABLE {table}")
        # The RENAME TO target must not include the catalog.
        target = f"{self.namespace.rpartition('.')[2]}.{quoted(name)}"
        self.spark.sql(f"ALTER TABLE {self.qualified(staging_name)} RENAME TO {target}")
        if partition_by and self.keeps_plain_files:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")

    def add_columns(self, name: str, types: Mapping[str, str]) -> None:
        """Add any columns missing from the table. They are null for existing rows."""
        existing = {column.lower() for column in self.read(name).columns}
        added = [
            f"{quoted(c)} {dtype}"
            for c, dtype in types.items()
            if c.lower() not in existing
        ]
        if added:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({', '.join(added)})"
            )

    def rewrite_days(
        self, name: str, column: str, rows: DataFrame, days: Collection[date]
    ) -> None:
        """Rewrite date partitions with rows derived from them, without data loss if interrupted.

        Rows are written to a new location, then each partition is pointed at it. Old files remain.
        """
        folder = WorkingFolder(
            self.spark, f"{self.location(name)}/_rewritten", "days"
        ).location
        self._aligned(name, rows).write.partitionBy(column).parquet(folder)
        for day in days:
            self.relocate_day(name, column, day, f"{folder}/{column}={day}")

    def clear_days(self, name: str, column: str, days: Iterable[date | None]) -> None:
        """Delete the given days from a table partitioned by a single date column."""
        to_delete = {day and str(day) for day in days}
        if to_delete and self.keeps_plain_files:
            partitions = self._partitions(name).items()
            self._drop_partitions(
                name, [f for f, spec in partitions if spec[column] in to_delete]
            )
            return
        for day in map(sql_literal, to_delete):
            self.spark.sql(
                f"DELETE FROM {self.qualified(name)} WHERE {quoted(column)} <=> CAST({day} AS DATE)"
            )

    def register_days(self, name: str, column: str, days: Iterable[date]) -> None:
        """Register partitions whose files were committed by an interrupted write."""
        clauses = " ".join(
            f"PARTITION ({quoted(column)} = {sql_literal(day)})" for day in days
        )
        if clauses and self.keeps_plain_files:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {clauses}"
            )

    def relocate_day(self, name: str, column: str, day: date, location: str) -> None:
        """Atomically change a partition's location, leaving its old files in place."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} PARTITION ({quoted(column)} = {sql_literal(day)}) "
            f"SET LOCATION {sql_literal(location)}"
        )

    def _aligned(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create the table if needed and match its column order, since inserts are positional."""
        self.ensure_table(name, rows.schema, partition_by)
        columns = self.read(name).columns
        if mismatched := set(map(str.lower, columns)) ^ set(
            map(str.lower, rows.columns)
        ):
            raise ValueError(
                f"the rows and table {name} do not share the columns {sorted(mismatched)}"
            )
        return rows.select(*map(quoted, columns))

    def _overwrite_by_detour(self, name: str, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table via a staging location.

        Spark truncates the table before writing, so point it at a full staged copy in the meantime.
        """
        table_location = self.location(name)
        staging_dir = WorkingFolder(self.spark, posixpath.dirname(table_location), name)
        try:
            rows.to(self.read(name).schema).write.parquet(staging_dir.location)
        except BaseException:
            staging_dir.remove()
            raise
        set_location_sql = f"ALTER TABLE {self.qualified(name)} SET LOCATION "
        self.spark.sql(set_location_sql + sql_literal(staging_dir.location))
        self.read(name).write.parquet(table_location, mode="overwrite")
        self.spark.sql(set_location_sql + sql_literal(table_location))
        staging_dir.remove()

    def _partition_columns(self, name: str) -> list[str]:
        description = self.spark.sql(f"DESCRIBE TABLE {self.qualified(name)}").collect()
        names = [row.col_name for row in description]
        return names[names.index("# col_name") + 1 :] if "# col_name" in names else []

    def _partitions(self, name: str) -> dict[str, dict[str, str | None]]:
        """Return each partition's values, keyed by its default relative path."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return {folder: _parse_partition_values(folder) for (folder,) in partitions}

    def _drop_partitions(self, name: str, folders: Sequence[str]) -> None:
        if not folders:
            return
        table = self.qualified(name)
        table_dir = Folder(self.spark, self.location(name))
        self.spark.sql(
            f"ALTER TABLE {table} DROP {', '.join(map(_partition_clause, folders))}"
        )
        # Dropping a relocated or external partition leaves files at its default path. They would
        # reappear on the next append, so overwrite them with an empty result.
        for folder in folders:
            if table_dir.glob(f"{escape_glob(folder)}/[!._]*"):
                num_data_cols = len(self.read(name).columns) - len(
                    _parse_partition_values(folder)
                )
                clause = _partition_clause(folder)
                nulls = ", ".join(["NULL"] * num_data_cols)
                self.spark.sql(
                    f"INSERT OVERWRITE {table} {clause} SELECT {nulls} WHERE false"
                )
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {clause}")


def _parse_partition_values(folder: str) -> dict[str, str | None]:
    pairs = (map(unquote, segment.split("=", 1)) for segment in folder.split("/"))
    return {
        column: None if value == _NULL_PARTITION else value for column, value in pairs
    }


def _partition_clause(folder: str) -> str:
    values = _parse_partition_values(folder).items()
    return f"PARTITION ({', '.join(f'{quoted(c)} = {sql_literal(value)}' for c, value in values)})"
