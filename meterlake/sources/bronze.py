"""The bronze layer: raw Parquet files partitioned by date under ROOT/yyyy/MM/dd.

Spark's readers silently skip files and folders whose names begin with _ or a dot. Publishers do use
such names, so those files are read from copies with escaped names in the shared folder.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    instr,
    isnull,
    left,
    lit,
    md5,
    octet_length,
    replace,
    sha2,
    struct,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from meterlake.columns import FILE_KEY, LOAD_DATE
from meterlake.functions.paths import parse_bronze_date, bronze_folder
from meterlake.operators.layouts import union_by_name
from meterlake.operators.row_ids import (
    ORIGIN_FILE,
    ORIGIN_ROW,
    has_origin,
    without_origin,
)
from meterlake.scratch import (
    materialize,
    materialized,
    get_shared_root,
    create_working_folder,
)
from meterlake.sources.folders import Folder, escape_glob
from meterlake.sources.objects import (
    copy_all,
    list_files,
    create_folders_df,
    spread,
    walk_files,
    with_parquet_footer,
)
from meterlake.sources.stores import open_store

_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[01][0-9]/[0-3][0-9]"
_SCAN_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
# Spark's rule: a leading dot, or a leading underscore in a name without an equals sign.
_HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|\z))"
# Prepended to every path segment below the date partition when copying a hidden file.
_ESCAPE_PREFIX = "v"
_MAX_NAME_BYTES = 240


class UnreadableFileError(ValueError):
    """Raised when a bronze file is not a complete, valid Parquet file."""


@dataclass(frozen=True)
class Delivery:
    """The file metadata and scans for a set of date partitions."""

    files: DataFrame
    """Each file's object_key and load_date, with layout and row_count, or `damage` if corrupt."""

    scans: list[DataFrame]
    """The readable files as one DataFrame per schema, with load_date and origin columns."""

    filled_days: set[date]
    """The dates whose readable files contain at least one row."""


def day_folder(day: date) -> str:
    return day.isoformat().replace("-", "/")


def with_file_key(df: DataFrame) -> DataFrame:
    """Fill missing source_date and source_file values from the load date and input file name."""
    file_name = substring_index(
        ORIGIN_FILE if has_origin(df) else "_metadata.file_name", "/", -1
    )
    return df.withColumns(
        {
            name: coalesce(name, fallback) if name in df.columns else fallback
            for name, fallback in zip(FILE_KEY, (col(LOAD_DATE), file_name))
        }
    )


class Bronze:
    """Bronze layer storage. Reads select whole date partitions, regardless of trip timestamps."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = open_store(spark, root)
        self._folder = Folder(spark, root)

    def days(self) -> list[date]:
        """List all dates that have a partition."""
        return [
            day
            for day in map(_parse_folder_date, self._folder.glob(_DAY_FOLDER_GLOB))
            if day
        ]

    def present(self, days: Iterable[date], skip_absent: bool = False) -> list[date]:
        """Return the `days` that have a partition. Raise on missing ones unless `skip_absent`."""
        requested_days = set(days)
        missing_days = {
            day for day in requested_days if not self._folder.holds(day_folder(day))
        }
        if missing_days and not skip_absent:
            formatted_days = ", ".join(map(str, sorted(missing_days)))
            raise FileNotFoundError(
                f"{self._folder.location} has no folder for {formatted_days}"
            )
        return sorted(requested_days - missing_days)

    def read(
        self,
        days: Iterable[date] | None = None,
        skip_absent: bool = False,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Recursively read the given date partitions (all by default) and add load_date.

        Without a schema, the result has the union of all the files' columns.
        """
        days = self.days() if days is None else self.present(days, skip_absent)
        if schema is None:
            return union_by_name(self.read_layouts(days))
        files = self._parquet_files(days).withColumn("layout", lit(""))
        return without_origin(
            union_by_name(self._scans(files, _collect_folder_layouts(files), schema))
        )

    def read_layouts(
        self, days: Iterable[date], skip_absent: bool = False
    ) -> list[DataFrame]:
        """Like `read`, but return one DataFrame per distinct file schema."""
        scans = self.open(self.present(days, skip_absent)).scans
        if not scans:
            raise FileNotFoundError(
                f"{self._folder.location} holds no files for those days"
            )
        return list(map(without_origin, scans))

    def open(
        self,
        days: Iterable[date],
        schema: StructType | str | None = None,
        set_aside_unreadable: bool = False,
    ) -> Delivery:
        """Read the Parquet footers for `days` on the executors and use them to plan the scans.

        An explicit schema applies to all files. A corrupt file raises unless `set_aside_unreadable`.
        """
        file_keys = spread(self._parquet_files(days), "object_key")
        footers = with_parquet_footer(file_keys, self.store)
        files = materialize(
            footers.withColumn(LOAD_DATE, parse_bronze_date("object_key"))
        )
        layout = when(isnull("damage"), "") if schema else col("layout")
        file_layouts = files.withColumn("layout", layout)
        groups = _collect_folder_layouts(
            file_layouts, F.sum("row_count").alias("row_count")
        )
        if not set_aside_unreadable and any(None in group.layouts for group in groups):
            corrupt_file = files.dropna(subset="damage").first()
            raise UnreadableFileError(
                f"{corrupt_file.object_key} cannot be read: {corrupt_file.damage}"
            )
        non_empty_days = {
            _parse_folder_date(group.folder) for group in groups if group.row_count
        }
        return Delivery(
            files, self._scans(file_layouts, groups, schema), non_empty_days
        )

    def stream(
        self,
        schema: StructType | str,
        files_per_batch: int | None = None,
        copy_root: str | None = None,
    ) -> DataFrame:
        """Stream files as they arrive in any date partition, adding load_date and origin columns.

        Hidden files are included only if they exist at call time. To pick up later ones, a
        long-running job must call reveal_hidden with the same `copy_root`.
        """
        reader = self.spark.readStream.schema(schema).options(**_SCAN_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files modified more than a week before the newest file.
        reader = reader.option("maxFileAge", "36500d")
        return union_by_name(
            self._located(
                reader.parquet(f"{escape_glob(root.location)}/{_DAY_FOLDER_GLOB}"), root
            )
            for root in (self._folder, self.reveal_hidden(copy_root))
        )

    def reveal_hidden(self, copy_root: str | None = None) -> Folder:
        """Copy hidden files to escaped paths that streams can read, skipping existing copies.

        `copy_root` must stay the same for the life of a stream. By default it is in the shared folder.
        """
        root_hash = hashlib.sha256(self._folder.location.encode()).hexdigest()[:32]
        folder = Folder(
            self.spark,
            copy_root or f"{get_shared_root(self.spark)}/meterlake/visible-{root_hash}",
        )
        days, key = self.days(), col("object_key")
        with materialized(
            self._parquet_files(days).filter(key.rlike(_HIDDEN_PATH_PATTERN))
        ) as hidden_files:
            if not hidden_files.isEmpty():
                existing_copies = Bronze(self.spark, folder.location)._parquet_files(
                    days
                )
                copied_keys = existing_copies.select(
                    _unescape_key(key).alias("object_key")
                )
                self._copy_visibly(
                    hidden_files.join(copied_keys, "object_key", "left_anti"), folder
                )
        return folder

    def objects(self) -> DataFrame:
        """Return every stored file's object_key. Years, months and days are listed in parallel."""
        files = walk_files(
            create_folders_df(self.spark, [""]), self.store, fan_out_levels=3
        )
        return files.select(col("file_path").alias("object_key"))

    def put_files(self, df: DataFrame, file_name_col: str | None = None) -> None:
        """Write rows to the files identified by their source_date and source_file.

        As with landed files, each file atomically replaces any file of the same name and leaves the
        rest of its partition untouched. Spark writes to a staging folder, and tasks then copy each
        file into place. If given, `file_name_col` supplies the file names instead and is not stored.
        """
        source_date_col, source_file_col = FILE_KEY
        key = concat_ws(
            "/",
            bronze_folder(source_date_col),
            _sanitize_file_name(col(file_name_col or source_file_col)),
        )
        staging = create_working_folder(self.spark, "files")
        try:
            partitioned = df.withColumn("file_digest", md5(key)).repartition(
                "file_digest"
            )
            writer = (
                partitioned.drop(file_name_col) if file_name_col else partitioned
            ).write
            writer.option("maxRecordsPerFile", 0).parquet(
                staging.location, None, "file_digest"
            )
            keys = df.select(key.alias("object_key")).distinct()
            folders = materialize(
                keys.withColumn(
                    "folder", concat(lit("file_digest="), md5("object_key"))
                )
            )
            staging_store = open_store(self.spark, staging.location)
            path = col("file_path")
            part_files = list_files(folders, staging_store).filter(
                path.endswith(".parquet")
            )
            part_files = part_files.withColumn("folder", substring_index(path, "/", 1))
            copy_all(
                spread(part_files.join(folders, "folder"), "object_key"),
                staging_store,
                self.store,
            )
        finally:
            staging.remove()

    def _parquet_files(self, days: Iterable[date]) -> DataFrame:
        files = walk_files(
            create_folders_df(self.spark, map(day_folder, days)), self.store
        )
        keys = files.select(col("file_path").alias("object_key"))
        return keys.filter(col("object_key").endswith(".parquet"))

    def _scans(
        self, files: DataFrame, groups: Sequence[Row], schema: StructType | str | None
    ) -> list[DataFrame]:
        """Build one DataFrame per file schema, skipping unreadable files.

        Only the scan paths are collected to the driver: one per partition, or one per file in
        partitions with mixed schemas.
        """
        files = _with_folder(files)
        mixed_folders = {group.folder for group in groups if len(group.layouts) > 1}
        scan_specs = [
            (g.layouts[0], g.hidden, g.folder)
            for g in groups
            if g.folder not in mixed_folders
        ]
        if mixed_folders:
            mixed_schema_files = files.filter(col("folder").isin(mixed_folders))
            scan_specs += mixed_schema_files.select(
                "layout", "hidden", "object_key"
            ).collect()
        paths_by_layout = defaultdict(lambda: defaultdict(list))
        for layout, is_hidden, path in sorted(
            scan_specs, key=lambda spec: (spec[2], spec[1])
        ):
            if layout is not None:
                paths_by_layout[layout][is_hidden].append(path)

        roots = {False: self._folder}
        if any(True in paths_by_root for paths_by_root in paths_by_layout.values()):
            roots[True] = create_working_folder(self.spark, "visible")
            self._copy_visibly(
                files.filter("hidden AND layout IS NOT NULL"), roots[True]
            )
        if schema and not paths_by_layout:
            return [self._scan(self._folder, [], schema)]
        return [
            union_by_name(
                self._scan(roots[is_hidden], keys, schema)
                for is_hidden, keys in paths_by_root.items()
            )
            for paths_by_root in paths_by_layout.values()
        ]

    def _copy_visibly(self, files: DataFrame, folder: Folder) -> None:
        key = col("object_key")
        escaped_suffix = replace(
            substr(key, lit(11)), lit("/"), lit(f"/{_ESCAPE_PREFIX}")
        )
        escaped_key = concat(left(key, lit(10)), escaped_suffix)
        copy_manifest = files.select(
            key.alias("file_path"), escaped_key.alias("object_key")
        )
        copy_all(
            spread(copy_manifest, "object_key"),
            self.store,
            open_store(self.spark, folder.location),
        )

    def _scan(
        self, root: Folder, keys: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        if root is not self._folder:
            keys = [
                key[:10] + key[10:].replace("/", f"/{_ESCAPE_PREFIX}") for key in keys
            ]
        reader = self.spark.read.options(**_SCAN_OPTIONS)
        paths = (escape_glob(f"{root.location}/{key}") for key in keys)
        return self._located(
            (reader.schema(schema) if schema else reader).parquet(*paths), root
        )

    def _located(self, df: DataFrame, root: Folder) -> DataFrame:
        """Add load_date and the origin columns: each row's object key and index within the file."""
        prefix = f"{root.encoded_location}/"
        path = col("_metadata.file_path")
        # This runs for every row, and slicing by byte is much faster than slicing by character.
        key_offset = instr(path, prefix) + len(prefix.encode())
        df = df.withColumn(
            ORIGIN_FILE, substr(path.cast("binary"), key_offset).cast("string")
        )
        key = col(ORIGIN_FILE)
        decoded_key = url_decode(replace(key, lit("+"), lit("%2B")))
        object_key = when(key.contains("%"), decoded_key).otherwise(key)
        return df.withColumns(
            {
                LOAD_DATE: parse_bronze_date(key),
                ORIGIN_FILE: (
                    object_key if root is self._folder else _unescape_key(object_key)
                ),
                ORIGIN_ROW: col("_metadata.row_index"),
            }
        )


def _with_folder(files: DataFrame) -> DataFrame:
    key = col("object_key")
    return files.withColumns(
        {
            "folder": substring_index(key, "/", 3),
            "hidden": key.rlike(_HIDDEN_PATH_PATTERN),
        }
    )


def _collect_folder_layouts(files: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect the distinct schemas per date partition and hidden flag, with None for corrupt files."""
    layouts = collect_set(struct("layout")).getField("layout").alias("layouts")
    return (
        _with_folder(files)
        .groupBy("folder", "hidden")
        .agg(layouts, *aggregates)
        .collect()
    )


def _unescape_key(escaped_key: Column) -> Column:
    return replace(escaped_key, lit(f"/{_ESCAPE_PREFIX}"), lit("/"))


def _sanitize_file_name(name: Column) -> Column:
    """Return the name if it is a valid bronze file name, otherwise its SHA-256 hash plus .parquet."""
    is_valid = name.rlike(r"\A[^/:\p{Cntrl}]*\.parquet\z") & (
        octet_length(name) <= _MAX_NAME_BYTES
    )
    return when(is_valid, name).otherwise(concat(sha2(name, 256), lit(".parquet")))


def _parse_folder_date(folder: str) -> date | None:
    try:
        return date.fromisoformat(folder.replace("/", "-"))
    except ValueError:
        return None
