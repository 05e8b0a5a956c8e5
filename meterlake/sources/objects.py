"""List, copy and validate files in parallel Spark tasks, with one row per file."""

import hashlib
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from typing import Any
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.operators.layouts import conform_to_schema
from meterlake.sources.stores import (
    INCOMING_FOLDER,
    ListingEntry,
    FileSource,
    InlineFileSource,
    ObjectStore,
    Upstream,
)

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "file_path STRING, is_file BOOLEAN, size_bytes BIGINT, download_url STRING"
)
_TRANSFER_ERRORS = (OSError, ValueError, HTTPException)
_PERMANENT_ERRORS = (FileNotFoundError, IsADirectoryError, PermissionError, ValueError)
_RETRYABLE_HTTP_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class RetryPolicy:
    """Per-file retry limit and exponential backoff for transient errors."""

    retries: int = 3
    first_wait_seconds: float = 1
    max_wait_seconds: float = 60

    def wait_after(self, attempt: int) -> float:
        return min(self.first_wait_seconds * 2 ** (attempt - 1), self.max_wait_seconds)


def spread(files: DataFrame, key: str, num_tasks: int | None = None) -> DataFrame:
    """Repartition a file listing, which is so small that Spark would otherwise use one task."""
    return files.repartition(
        num_tasks or files.sparkSession.sparkContext.defaultParallelism, key
    )


def list_files(
    folders: DataFrame, upstream: Upstream, num_tasks: int | None = None
) -> DataFrame:
    """List file_path, size_bytes and download_url (if any) for files directly in each `folder`."""
    return _files_only(
        _expand_folders(_as_entries(folders), upstream.entries, num_tasks)
    )


def walk_files(
    folders: DataFrame, store: ObjectStore, fan_out_levels: int = 0
) -> DataFrame:
    """List files recursively, distributing the top `fan_out_levels` of subfolders across tasks."""
    entries = _as_entries(folders)
    for _ in range(fan_out_levels):
        entries = _expand_folders(entries, store.entries).where(
            col("file_path") != INCOMING_FOLDER
        )
    return _files_only(_expand_folders(entries, partial(store.entries, recursive=True)))


def create_folders_df(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Create a small DataFrame of folder paths to list."""
    return spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))


def copy_files(
    files: DataFrame,
    source: FileSource,
    target: ObjectStore,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Copy each file to its `object_key`, adding attempts and either bytes_copied or the last error.

    Copies run lazily, when the result is evaluated, and are idempotent.
    """

    def copy_with_retry(value: Any, key: str) -> tuple[int | None, str | None, int]:
        for attempt in count(1):
            try:
                return target.put(key, source.chunks(value)), None, attempt
            except _TRANSFER_ERRORS as error:
                if attempt > retry.retries or not _is_retryable(error):
                    return None, _format_error(error), attempt
            time.sleep(retry.wait_after(attempt))

    input_cols = [source.column, "object_key"]
    return _map_files(
        files,
        copy_with_retry,
        input_cols,
        "bytes_copied BIGINT, error STRING, attempts INT",
    )


def copy_all(files: DataFrame, source: FileSource, target: ObjectStore) -> None:
    """Eagerly copy each file to its `object_key`, raising OSError if any copy fails."""
    if error := copy_files(files, source, target).agg(F.min("error")).first()[0]:
        raise OSError(error)


def with_stored_digest(objects: DataFrame, store: ObjectStore) -> DataFrame:
    """Read each `object_key` and add stored_bytes and sha256, or nulls if it is missing."""

    def compute_digest(key: str) -> tuple[int | None, str | None]:
        try:
            return _digest(store.chunks(key))
        except FileNotFoundError:
            return None, None

    return _map_files(
        objects, compute_digest, ["object_key"], "stored_bytes BIGINT, sha256 STRING"
    )


def with_source_digest(files: DataFrame, source: FileSource) -> DataFrame:
    """Fetch each file and add source_sha256, which is null if the fetch fails."""
    if isinstance(source, InlineFileSource):
        return files.withColumn("source_sha256", sha2(source.column, 256)).drop(
            source.column
        )

    def compute_digest(value: Any) -> tuple[str | None]:
        try:
            return (_digest(source.chunks(value))[1],)
        except _TRANSFER_ERRORS:
            return (None,)

    return _map_files(files, compute_digest, [source.column], "source_sha256 STRING")


def with_parquet_footer(objects: DataFrame, store: ObjectStore) -> DataFrame:
    """Add row_count and a schema fingerprint (`layout`) from each `object_key`'s Parquet footer.

    Corrupt files are reported in `damage`. Storage errors do not imply corruption, so they fail
    the task and let Spark retry it.
    """

    def read_footer(key: str) -> tuple[str | None, int | None, str | None]:
        try:
            return *store.parquet_footer(key), None
        except (pa.ArrowInvalid, OSError) as error:
            if isinstance(error, OSError) and "thrift" not in str(error):
                raise
            return None, None, _format_error(error)

    result_ddl = "layout STRING, row_count BIGINT, damage STRING"
    return _map_files(objects, read_footer, ["object_key"], result_ddl)


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return (
            error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
            or error.code in _RETRYABLE_HTTP_STATUSES
        )
    return not any(
        isinstance(e, _PERMANENT_ERRORS)
        for e in (error, getattr(error, "reason", None))
    )


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _as_entries(folders: DataFrame) -> DataFrame:
    entries = folders.select(
        col("folder").alias("file_path"), lit(False).alias("is_file")
    )
    return conform_to_schema(entries, StructType.fromDDL(_ENTRY_SCHEMA))


def _files_only(entries: DataFrame) -> DataFrame:
    return entries.where("is_file").drop("is_file")


def _expand_folders(
    entries: DataFrame,
    list_folder: Callable[[str], list[ListingEntry]],
    num_tasks: int | None = None,
) -> DataFrame:
    """Replace each folder entry with its contents, passing file entries through unchanged."""
    schema = to_arrow_schema(entries.schema.toNullable())

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["is_file"]).cast(schema)
            for folder in (
                batch["file_path"].filter(pc.invert(batch["is_file"])).to_pylist()
            ):
                yield pa.record_batch(
                    _to_arrays(list_folder(folder), schema), schema=schema
                )

    return spread(entries, "file_path", num_tasks).mapInArrow(
        expand_batches, _ENTRY_SCHEMA
    )


def _map_files(
    files: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Apply `func` to each row and append its results as columns, dropping any inline body."""
    passthrough_fields = [
        field for field in files.schema if field.name != InlineFileSource.column
    ]
    result_schema = StructType.fromDDL(result_ddl)
    names = [f.name for f in passthrough_fields]
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name] for name in input_cols))
            results = [func(*(value.as_py() for value in row)) for row in rows]
            columns = batch.select(names).columns + _to_arrays(results, arrow_schema)
            yield pa.record_batch(columns, names=names + arrow_schema.names)

    return files.mapInArrow(
        map_batches, StructType(passthrough_fields + result_schema.fields)
    )


def _to_arrays(rows: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]


def _digest(chunks: Iterable[bytes]) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()
