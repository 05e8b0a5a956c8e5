"""Materialize intermediate results in the shared folder configured by spark.checkpoint.dir.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has a known
size. Spark therefore broadcasts it in a join only when it is below the broadcast threshold, without
first shuffling the other side, and otherwise falls back to a shuffle join that splits skewed keys.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.folders import WorkingFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_job_cleanup: ContextVar[ExitStack | None] = ContextVar("job_cleanup", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


@contextmanager
def scratch_removed_afterwards() -> Iterator[None]:
    """Wrap a job and, on exit, delete the working folders it created in this thread."""
    with ExitStack() as cleanup:
        cleanup.callback(_job_cleanup.reset, _job_cleanup.set(cleanup))
        yield


def create_working_folder(spark: SparkSession, label: str) -> WorkingFolder:
    """Create a folder under the shared root for the current job's temporary files."""
    folder = WorkingFolder(spark, _scratch_root(spark), label)
    if cleanup := _job_cleanup.get():
        cleanup.callback(folder.remove)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared root."""
    return WorkingFolder(spark, _scratch_root(spark), label).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back. See scratch_removed_afterwards for cleanup."""
    return RollingCheckpoint(rows.sparkSession).write(rows)


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize the rows for the duration of the block and delete the checkpoint on exit.

    `reader` is the session that reads the checkpoint. It defaults to the DataFrame's own session.
    """
    checkpoint = RollingCheckpoint(reader or rows.sparkSession)
    try:
        yield checkpoint.write(rows)
    finally:
        checkpoint.discard()


class RollingCheckpoint:
    """A Parquet checkpoint that retains only the latest state, for example of an iterative job."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._parent = parent
        self._folder: WorkingFolder | None = None

    def write(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Write the rows to a new folder, delete the previous checkpoint, and read them back."""
        previous_folder, self._folder = self._folder, self._new_folder(label)
        rows.write.option(_SUCCESS_MARKER_OPTION, True).parquet(self._folder.location)
        if previous_folder:
            previous_folder.remove()
        return self._spark.read.schema(rows.schema).parquet(
            escape_glob(self._folder.location)
        )

    def discard(self) -> None:
        if self._folder:
            self._folder.remove()

    def _new_folder(self, label: str) -> WorkingFolder:
        if self._parent:
            return WorkingFolder(self._spark, self._parent, label)
        return create_working_folder(self._spark, label)


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="meterlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def _scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/meterlake"
