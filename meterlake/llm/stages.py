"""Run corpus pipeline stages with checkpointing so that an interrupted run can resume.

Each stage writes to its own folder, whose name includes a hash of its input path. An output is used
only once Spark has written its _SUCCESS marker, so partial writes are never read. Nothing is
overwritten.
"""

import hashlib
import logging
import posixpath
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from meterlake.llm.expressions import word_count
from meterlake.operators.layouts import union_by_name
from meterlake.scratch import RollingCheckpoint, scratch_removed_afterwards
from meterlake.sources.datasets import read_dataset
from meterlake.sources.folders import Folder, escape_glob

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

log = logging.getLogger(__name__)


def run_pending_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, str]:
    """Run pending stages on the documents in `data_dir` and return every stage's output path.

    Stages are identified by name and input data by path, so use a new `output_dir` if a stage's
    logic or the data changes in place. Running a stage also reruns all downstream stages.
    """
    folder = Folder(spark, output_dir)
    output_paths = {}
    docs = read_dataset(spark, data_dir, "documents")
    upstream_path = Folder(spark, data_dir).location
    for name, stage in stages:
        label = f"{name}-{hashlib.sha256(upstream_path.encode()).hexdigest()[:12]}"
        success_glob = f"{escape_glob(label)}-*/_SUCCESS"
        if not folder.glob(success_glob):
            log.info("running stage %s", name)
            with scratch_removed_afterwards():
                RollingCheckpoint(spark, folder.location).write(
                    stage(spark, docs, data_dir), label
                )
        upstream_path = posixpath.dirname(min(folder.glob(success_glob)))
        output_paths[name] = f"{folder.location}/{upstream_path}"
        docs = spark.read.parquet(escape_glob(output_paths[name]))
    return output_paths


def compute_stage_counts(
    spark: SparkSession, data_dir: str, output_paths: Mapping[str, str]
) -> DataFrame:
    """Count the `documents` and `words` remaining after each `stage`, with the input as `step` 0."""
    results = [("input", read_dataset(spark, data_dir, "documents"))]
    results += [
        (name, spark.read.parquet(escape_glob(path)))
        for name, path in output_paths.items()
    ]
    return union_by_name(
        docs.agg(
            lit(step).alias("step"),
            lit(name).alias("stage"),
            count("*").alias("documents"),
            coalesce(F.sum(word_count("text")), lit(0)).alias("words"),
        )
        for step, (name, docs) in enumerate(results)
    )
