from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import current_timestamp

from meterlake.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialized,
    scratch_removed_afterwards,
    get_shared_root,
)
from tests.rows import collect_sorted_tuples


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    df = materialize(spark.range(5).select(current_timestamp().alias("now")))
    assert collect_sorted_tuples(df) == collect_sorted_tuples(df.select("*"))
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in df.inputFiles()
    )


def test_materialized_cleans_up_files_on_failure(spark):
    with pytest.raises(KeyError), materialized(spark.range(5)) as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        raise KeyError
    assert files and not any(file.exists() for file in files)


def test_job_cleans_up_only_its_own_scratch_files(spark):
    existing_df = materialize(spark.range(1))
    with scratch_removed_afterwards():
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(5)).inputFiles()
        ]
    assert (
        files
        and not any(file.exists() for file in files)
        and collect_sorted_tuples(existing_df) == [(0,)]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
