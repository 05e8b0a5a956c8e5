import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from meterlake.plans.facts import FACT_TRIP
from meterlake.scratch import SHARED_FOLDER_SETTING
from meterlake.session import build_session
from meterlake.sources.bronze import Bronze
from meterlake.sources.catalog import Warehouse
from tests.awkward_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, to expose time-zone-dependent results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("meterlake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def bronze(spark, tmp_path) -> Bronze:
    return Bronze(spark, str(tmp_path / "bronze"))


@pytest.fixture
def fact_writes(monkeypatch) -> list[str]:
    """Capture the physical plan of each fact table insert during the test."""
    plans = []
    original_insert = DataFrameWriter.insertInto

    def insert_spy(writer, table, overwrite=None):
        if FACT_TRIP in table:
            statement = f"EXPLAIN INSERT INTO {table} SELECT * FROM {{rows}}"
            plans.append(writer._spark.sql(statement, rows=writer._df).first()[0])
            assert "WriteFiles" in plans[-1]
        original_insert(writer, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_spy)
    return plans


@pytest.fixture
def collected_scans(spark, monkeypatch) -> list[set[str]]:
    """Capture the input files of each DataFrame collected to the driver during the test."""
    dataframe_cls = type(spark.range(0))
    scans = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        if files := df.inputFiles():
            scans.append(set(files))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return scans


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return str(write_edge_case_data(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="session", params=["sf0.001", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Parametrize a test over the typical and edge-case data directories."""
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)
