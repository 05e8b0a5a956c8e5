"""Save and load fitted models, so that every batch of a corpus is scored consistently.

A model is stored as a single-row Parquet table. It can be saved to any location Spark can write to
and contains no executable code.
"""

from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.llm.factorisation_machine import FactorisationMachine
from meterlake.llm.quality_classifier import QualityModel
from meterlake.llm.randomness import RandomnessModel
from meterlake.llm.toxicity import ToxicityModel
from meterlake.sources.folders import escape_glob

Model = QualityModel | RandomnessModel | ToxicityModel

_MODEL_SCHEMAS = {
    QualityModel: """
        machine STRUCT<bias DOUBLE, table ARRAY<ARRAY<FLOAT>>>, metadata ARRAY<STRING>,
        centre ARRAY<FLOAT>, spread ARRAY<FLOAT>, n_examples BIGINT
    """,
    RandomnessModel: "log_ratios ARRAY<DOUBLE>",
    ToxicityModel: """
        terms ARRAY<INT>, weights ARRAY<DOUBLE>, thresholds ARRAY<DOUBLE>, grades ARRAY<BIGINT>
    """,
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory. Fails without overwriting if the path already exists."""
    schema = StructType.fromDDL(_MODEL_SCHEMAS[type(model)])
    table = pa.Table.from_pylist(
        [asdict(model, dict_factory=_as_lists)], to_arrow_schema(schema)
    )
    spark.createDataFrame(table, schema).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    (bias, table), metadata, mean, std, n_examples = _read_model_row(
        spark, path, QualityModel
    )
    table, mean, std = (np.array(values, np.float32) for values in (table, mean, std))
    machine = FactorisationMachine(bias, table)
    return QualityModel(machine, tuple(metadata), mean, std, n_examples)


def load_randomness_model(spark: SparkSession, path: str) -> RandomnessModel:
    return RandomnessModel(
        tuple(_read_model_row(spark, path, RandomnessModel).log_ratios)
    )


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    terms, *other_fields = _read_model_row(spark, path, ToxicityModel)
    return ToxicityModel(np.array(terms, np.int32), *map(np.array, other_fields))


def _read_model_row(spark: SparkSession, path: str, model_class: type[Model]) -> Row:
    df = spark.read.parquet(escape_glob(path))
    rows = (
        df.take(2)
        if df.schema == StructType.fromDDL(_MODEL_SCHEMAS[model_class])
        else []
    )
    if len(rows) != 1:
        raise ValueError(f"{path} does not hold one {model_class.__name__}")
    return rows[0]


def _as_lists(fields: list[tuple[str, Any]]) -> dict[str, Any]:
    return {
        name: value.tolist() if isinstance(value, np.ndarray) else value
        for name, value in fields
    }
