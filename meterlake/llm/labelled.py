"""Sample a bounded set of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from meterlake.llm.frames import bounded_sample, unique_column_name
from meterlake.operators.joins import broadcast_if_small
from meterlake.scratch import materialize


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    features: Column,
    max_examples: int,
    id_column: str,
) -> DataFrame:
    """Return `label`, `features` and a stable `example` key for at most `max_examples` documents.

    `labels` has two columns: an id and an integer label. Rows containing nulls are dropped, and an
    id with multiple labels keeps the largest. Labels are sampled before the join so that only the
    sampled texts are featurised. Duplicate ids produce a single example.
    """
    deduped_labels = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample_id_column = unique_column_name(docs, "id")
    label_column = unique_column_name(docs, "label")
    sample = materialize(bounded_sample(deduped_labels, "id", max_examples)).toDF(
        sample_id_column, label_column
    )
    matched = docs.join(
        broadcast_if_small(sample), col(id_column) == col(sample_id_column)
    )
    examples = matched.select(
        xxhash64(sample_id_column).alias("example"),
        col(label_column).cast("int").alias("label"),
        features.alias("features"),
    )
    return examples.groupBy("example", "label").agg(F.min("features").alias("features"))
