"""Build a training mix from raw documents in five sequential stages.

Every stage takes (spark, docs, sf_dir), where sf_dir is the data directory containing the labels
and benchmark. Extra columns are preserved, empty input produces empty output, and null text is
treated as an empty string.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from meterlake.llm.decontamination import drop_contaminated
from meterlake.llm.frames import unique_column_name
from meterlake.llm.mixing import assign_round_robin_weights, mix_documents
from meterlake.llm.near_duplicates import SimHashSettings, drop_near_duplicates
from meterlake.llm.quality_classifier import drop_low_quality
from meterlake.llm.queries import MIN_QUALITY_SCORE, quality_model
from meterlake.llm.randomness import fit_randomness_model, generate_samples_from_corpus
from meterlake.llm.secret_scan import redact_secrets
from meterlake.llm.stages import run_pending_stages, compute_stage_counts
from meterlake.scratch import (
    RollingCheckpoint,
    new_scratch_path,
    scratch_removed_afterwards,
)
from meterlake.session import build_session
from meterlake.sources.datasets import read_dataset


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in sf_dir.

    Nothing is dropped if there are no labels. Duplicate rows get the same prediction.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, radius=3))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of its id."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows. Rows without secrets are unchanged."""
    model = fit_randomness_model(generate_samples_from_corpus(docs))
    return _apply_text_transform(docs, lambda df: redact_secrets(df, model))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3, using the corpus word count as the budget.

    Returns one row per document and epoch. Null is treated as a separate source, and documents
    with no words are excluded.
    """
    return _apply_text_transform(
        docs, lambda df: mix_documents(df, assign_round_robin_weights(docs))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_credentials),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, checkpointing each result to shared storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark, new_scratch_path(spark, "corpus"))
    for name, stage in STAGES:
        with scratch_removed_afterwards():
            docs = checkpoint.write(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training mix in an output directory. Rerun to resume an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="the folder that keeps the result of every stage"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    stage_paths = run_pending_stages(spark, STAGES, args.data, args.output)
    compute_stage_counts(spark, args.data, stage_paths).orderBy("step").show(
        truncate=False
    )
    for name, path in stage_paths.items():
        print(f"{name}: {path}")


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform and recompute n_chars for rows whose text changed."""
    hash_col = unique_column_name(docs, "digest")
    transformed_df = transform(docs.withColumn(hash_col, xxhash64("text")))
    is_unchanged = xxhash64("text") == col(hash_col)
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return transformed_df.withColumn("n_chars", n_chars).drop(hash_col)


if __name__ == "__main__":
    main()
