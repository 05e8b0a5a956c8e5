"""Queries that run the text operators on the documents, labels, benchmark and pages datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from meterlake.llm.decontamination import mark_contaminated
from meterlake.llm.expressions import word_count
from meterlake.llm.license_scan import scan_licenses
from meterlake.llm.mixing import assign_round_robin_weights, plan_mix
from meterlake.llm.near_duplicates import find_near_duplicate_groups
from meterlake.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from meterlake.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    compute_quality_metrics,
)
from meterlake.llm.randomness import fit_randomness_model, generate_samples_from_corpus
from meterlake.llm.secret_scan import PATTERN_KINDS, find_secrets
from meterlake.llm.toxicity import fit_toxicity_model, score_toxicity
from meterlake.llm.url_filter import apply_url_rules
from meterlake.scratch import materialize
from meterlake.sources.datasets import read_dataset, read_datasets

MIN_QUALITY_SCORE = 0.7

# The crawl's list of hosts and paths to allow or block.
URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block') AS rules(host, path, verdict)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    verdicts = apply_url_rules(
        read_dataset(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_dataset(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity, from 0 (clean) to 2 (severe)."""
    docs, labels = read_datasets(spark, data_dir, "documents", "labels")
    model = fit_toxicity_model(
        docs, labels.select("doc_id", "toxic"), split_top_grade=True
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", "toxic", "severity", "toxic_probability", "grade_probabilities"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their match positions."""
    scanned = scan_licenses(read_dataset(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_matches")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy verdicts."""
    ledger = apply_policy(
        compute_quality_metrics(read_dataset(spark, data_dir, "documents"))
    )
    base_failed = ~BASE_POLICY.keeps(col("failure_bits"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdict_columns = (
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )
    return ledger.select("doc_id", *metric_columns, *verdict_columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, top similarity and matched benchmark items."""
    marked = mark_contaminated(
        *read_datasets(spark, data_dir, "documents", "benchmark")
    )
    top_similarity = coalesce(get("leaks", 0)["similarity"], lit(0.0))
    return marked.select(
        "doc_id", "contaminated", top_similarity.alias("similarity"), "leaks"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_dataset(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(
        sizes, assign_round_robin_weights(sizes), col("size"), col("doc_id")
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-matched ones."""
    docs = read_dataset(spark, data_dir, "documents")
    scanned = find_secrets(
        docs, fit_randomness_model(generate_samples_from_corpus(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_dataset(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on a 75% training split of the labels.

    The only metadata feature is `n_chars`, so the model does not score language or source directly.
    """
    docs, labels = read_datasets(spark, data_dir, "documents", "labels")
    train_labels = labels.filter(~_is_held_out()).select("doc_id", "quality")
    return fit_quality_model(docs, train_labels, metadata=["n_chars"])


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
