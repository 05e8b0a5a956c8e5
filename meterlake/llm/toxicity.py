"""Predict document toxicity on an ordinal scale of severity grades.

Features are hashed words and stems with sublinear term frequencies. They are not normalized by
document length, so an abusive passage has the same weight in a book as in a comment. Spark selects
the most predictive terms from a bounded labelled sample. The model is a short list of those terms,
and scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, col, count, desc, inline, sqrt

from meterlake.llm.frames import compact_partitions, with_struct_fields
from meterlake.llm.labelled import sample_labelled_examples
from meterlake.llm.ordinal import (
    SparseEntries,
    fit_ordinal,
    compute_grade_probabilities,
)
from meterlake.llm.words import tokenize_casefolded, hash_words, map_texts
from meterlake.scratch import materialized

_FEATURE_SCHEMA = "term ARRAY<INT>, value ARRAY<FLOAT>"
_RESULT_SCHEMA = (
    "severity DOUBLE, toxic_probability DOUBLE, grade_probabilities ARRAY<DOUBLE>"
)

# Stems are fixed-length word prefixes, which generalize to unseen forms of a toxic word.
_STEM_LENGTHS = np.array([3, 5, 7])
_LETTER_FACTORS = np.random.default_rng(0).integers(
    2**64, size=_STEM_LENGTHS[-1], dtype=np.uint64
)
# Bottom-k sketch size: texts with the same k smallest term hashes are treated as duplicates.
_SKETCH_TERMS = 8
_TYPICAL_SHARE = 0.8


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights (shared across grades), and the grade thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, text: str) -> tuple[float, float, np.ndarray]:
        terms, values = _extract_features(text)
        _, text_indices, model_indices = np.intersect1d(
            terms, self.terms, assume_unique=True, return_indices=True
        )
        (probs,) = compute_grade_probabilities(
            np.array([values[text_indices] @ self.weights[model_indices]]),
            self.thresholds,
        )
        return probs @ self.grades, min(probs[self.grades > 0].sum(), 1.0), probs


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    split_top_grade: bool = False,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    penalty: float = 0.5,
    id_column: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit on at most `max_examples` documents listed in `labels` (id, grade); grade 0 is non-toxic.

    The regression uses the `max_terms` terms most associated with high grades, and `penalty`
    controls sparsity. Examples are deduplicated so that the words of a heavily duplicated text do
    not all appear predictive. Binary labels carry no severity information; for these,
    `split_top_grade` promotes top-grade documents by one grade if they contain more of that grade's
    characteristic terms than average.

    If the sample has a single grade, the model always predicts it. An empty sample gives grade 0.
    """
    features = map_texts(_extract_features, _FEATURE_SCHEMA, text)
    examples = sample_labelled_examples(docs, labels, features, max_examples, id_column)
    with materialized(compact_partitions(examples)) as raw_sample:
        sample = _deduplicate_examples(raw_sample)
        label_table = sample.select("example", "label").toArrow().sort_by("example")
        feature_table = _select_top_term_entries(
            sample, label_table["label"].to_numpy(), max_terms
        ).toArrow()
    feature_table = feature_table.sort_by(
        [("example", "ascending"), ("term", "ascending")]
    )
    terms, columns = np.unique(feature_table["term"].to_numpy(), return_inverse=True)
    rows = np.searchsorted(
        label_table["example"].to_numpy(), feature_table["example"].to_numpy()
    )
    entries = (rows, columns, feature_table["value"].to_numpy())
    targets = label_table["label"].to_numpy() if len(label_table) else np.zeros(1, int)
    if split_top_grade and targets.min() < targets.max():
        targets = targets + _find_undergraded_examples(
            entries, targets == targets.max()
        )
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_ordinal(entries, ranks, len(terms), penalty)
    return ToxicityModel(terms[weights != 0], weights[weights != 0], thresholds, grades)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the expected `severity`, `grade_probabilities`, `toxic_probability` and `toxic`.

    A document is toxic if P(grade > 0) is at least `min_probability`. Null and empty texts get the
    same score as any text with no terms in the model's vocabulary.

    Duplicate rows and other columns are preserved. Empty input produces empty output.
    """
    scored = with_struct_fields(docs, map_texts(model.predict, _RESULT_SCHEMA, text))
    return scored.withColumn("toxic", col("toxic_probability") >= min_probability)


def _find_undergraded_examples(
    entries: SparseEntries, grade_mask: np.ndarray
) -> np.ndarray:
    """Flag a grade's examples with above-average use of terms that are rare in other grades."""
    examples, terms, values = entries
    is_typical = np.bincount(terms, grade_mask[examples]) >= _TYPICAL_SHARE * (
        np.bincount(terms) + 2
    )
    scores = np.log1p(
        np.bincount(examples, values * is_typical[terms], len(grade_mask))
    )
    return grade_mask & ((scores - scores[grade_mask].mean()).round(6) > 0)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    groups = sample.groupBy("label", F.slice("features.term", 1, _SKETCH_TERMS))
    canonical_ids = groups.agg(F.min("example").alias("example")).select("example")
    return sample.join(broadcast(canonical_ids), "example", "left_semi")


def _select_top_term_entries(
    sample: DataFrame, grades: np.ndarray, max_terms: int
) -> DataFrame:
    """Return (example, term, value) rows for the terms most associated with above-average grades."""
    entries = sample.select(
        "example", "label", inline(arrays_zip("features.term", "features.value"))
    )
    residual_sum = F.sum("label") - count("*") * float(
        grades.sum() / max(len(grades), 1)
    )
    term_stats = entries.groupBy("term").agg(
        (residual_sum / sqrt(count("*"))).alias("evidence"), count("*").alias("holders")
    )
    ranked_terms = term_stats.filter("holders > 1 AND evidence > 0").orderBy(
        desc("evidence"), "term"
    )
    top_terms = broadcast(ranked_terms.limit(max_terms))
    return entries.join(top_terms, "term", "left_semi").select(
        "example", "term", "value"
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_casefolded(text)
    max_stem_length = _STEM_LENGTHS[-1]
    code_points = (
        np.array(words, f"U{max_stem_length}")
        .view(np.uint32)
        .reshape(-1, max_stem_length)
    )
    stem_hashes = (code_points * _LETTER_FACTORS).cumsum(axis=1)[:, _STEM_LENGTHS - 1]
    hashes = np.concatenate(
        [hash_words(words), stem_hashes[code_points[:, _STEM_LENGTHS - 1] != 0]]
    )
    terms, counts = np.unique((hashes >> 33).astype(np.int32), return_counts=True)
    return terms, (1 + np.log(counts)).astype(np.float32)
