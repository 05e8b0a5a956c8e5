"""Score document quality with a factorisation machine over words, structure and metadata.

Spark featurises a bounded sample of labelled documents to fit the model. Its parameter table, about
one megabyte, is serialised with the tasks that score the corpus. Scoring needs no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    floor,
    lit,
    log2,
    signum,
)
from pyspark.sql.types import NumericType

from meterlake.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRow,
    fit_factorisation_machine,
)
from meterlake.llm.labelled import sample_labelled_examples
from meterlake.llm.words import (
    hash_shingles,
    hash_words,
    map_texts,
    tokenize_whitespace,
)

_FEATURE_SCHEMA = "positions ARRAY<INT>, values ARRAY<FLOAT>"
_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#*$%&<>=@^~{}[]",
        "|",
    )
]
_N_STATISTICS = len(_CHARACTER_CLASSES) + 7
# Statistics are standardised to z-scores, and outliers are clipped to this magnitude.
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its `metadata` columns and feature scaling.

    `centre` and `spread` are the mean and standard deviation of the text statistics. Without
    labelled documents, `n_examples` is 0 and every text scores 0.5.
    """

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    n_examples: int

    def score(self, text: str, tags: Sequence[str]) -> float:
        row = _extract_features(text, tags, len(self.machine.table) - _N_STATISTICS)
        return self.machine.probability(_standardise(row, self.centre, self.spread))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    n_buckets: int = 2**15,
    rank: int = 8,
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a quality model on at most `max_examples` labelled documents.

    `labels` has two columns, an id and a label (0 for bad, 1 for good). Words and `metadata` values
    are hashed into `n_buckets` features, with numeric metadata binned by powers of two. This bounds
    the size of an example regardless of text length.
    """
    featurise = partial(_extract_features, n_buckets=n_buckets)
    features = map_texts(
        featurise, _FEATURE_SCHEMA, text, _metadata_tags(docs, metadata)
    )
    sample = sample_labelled_examples(
        docs, labels, features, max_examples, id_column
    ).toArrow()
    n_features = _N_STATISTICS + n_buckets
    if not len(sample):
        untrained = FactorisationMachine(
            0.0, np.zeros((n_features, 1 + rank), np.float32)
        )
        return QualityModel(untrained, tuple(metadata), np.zeros(1), np.ones(1), 0)
    order = np.argsort(sample["example"].to_numpy())
    rows = [
        tuple(field.values.to_numpy() for field in sample["features"][int(i)].values())
        for i in order
    ]
    statistics = np.stack([values[:_N_STATISTICS] for _, values in rows])
    mean = statistics.mean(axis=0)
    std = np.maximum(statistics.std(axis=0), 0.02)
    rows = [_standardise(row, mean, std) for row in rows]
    machine = fit_factorisation_machine(
        rows, sample["label"].to_numpy()[order] > 0, n_features, rank
    )
    return QualityModel(machine, tuple(metadata), mean, std, len(rows))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability that a document is of good quality.

    A null text is scored as an empty one, which has statistics but no word features. Null metadata
    is ignored. Duplicate rows are each scored, other columns pass through, and empty input gives
    empty output.
    """
    return docs.withColumn("score", _score(docs, model, text))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Return the rows scoring at least `min_score`, unchanged. An untrained model drops no rows."""
    return (
        docs.filter(_score(docs, model, text) >= min_score)
        if model.n_examples
        else docs
    )


def _score(docs: DataFrame, model: QualityModel, text: str) -> Column:
    return map_texts(model.score, "double", text, _metadata_tags(docs, model.metadata))


def _metadata_tags(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Encode metadata as "<column> <value>" tags. The space keeps tags distinct from words."""
    tags = []
    for name in metadata:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(1 + F.abs(value.cast("double"))))
        tags.append(concat(lit(f"{name} "), value.cast("string")))
    return array_compact(array(*tags).cast("array<string>"))


def _extract_features(text: str, tags: Sequence[str], n_buckets: int) -> SparseRow:
    """Build a sparse row: text statistics, then a unit-norm bag of words, then hashed tags."""
    hashes = hash_words(tokenize_whitespace(text))
    buckets, counts = np.unique(hashes % n_buckets, return_counts=True)
    hashed = np.concatenate([buckets, hash_words(tags) % n_buckets]).astype(np.int32)
    indices = np.concatenate(
        [np.arange(_N_STATISTICS, dtype=np.int32), _N_STATISTICS + hashed]
    )
    values = [
        _compute_text_statistics(text, hashes, counts),
        np.sqrt(counts / len(hashes)),
        np.ones(len(tags)),
    ]
    return indices, np.concatenate(values, dtype=np.float32)


def _compute_text_statistics(
    text: str, hashes: np.ndarray, word_counts: np.ndarray
) -> list[float]:
    data = np.frombuffer(text.encode(), np.uint8)
    byte_frequencies = np.bincount(data, minlength=256) / max(len(data), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    trigrams = np.sort(hash_shingles(hashes, 3))
    n_words = max(len(hashes), 1)
    return [
        *(byte_frequencies[char_class].sum() for char_class in _CHARACTER_CLASSES),
        math.log(n_words),
        math.log1p(len(text) / n_words),
        math.log1p(n_words / max(len(lines), 1)),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        (word_counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
    ]


def _standardise(row: SparseRow, mean: np.ndarray, std: np.ndarray) -> SparseRow:
    indices, values = row
    statistics, hashed_values = np.split(values, [_N_STATISTICS])
    z_scores = np.clip((statistics - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    return indices, np.concatenate([z_scores, hashed_values])
