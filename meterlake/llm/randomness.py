"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Each model gives the probability of a character given the previous one. Spark counts transitions in
labelled samples; only the counts, at most two per character pair, are collected to the driver. A
string's score is the log-likelihood ratio of the two models, summed from one small lookup table.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    explode,
    get,
    initcap,
    inline,
    instr,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    right,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
)

from meterlake.llm.expressions import indices, let, text_or_empty
from meterlake.llm.frames import bounded_sample

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 represents both the start of a string and any character outside the alphabet.
_CLASS_OF_STATE = [
    0,
    *(
        class_id
        for class_id, members in enumerate(_CHARACTER_CLASSES, 1)
        for _ in members
    ),
]
_STATES = len(_CLASS_OF_STATE)
# Interpolation weight of the character-class transition probability. This smoothing prevents a
# single unseen bigram from making a whole identifier look random.
_BACKOFF = 0.4
_WORDS_PER_NAME = 4


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio in nats: positive if the token looks random, 0 if empty."""
        table = lit(np.array(self.log_ratios))
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, index: acc + table[index]
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models on the `sample` and `is_random` columns, ignoring rows with a null.

    If either class has no samples, the model scores every string as 0.
    """
    transitions = samples.select(
        "is_random", explode(_transition_indices(col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, index, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(index, _STATES)] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * _STATES**2)
    probabilities = zip(
        _compute_transition_probabilities(counts[True]),
        _compute_transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_identifier), 3)
            for p_random, p_identifier in probabilities
        )
    )


def generate_samples_from_corpus(
    docs: DataFrame, text: str = "text", max_documents: int = 500
) -> DataFrame:
    """Generate synthetic labelled samples from at most `max_documents` unlabelled documents.

    Negative samples are word sequences formatted in common identifier styles, so the model learns
    the corpus's languages. Positive samples are their digests in common key encodings.
    """
    texts = bounded_sample(
        docs.select(text_or_empty(text).alias("text")), "text", max_documents
    )
    words = regexp_extract_all(
        lower("text"), lit(r"(?<![a-z0-9])[a-z]+(?![a-z0-9])"), 0
    )

    def chunk_words(all_words: Column) -> Column:
        num_chunks = ceil(size(all_words) / _WORDS_PER_NAME).cast("int")
        return transform(
            indices(num_chunks),
            lambda i: F.slice(all_words, i * _WORDS_PER_NAME + 1, _WORDS_PER_NAME),
        )

    phrases = texts.select(explode(let(words, chunk_words)).alias("run")).select(
        array_join("run", " ").alias("phrase")
    )
    labelled_samples = [
        struct(
            elt(pmod(F.hash("phrase"), lit(len(variants))) + 1, *variants).alias(
                "sample"
            ),
            lit(is_random).alias("is_random"),
        )
        for is_random, variants in (
            (False, _identifier_variants("phrase")),
            (True, _random_key_variants("phrase")),
        )
    ]
    return phrases.select(inline(array(*labelled_samples)))


def _identifier_variants(phrase: str) -> list[Column]:
    checksum = crc32(col(phrase).cast("binary")).cast("string")
    pascal_case = translate(initcap(phrase), " ", "")
    return [
        *(translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
        translate(upper(phrase), " ", "_"),
        pascal_case,
        concat(pascal_case, right(checksum, lit(2))),
        concat_ws("_", translate(phrase, " ", "_"), checksum),
        concat_ws("-", right(checksum, lit(4)), checksum, translate(phrase, " ", "-")),
        concat_ws("/", right(checksum, lit(4)), checksum, translate(phrase, " ", "/")),
    ]


def _random_key_variants(phrase: str) -> list[Column]:
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    return [
        left(digest, lit(32)),
        upper(left(digest, lit(32))),
        base64,
        translate(base64, "+/=", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    ]


def _transition_indices(token: Column) -> Column:
    """Return the lookup table index of each (previous, current) character pair in a token."""
    characters = array_remove(split(token, ""), "")
    states = transform(characters, lambda character: instr(lit(_ALPHABET), character))

    def encode_transitions(state_ids: Column) -> Column:
        return transform(
            state_ids,
            lambda state, i: coalesce(get(state_ids, i - 1), lit(0)) * _STATES + state,
        )

    return let(states, encode_transitions)


def _compute_transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed transition probability matrix, flattened in row-major order."""
    class_sizes = Counter(_CLASS_OF_STATE)
    state_totals = Counter()
    class_totals = Counter()
    class_counts = Counter()
    for (from_state, to_state), count in counts.items():
        state_totals[from_state] += count
        class_totals[_CLASS_OF_STATE[from_state]] += count
        class_counts[_CLASS_OF_STATE[from_state], _CLASS_OF_STATE[to_state]] += count

    def estimate_probability(from_state: int, to_state: int) -> float:
        from_class = _CLASS_OF_STATE[from_state]
        to_class = _CLASS_OF_STATE[to_state]
        p_class = (class_counts[from_class, to_class] + 1) / (
            class_totals[from_class] + len(class_sizes)
        )
        p_backoff = p_class / class_sizes[to_class]
        p_bigram = (counts[from_state, to_state] + _STATES * p_backoff) / (
            state_totals[from_state] + _STATES
        )
        return _BACKOFF * p_backoff + (1 - _BACKOFF) * p_bigram

    return [
        estimate_probability(from_state, to_state)
        for from_state in range(_STATES)
        for to_state in range(_STATES)
    ]
