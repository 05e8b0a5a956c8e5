"""Rule-based quality filtering that evaluates each text once and stores the results in a ledger.

The ledger holds each document's metrics and one failure bit per rule. A policy is a pair of
bitmasks, so applying another policy version or ablating a rule never rereads the texts.
"""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
)

from meterlake.llm.frames import with_struct_fields
from meterlake.llm.words import map_texts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_non_letters",
)

# A rule's position is its bit index. Stored ledgers depend on it, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * (word_chars - n_non_letters)",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_non_letters > 30 * word_chars",
}

_SYMBOLS = b"#*$%&|<>"
_UPPERCASE = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
_WHITESPACE = string.whitespace.encode()
_REPEAT_WINDOW = 3


def rule_mask(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any `fatal` rule, or more `warnings` than `tolerated`."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        n_warnings = bit_count(failure_bits.bitwiseAND(rule_mask(*self.warnings)))
        return (failure_bits.bitwiseAND(rule_mask(*self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repetitive"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting"),
    warnings=("duplicate_lines", "odd_word_length", "few_letters"),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the METRIC_COLUMNS and `failure_bits`.

    Words are split on ASCII whitespace, and word_chars counts their code points. Blank lines are
    ignored, and a line is a duplicate if it equals an earlier one. n_repeat_words counts the words
    covered by a trigram that occurs more than once. Capitals and non-letters are ASCII only.

    A null or empty text has all-zero metrics and fails `too_short`. Duplicate rows are each
    evaluated, other columns pass through, and empty input gives empty output.
    """
    schema = ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)
    bits = sum(
        expr(predicate).cast("long") * rule_mask(rule)
        for rule, predicate in RULES.items()
    )
    return with_struct_fields(
        docs, map_texts(_compute_text_metrics, schema, text)
    ).withColumn("failure_bits", bits)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add `kept`, whether the document passes the policy, and the `policy_version` applied."""
    passes_policy = policy.keeps(col("failure_bits"))
    return ledger.withColumns(
        {"kept": passes_policy, "policy_version": lit(policy.version)}
    )


def ablate_rules(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report the effect of removing each `rule` that at least one document fails.

    Returns `failed_docs`, `regained_docs` and `regained_words`, plus `always_with` and
    `sometimes_with`, bitmasks of the other rules that always or sometimes fail with it. Only one
    row per combination of failure bits is shuffled.
    """
    bits = col("failure_bits")
    rule_bit = col("mask")
    patterns = ledger.groupBy(bits).agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    masks = create_map(
        *(lit(item) for rule in RULES for item in (rule, rule_mask(rule)))
    )
    patterns_by_rule = patterns.select("*", explode(masks).alias("rule", "mask"))
    other_failures = bits.bitwiseXOR(rule_bit)
    regained = (policy.keeps(other_failures) & ~policy.keeps(bits)).cast("long")
    return (
        patterns_by_rule.filter(bits.bitwiseAND(rule_bit) != 0)
        .groupBy("rule")
        .agg(
            F.sum("docs").alias("failed_docs"),
            F.sum(regained * col("docs")).alias("regained_docs"),
            F.sum(regained * col("words")).alias("regained_words"),
            bit_and(other_failures).alias("always_with"),
            bit_or(other_failures).alias("sometimes_with"),
        )
    )


def _compute_text_metrics(text: str) -> dict[str, int]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return {
        "n_words": len(words),
        "word_chars": len(text) - count_chars(_WHITESPACE),
        "n_symbols": count_chars(_SYMBOLS),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_words_in_repeats(words),
        "n_capitals": count_chars(_UPPERCASE),
        "n_non_letters": count_chars(_NON_LETTERS),
    }


def _count_words_in_repeats(words: list[bytes]) -> int:
    ngrams = list(
        map(b" ".join, zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))))
