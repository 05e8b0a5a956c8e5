from pyspark.sql.functions import lit

from meterlake.llm.quality_rules import (
    BASE_POLICY,
    METRIC_COLUMNS,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    rule_mask,
)
from tests.llm.texts import collect, documents, generate_text
from tests.rows import make_df, collect_sorted_tuples, values

LEDGER_SCHEMA = "failure_bits BIGINT, n_words BIGINT"


def test_computes_quality_metrics(spark):
    zero_metrics = [0] * len(METRIC_COLUMNS)
    expected = {
        None: zero_metrics,
        " \n \n": zero_metrics,
        "a b c d a b c e": [8, 8, 0, 1, 0, 6, 0, 0],
        "a a a a": [4, 4, 0, 1, 0, 4, 0, 0],
        "É\u00a0😀 A1#\n\nx\nx\r\nx": [5, 9, 1, 4, 1, 0, 1, 2],
        "go " * 200_000: [200_000, 400_000, 0, 1, 0, 200_000, 0, 0],
    }
    docs = documents(spark, [(None, text) for text in expected] * 2)
    metrics = collect(compute_quality_metrics(docs.withColumn("n_words", lit(""))))
    assert len(metrics) == 2 * len(expected)
    assert all(
        [row[name] for name in METRIC_COLUMNS] == expected[row["text"]]
        for row in metrics
    )


def test_each_failed_rule_sets_its_own_bit(spark):
    clean_text = generate_text(120)
    # Synthetic data: a clean text and variants that each violate exactly one rule.
    failures_by_text = {
        clean_text: [],
        generate_text(49): ["too_short"],
        f"{clean_text} {clean_text}": ["repetitive"],
        clean_text.replace(" ", "| ", 13): ["symbol_heavy"],
        clean_text.upper(): ["shouting"],
        f"{clean_text}\nmenu\nmenu": ["duplicate_lines"],
        clean_text.replace(" ", "lengthened "): ["odd_word_length"],
        clean_text.replace(" ", "12 "): ["few_letters"],
    }
    metrics = compute_quality_metrics(documents(spark, enumerate(failures_by_text)))
    assert dict(collect_sorted_tuples(metrics, "text", "failure_bits")) == {
        text: rule_mask(*rules) for text, rules in failures_by_text.items()
    }


def test_policies_and_ablations_use_stored_failure_bits(spark):
    short = rule_mask("too_short")
    caps = rule_mask("shouting")
    lines = rule_mask("duplicate_lines")
    letters = rule_mask("few_letters")
    rows = [
        (0, 1),
        (lines, 2),
        (lines | letters, 4),
        (caps, 8),
        (caps, 16),
        (short | caps, 32),
    ]
    metrics = make_df(spark, LEDGER_SCHEMA, rows)
    assert values(apply_policy(metrics, BASE_POLICY).filter("kept"), "n_words") == [
        1,
        2,
        4,
        8,
        16,
    ]
    retained_df = apply_policy(metrics).filter("kept")
    assert collect_sorted_tuples(retained_df, "n_words", "policy_version") == [
        (1, 2),
        (2, 2),
    ]
    assert collect_sorted_tuples(ablate_rules(metrics)) == [
        ("duplicate_lines", 2, 1, 4, 0, letters),
        ("few_letters", 1, 1, 4, lines, lines),
        ("shouting", 3, 2, 24, 0, short),
        ("too_short", 1, 0, 0, caps, caps),
    ]


def test_ablation_of_empty_input_returns_no_rows(spark):
    assert ablate_rules(compute_quality_metrics(documents(spark, []))).collect() == []
