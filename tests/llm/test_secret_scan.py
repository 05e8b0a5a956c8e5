"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import random
import re
import string
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from meterlake.llm.expressions import scan
from meterlake.llm.randomness import fit_randomness_model, generate_samples_from_corpus
from meterlake.llm.secret_scan import MIN_LOG_RATIO, find_secrets, redact_secrets
from tests.llm.texts import EDGE_CASE_TEXTS, collect, documents, generate_text
from tests.rows import make_df, values

HEX_TOKEN = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0" * 2
HIGH_ENTROPY_TOKEN = "q8Zr2LxT0vKp9WmB4sYd7HnC"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "assign": (f"(?ia){ASSIGNMENT_PATTERN}", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark, [(n, generate_text(400, n)) for n in range(60)] + [(None, None)]
    )
    return fit_randomness_model(generate_samples_from_corpus(corpus, max_documents=50))


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        HEX_TOKEN,
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabets[n % 3], k=rng.randint(24, 48)))
        for n in range(300)
    ]
    names = [
        sep.join(generate_text(5, 1000 + n).split())
        for n in range(100)
        for sep in "_-/"
    ]
    names += [
        "getElementsByTagName",
        "MAX_CONNECTION_RETRIES",
        "4" + "1" * 15,
        "2024-01-15-report",
    ]
    tokens = make_df(spark, "token STRING", zip(keys + names))
    flagged = set(
        values(tokens.filter(model.score(col("token")) >= MIN_LOG_RATIO), "token")
    )
    assert len(flagged & set(keys)) >= 0.97 * len(keys) and not flagged & set(names)


def test_spans_match_reference_regex_and_include_model_detections(spark, model):
    rng = random.Random(0)
    fragments = [
        HEX_TOKEN,
        HEX_TOKEN[:31],
        FAKE_AWS_ACCESS_KEY,
        "AKIA1",
        "Token",
        "API_KEY",
        "ſecret",
        "short",
        *" =:'\n😀é",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: secret: abcdefghij",
        f"😀 {HEX_TOKEN} " * 3000,
        f"é {HIGH_ENTROPY_TOKEN}.",
        None,
    ]
    scanned = collect(
        find_secrets(documents(spark, [(None, text) for text in texts]), model)
    )
    spans = {
        row["text"]: [tuple(span.values()) for span in row["secrets"]]
        for row in scanned
    }
    assert len(scanned) == len(texts)
    for text in texts:
        assert [
            span for span in spans[text] if span[0] != "random"
        ] == find_pattern_spans(text)
    assert spans[f"é {HIGH_ENTROPY_TOKEN}."] == [("random", 2, 26)]
    assert not any(spans[text] for text in EDGE_CASE_TEXTS)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    expected = {
        f'😀 token = "{HEX_TOKEN}" and {HIGH_ENTROPY_TOKEN}\ufeff end': '😀 #" and #\ufeff end',
        f"{FAKE_AWS_ACCESS_KEY}": "#",
        f"{HEX_TOKEN} é\n" * 1000: "# é\n" * 1000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted = redact_secrets(
        documents(spark, enumerate(expected)), model, placeholder="#"
    )
    actual = {row["doc_id"]: row["text"] for row in collect(redacted)}
    assert actual == dict(enumerate(expected.values()))


def test_empty_corpus_yields_zero_log_ratios_and_empty_scan(spark):
    empty_df = documents(spark, [])
    empty_model = fit_randomness_model(generate_samples_from_corpus(empty_df))
    assert (
        not any(empty_model.log_ratios)
        and collect(find_secrets(empty_df, empty_model)) == []
    )


def test_scan_accumulates_across_block_boundaries(spark):
    arrays = make_df(
        spark, "numbers ARRAY<INT>", [(list(range(n)),) for n in (0, 1, 256, 257, 700)]
    )
    totals_df = arrays.withColumn(
        "totals", scan(col("numbers"), lambda acc, x: acc + x)
    )
    for numbers, totals in totals_df.collect():
        assert totals == list(accumulate(numbers, initial=0))
