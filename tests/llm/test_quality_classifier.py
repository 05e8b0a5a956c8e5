from itertools import combinations

import numpy as np
import pytest

from meterlake.llm.factorisation_machine import (
    FactorisationMachine,
    fit_factorisation_machine,
    sigmoid,
)
from meterlake.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect, documents, generate_text
from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT, kind STRING"
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def is_good(number: int) -> bool:
    return number % 6 > 2


def document(number: int) -> tuple:
    """Build a synthetic document row, corrupting the text in one of three ways for half the IDs."""
    text = generate_text(40 + number % 200, number)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text[:12]} " * 50,
    ]
    text = text if is_good(number) else corrupted[number % 6]
    return number, text, len(text), "page"


def test_linear_time_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    params = rng.normal(0, 0.3, (9, 5))
    indices = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    pairs = combinations(zip(indices, values), 2)
    margin = 0.2 + params[indices, 0] @ values
    margin += sum(params[i, 1:] @ params[j, 1:] * x * y for (i, x), (j, y) in pairs)
    model = FactorisationMachine(0.2, params)
    assert model.probability((indices, values)) == pytest.approx(sigmoid(margin))


def test_factorisation_machine_learns_xor_feature_interaction():
    rows = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    model = fit_factorisation_machine(
        rows, np.array([0, 1, 1, 0]), n_features=4, rank=2
    )
    assert [model.probability(row) for row in rows] == pytest.approx(
        [0, 1, 1, 0], abs=0.1
    )


def test_classifies_held_out_documents_regardless_of_partitioning(spark):
    edge_cases = [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    docs = documents(
        spark, [*map(document, [0, *range(400)]), *edge_cases], DOCUMENT_SCHEMA
    )
    label_rows = [(n, int(is_good(n))) for n in range(200)]
    labels = make_df(spark, LABEL_SCHEMA, [*label_rows, (None, 1), (300, None)])
    model, refitted = (
        fit_quality_model(
            df, labels, ["n_chars", "kind"], max_examples=120, n_buckets=2**10
        )
        for df in (docs, docs.repartition(3))
    )
    assert model.n_examples == 120 and np.array_equal(
        model.machine.table, refitted.machine.table
    )
    scored = collect(score_quality(docs, model))
    assert len(scored) == 401 + len(edge_cases) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert len({row["score"] for row in scored if not row["text"]}) == 1
    retained_ids = {
        row["doc_id"] for row in collect(drop_low_quality(docs, model, 0.7))
    }
    assert retained_ids - {None} == set(filter(is_good, range(400)))


def test_model_without_labels_gives_neutral_score_and_drops_no_rows(spark):
    docs = documents(spark, [document(0)], DOCUMENT_SCHEMA)
    model = fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, []))
    assert [row["score"] for row in collect(score_quality(docs, model))] == [0.5]
    assert drop_low_quality(docs, model, 0.7).count() == 1
