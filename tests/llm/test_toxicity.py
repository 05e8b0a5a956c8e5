import numpy as np
import pytest

from meterlake.llm.ordinal import fit_ordinal, compute_grade_probabilities
from meterlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, collect, documents, generate_text
from tests.rows import make_df

LABEL_SCHEMA = "doc_id BIGINT, grade INT"

# Synthetic insults, indexed by toxicity grade (0-2).
INSULTS = ["", "grumblewart", "Snarkfang! snarkfang, grumblewart"]


def graded_text(number: int) -> str:
    return f"{generate_text(30, number)} {INSULTS[number % 3]} {generate_text(30, -number - 1000)}"


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(4000, 3))
    grades = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ true_weights + rng.logistic(size=4000)
    )
    coo_entries = (*np.nonzero(features), features.ravel())
    fitted_weights, thresholds = fit_ordinal(coo_entries, grades, 3, penalty=0.5)
    assert fitted_weights == pytest.approx(true_weights, abs=0.15)
    assert thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.15)
    probabilities = compute_grade_probabilities(features @ fitted_weights, thresholds)
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)


def test_predicts_held_out_grades_and_scores_edge_cases_as_non_toxic(spark):
    long_toxic_text = f"{generate_text(20_000)} {INSULTS[1].upper()}"
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs = documents(
        spark,
        [
            *((n, graded_text(n)) for n in [0, *range(300)]),
            (301, long_toxic_text),
            *edge_cases,
        ],
    )
    label_rows = [(n, n % 3) for n in range(200)]
    labels = make_df(spark, LABEL_SCHEMA, [*label_rows, (None, 2), (201, None), (2, 0)])
    scored = collect(
        score_toxicity(docs, fit_toxicity_model(docs, labels, max_examples=150))
    )
    assert len(scored) == 302 + len(edge_cases)
    for row in scored:
        grade = (row["doc_id"] or 0) % 3
        assert row["severity"] == pytest.approx(grade, abs=0.3) and row["toxic"] == (
            grade > 0
        )


def test_binary_labels_can_be_split_into_mild_and_severe(spark):
    docs = documents(spark, [(n, graded_text(n)) for n in range(150)])
    labels = make_df(spark, LABEL_SCHEMA, [(n, min(n % 3, 1)) for n in range(150)])
    model = fit_toxicity_model(docs, labels, split_top_grade=True)
    assert [round(model.predict(graded_text(n))[0]) for n in (300, 301, 302)] == [
        0,
        1,
        2,
    ]


def test_detects_unseen_insult_variants_despite_duplicated_training_text(spark):
    texts = [f"{generate_text(30, n)} {'grumble' * (n % 2)}{n}x" for n in range(200)]
    texts += [f"{generate_text(600, seed=-1)} grumble"] * 200
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int("grumble" in text)) for n, text in enumerate(texts)],
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels, max_terms=50)
    assert (
        model.predict("what a grumbling")[1]
        > 0.5
        > model.predict(generate_text(600, seed=-1))[1]
    )


def test_model_fitted_on_empty_corpus_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(
        empty_df, make_df(spark, LABEL_SCHEMA, [(1, 1)]), split_top_grade=True
    )
    assert model.predict(INSULTS[2])[:2] == (0, 0)
    assert collect(score_toxicity(empty_df, model)) == []
