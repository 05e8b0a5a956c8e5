import numpy as np
import pytest
from pyspark.errors import AnalysisException

from meterlake.llm.model_files import (
    load_quality_model,
    load_randomness_model,
    load_toxicity_model,
    save_model,
)
from meterlake.llm.quality_classifier import fit_quality_model
from meterlake.llm.randomness import RandomnessModel
from meterlake.llm.toxicity import fit_toxicity_model
from tests.llm.test_quality_classifier import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    document,
    is_good,
)
from tests.llm.test_toxicity import graded_text
from tests.llm.texts import documents
from tests.rows import make_df


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "model [1]")


@pytest.mark.parametrize("n_labels", [0, 60])
def test_quality_model_round_trip_preserves_scores(spark, path, n_labels):
    docs = documents(spark, map(document, range(60)), DOCUMENT_SCHEMA)
    labels = make_df(
        spark, LABEL_SCHEMA, [(n, int(is_good(n))) for n in range(n_labels)]
    )
    model = fit_quality_model(docs, labels, ["kind"], n_buckets=2**8)
    save_model(spark, model, path)
    loaded = load_quality_model(spark, path)
    assert (loaded.metadata, loaded.n_examples) == (("kind",), n_labels)
    for _, text, *_ in map(document, range(100, 112)):
        assert loaded.score(text, ["kind page"]) == model.score(text, ["kind page"])


def test_toxicity_model_round_trip_preserves_predictions(spark, path):
    docs = documents(spark, [(n, graded_text(n)) for n in range(60)])
    model = fit_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, [(n, n % 3) for n in range(60)])
    )
    save_model(spark, model, path)
    loaded = load_toxicity_model(spark, path)
    for text in map(graded_text, range(100, 106)):
        np.testing.assert_equal(loaded.predict(text), model.predict(text))


def test_saved_model_cannot_be_overwritten_or_loaded_as_wrong_type(spark, path):
    model = RandomnessModel((0.125, -3.001))
    save_model(spark, model, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, RandomnessModel((1.0,)), path)
    with pytest.raises(ValueError, match="ToxicityModel"):
        load_toxicity_model(spark, path)
    assert load_randomness_model(spark, path) == model
