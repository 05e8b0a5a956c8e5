"""Tests for the corpus queries and pipeline on typical and synthetic edge-case documents."""

import hashlib
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from meterlake.llm import queries
from meterlake.scratch import materialize
from meterlake.sql_files import read_query_sql
from tests.comparison import assert_matches_sql
from tests.llm.test_near_duplicates import (
    reference_simhash,
    reference_connected_components,
    within,
)
from tests.llm.test_quality_classifier import document, is_good
from tests.llm.test_secret_scan import (
    FAKE_AWS_ACCESS_KEY,
    HEX_TOKEN,
    find_pattern_spans,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect,
    documents,
    generate_text,
    split_words,
)
from tests.rows import write_parquet

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_ITEM = generate_text(25, seed=7000)
PYTHON_NODE_PATTERN = "EvalPython|InPandas|InArrow"


def row(doc_id: int | None, text: str | None, source: str | None = "web") -> tuple:
    return doc_id, text, None, source, None if text is None else len(text)


def write_corpus(folder, docs, labels, items, urls) -> str:
    write_parquet(folder / "documents.parquet", docs, DOCUMENT_SCHEMA)
    write_parquet(
        folder / "labels.parquet", labels, "doc_id BIGINT, quality INT, toxic INT"
    )
    write_parquet(
        folder / "benchmark.parquet", enumerate(items), "item_id BIGINT, text STRING"
    )
    write_parquet(
        folder / "pages.parquet", enumerate(urls), "page_id BIGINT, url STRING"
    )
    return str(folder)


@pytest.fixture(scope="module")
def made_up(tmp_path_factory) -> str:
    texts = [document(n)[1] for n in range(120)] + [
        *EDGE_CASE_TEXTS,
        f"é {FAKE_AWS_ACCESS_KEY} secret: {HEX_TOKEN}",
    ]
    labels = [(n, int(is_good(n)), None) for n in range(120)]
    urls = [
        None,
        "",
        "com/",
        "http://COM/",
        "http://x.www.example.com/en/?a",
        "ftp://é.net/fr/#/",
    ]
    docs = [row(*id_and_text) for id_and_text in enumerate(texts)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, labels, [BENCHMARK_ITEM], urls
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), [], [], [], [])


@pytest.fixture(scope="module")
def typical(data_root) -> str:
    return str(data_root / "sf0.001")


def with_documents(result_df, folder: str) -> pd.DataFrame:
    docs = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    joined = docs.merge(
        result_df.toArrow().to_pandas(), how="outer", validate="1:1", indicator=True
    )
    assert (joined.pop("_merge") == "both").all()
    return joined


@pytest.mark.parametrize("name", ["url_verdicts", "quality_ledger"])
@pytest.mark.parametrize("folder", ["made_up", "typical"])
def test_query_matches_reference_sql(spark, request, name, folder):
    query = getattr(queries, name)
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), read_query_sql(query), data_dir)


def test_simhash_groups_match_brute_force(spark, typical):
    result = with_documents(queries.simhash_groups(spark, typical), typical)
    fingerprints = [reference_simhash(text) for text in result.text]
    assert list(result.fingerprint) == [f"{value:016x}" for value in fingerprints]
    component_roots = reference_connected_components(
        result.index, within(3, fingerprints)
    )
    assert list(result.component_id) == [
        result.doc_id[component_roots[n]] for n in result.index
    ]


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, typical):
    result = with_documents(queries.benchmark_leaks(spark, typical), typical)
    items = pd.read_parquet(f"{typical}/benchmark.parquet").text
    contains_item = [
        any(item.upper() in text.upper() for item in items) for text in result.text
    ]
    assert any(contains_item) and list(result.contaminated) == contains_item


def test_source_mix_meets_per_source_targets(spark, typical, capsys):
    mix_df = queries.source_mix(spark, typical)
    result = with_documents(mix_df, typical)
    assert list(result["size"]) == [len(split_words(text)) for text in result.text]
    source_totals = result.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(result["size"].sum())
    assert ((source_totals.taken - source_totals.target).abs() <= 0.5).all()
    assert (result.taken <= 3 * result["size"]).all()
    mix_df.explain()
    assert not re.search(PYTHON_NODE_PATTERN, capsys.readouterr().out)


def test_secret_digests_match_reference_search(spark, made_up, capsys):
    scanned_df = queries.secret_spans(spark, made_up)
    result = with_documents(scanned_df, made_up)
    assert result.n_assign.any()
    for doc in result.itertuples():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_pattern_spans(doc.text)
        ]
        assert doc.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert doc.n_assign + doc.n_access + doc.n_hex == len(spans)
        assert set(spans) <= set(doc.spans.split(",")) and bool(spans) == bool(
            doc.spans
        )
    scanned_df.explain()
    assert not re.search(f"Exchange|{PYTHON_NODE_PATTERN}", capsys.readouterr().out)


def test_quality_predictions_are_accurate_on_holdout_set(spark, data_root):
    folder = str(data_root / "sf0.01")
    result = with_documents(queries.quality_scores(spark, folder), folder)
    assert list(result.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in result.doc_id
    ]
    labeled = result[result.held_out].merge(pd.read_parquet(f"{folder}/labels.parquet"))
    assert (labeled.predicted == labeled.quality).mean() >= 0.97


def test_toxicity_and_licenses_match_ground_truth(spark, data_root):
    folder = str(data_root / "sf0.01")
    result = with_documents(queries.toxicity_scores(spark, folder), folder)
    labeled = result.merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id")
    assert (labeled.toxic_x == labeled.toxic_y).mean() >= 0.97
    result = with_documents(queries.license_findings(spark, folder), folder)
    has_mit_notice = result.text.str.contains("Released under the MIT License")
    assert has_mit_notice.any() and all(
        "MIT" in licenses for licenses in result.licenses[has_mit_notice]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.benchmark_leaks,
        queries.source_mix,
        queries.quality_scores,
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_pipeline_handles_empty_tables(spark, empty):
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_cli_writes_and_reports_stage_outputs(spark, made_up, tmp_path, capsys):
    corpus_pipeline.main([made_up, str(tmp_path)])
    stdout = capsys.readouterr().out
    assert all(f"{name}: " in stdout for name, _ in corpus_pipeline.STAGES)
    n_rows = spark.read.parquet(stdout.split()[-1]).count()
    assert n_rows and re.search(rf"source_mixing *\|{n_rows} ", stdout)


def test_each_stage_transforms_previous_stage_output(spark, made_up):
    clean_text = generate_text(150, 5001)
    secret_text = f'{generate_text(150, 5002)} token = "{HEX_TOKEN}"'
    input_rows = [
        row(1, clean_text),
        row(1, clean_text),
        row(2, clean_text.capitalize()),
        row(3, clean_text.replace(" ", " | ")),
        row(4, f"{generate_text(100, 5003)} {BENCHMARK_ITEM}"),
        row(5, secret_text, source=None),
        row(None, generate_text(150, 5004)),
    ]
    docs_df = documents(spark, input_rows, DOCUMENT_SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, made_up))
        assert docs_df.drop("epoch", "n_words").columns == columns
        stage_outputs.append(collect(docs_df))
    id_counts = [Counter(doc["doc_id"] for doc in rows) for rows in stage_outputs]
    expected_ids = [[1, 1, 2, 4, 5, None], [1, 4, 5, None], [1, 5, None], [1, 5, None]]
    assert id_counts[:4] == list(map(Counter, expected_ids))
    assert {doc["text"] for doc in stage_outputs[2]} - {
        doc["text"] for doc in stage_outputs[3]
    } == {secret_text}
    assert all(
        HEX_TOKEN not in doc["text"] and doc["n_chars"] == len(doc["text"])
        for doc in stage_outputs[4]
    )
    words_per_source = Counter(
        doc["source"] for doc in stage_outputs[4] for _ in split_words(doc["text"])
    )
    assert words_per_source == {"web": 150, None: 301}


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stage_handles_null_empty_long_and_duplicate_texts(spark, made_up, stage):
    name, stage_fn = stage
    rows = [row(None, text, source=None) for text in EDGE_CASE_TEXTS * 2]
    result = collect(stage_fn(spark, documents(spark, rows, DOCUMENT_SCHEMA), made_up))
    text_counts = Counter(doc["text"] for doc in result)
    texts_with_words = [text for text in EDGE_CASE_TEXTS if split_words(text)]
    if name == "quality_classifier":
        assert set(text_counts.values()) <= {2} and text_counts[None] == text_counts[""]
    elif name == "simhash_near_dedup":
        assert (
            set(texts_with_words) < set(text_counts)
            and len(result) == len(texts_with_words) + 1
        )
    else:
        assert text_counts == Counter(
            2 * (texts_with_words if name == "source_mixing" else EDGE_CASE_TEXTS)
        )
