import pytest

from meterlake.llm.stages import run_pending_stages, compute_stage_counts
from tests.llm.test_corpus import row, write_corpus
from tests.rows import collect_sorted_tuples


@pytest.fixture
def corpus(tmp_path) -> str:
    docs = [row(1, "a b c"), row(2, None), row(3, "d e"), row(4, "f")]
    return write_corpus(tmp_path / "data", docs, [], [], [])


def make_filter_stage(name: str, condition: str, calls: list[str]) -> tuple:
    def stage(spark, docs, data_dir):
        calls.append(name)
        return docs.filter(condition)

    return name, stage


def test_run_resumes_from_stage_whose_write_failed(spark, corpus, tmp_path):
    calls, output_dir = [], str(tmp_path / "out [1]")
    first = make_filter_stage("first", "doc_id > 1", calls)
    failing = make_filter_stage(
        "second", "assert_true(doc_id < 4, 'lost') IS NULL", calls
    )
    with pytest.raises(Exception, match="lost"):
        run_pending_stages(spark, [first, failing], corpus, output_dir)
    stages = [
        first,
        make_filter_stage("second", "doc_id < 4", calls),
        make_filter_stage("third", "false", calls),
    ]
    output_paths = run_pending_stages(spark, stages, corpus, output_dir)
    assert run_pending_stages(spark, stages, corpus, output_dir) == output_paths
    assert calls == ["first", "second", "second", "third"]
    assert collect_sorted_tuples(compute_stage_counts(spark, corpus, output_paths)) == [
        (0, "input", 4, 6),
        (1, "first", 3, 3),
        (2, "second", 2, 2),
        (3, "third", 0, 0),
    ]


def test_stage_output_is_not_reused_for_different_input(spark, corpus, tmp_path):
    calls, output_dir = [], str(tmp_path / "out")
    inserted = make_filter_stage("inserted", "doc_id = 1", calls)
    last = make_filter_stage("last", "true", calls)
    other_corpus = write_corpus(tmp_path / "other", [row(9, "z")], [], [], [])
    runs = [([last], corpus), ([inserted, last], corpus), ([last], other_corpus)]
    output_paths = [run_pending_stages(spark, *run, output_dir)["last"] for run in runs]
    actual = [
        collect_sorted_tuples(spark.read.parquet(path), "doc_id")
        for path in output_paths
    ]
    assert actual == [[(1,), (2,), (3,), (4,)], [(1,)], [(9,)]]
