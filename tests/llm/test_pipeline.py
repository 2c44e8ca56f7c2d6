"""Tests for the pipeline stages, using the sample corpus plus synthetic stage-specific and edge-case rows."""

import pytest

import corpus_pipeline
from doublebill.llm import jobs
from doublebill.scratch import materialize
from tests.llm.support import make_docs_df, generate_text, sample_rows
from tests.support import assert_rows_equal, data_folder


@pytest.fixture(scope="module")
def data_dir(spark):
    """Yield the sample data directory, training its toxicity model once for all tests in this module."""
    model = jobs.toxicity_model(spark, data_folder("sf0.01"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "toxicity_model", lambda *_: model)
        yield data_folder("sf0.01")


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 4000)
    benchmark_text = sample_rows("benchmark")[0]["text"]
    expected_texts = {
        None: generate_text(3, 30),
        1: None,
        2: "",
        3: f"{generate_text(4, 9)} idiot {generate_text(5, 9)} moron {generate_text(6, 9)} loser",
        4: f"{generate_text(7, 20)}\n{passage}",
        5: f"{passage}\n{generate_text(8, 20)}",
        6: long_text,
        7: f"{long_text} again",
        8: f"{generate_text(9, 500)} {benchmark_text} {generate_text(10, 500)}",
    }
    changes_by_stage = [{3: ...}, {5: generate_text(8, 20)}, {2: ..., 7: ...}, {8: ...}]
    rows = [(*row, None, None, None) for row in expected_texts.items()]
    docs_df = make_docs_df(spark, rows, ", lang string, source string, n_chars long")
    expected_dtypes = docs_df.dtypes
    for (_, stage), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        expected_texts = {
            doc_id: text
            for doc_id, text in (expected_texts | changes).items()
            if text is not ...
        }
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(docs_df.select("doc_id", "text"), expected_texts.items())
    assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    } == expected_texts.keys()


def test_handles_duplicates_and_long_text_without_n_chars_column(spark, data_dir):
    short_doc = (1, generate_text(1, 60))
    long_doc = (2, generate_text(2, 100_000))
    docs_df = make_docs_df(spark, [short_doc, short_doc, long_doc])
    expected_dtypes = docs_df.dtypes
    for (_, stage), expected_copies in zip(corpus_pipeline.STAGES, [2, 2, 1, 1]):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text"), [short_doc] * expected_copies + [long_doc]
        )


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_df = jobs.read_corpus_table(spark, data_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_packs_most_documents_and_filters_toxic_and_duplicate_docs(
    spark, data_dir
):
    text_by_doc_id = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    toxic_ids = {row["doc_id"] for row in sample_rows("labels") if row["toxic"]}
    assert len(packed_ids) > 0.7 * len(text_by_doc_id)
    assert len(packed_ids & toxic_ids) < 0.15 * len(toxic_ids)
    # One of the duplicates emptied by line deduplication is retained as an empty document.
    assert len({text_by_doc_id[doc_id] for doc_id in packed_ids}) >= len(packed_ids) - 1
