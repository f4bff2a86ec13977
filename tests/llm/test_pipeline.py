"""Tests for the end-to-end pipeline on injected test cases, and for every query on empty tables."""

import zlib

import pytest

import corpus_pipeline
from matchlake.llm import queries
from matchlake.sources.scratch import materialize
from tests.llm.support import (
    assert_extras_untouched,
    documents,
    insulting,
    junk,
    edge_case_rows,
    prose,
    encode_with_end_token,
    write_corpus,
)
from tests.support import values

ITEM = prose("item", 30)
PASSAGE = prose("passage", 51)
ORIGINAL = prose("near", 3000)
CLEAN_DOCS = {n: prose(n, 80) for n in range(400) if n % 5}
TOXIC_DOCS = {n: insulting(n, 80) for n in range(0, 420, 5)}
INJECTED_DOCS = {
    500: ORIGINAL,
    501: ORIGINAL,
    502: f"{ORIGINAL} and more",
    510: f"{prose(510, 90)}1{PASSAGE}1",
    511: f"{prose(511, 90)}2{PASSAGE}2",
    520: f"{prose(520, 90)} {ITEM}",
}
LABELS = [(n, 1, int(n in TOXIC_DOCS)) for n in range(400)]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rows = list((CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items())
    corpus_dir = tmp_path_factory.mktemp("planted")
    return write_corpus(
        corpus_dir, documents=rows, labels=LABELS, benchmark=[(1, ITEM)]
    )


def test_each_stage_removes_only_targeted_content(spark, planted_dir):
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    docs = documents(spark, list(texts.items()))
    deduplicated_texts = {510: f"{prose(510, 90)}11", 511: f"{prose(511, 90)}22"}
    expected_changes = [
        (TOXIC_DOCS, {}),
        ((501, 502), {}),
        ((), deduplicated_texts),
        ((520,), {}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        input_docs = docs
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_docs.dtypes, name
        assert values(docs, "doc_id", "text") == sorted(texts.items()), name
    assert docs.filter("n_chars != length(text)").isEmpty()

    token_counts_df = (
        corpus_pipeline.run(spark, planted_dir).groupBy("doc_id").sum("length")
    )
    assert values(token_counts_df) == sorted(
        (n, len(encode_with_end_token(text, 0))) for n, text in texts.items()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, planted_dir, name, stage
):
    docs = documents(spark, edge_case_rows(), clashing=True)
    result_df = stage(spark, docs, planted_dir)
    assert result_df.dtypes == docs.dtypes
    assert_extras_untouched(rows := result_df.collect())
    n_dropped = {"simhash_near_dedup": 5, "suffix_array_dedup": 5}.get(name, 0)
    assert len(rows) == len(edge_case_rows()) - n_dropped


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 5, 0), (queries.toxicity_scores, 3, 1)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, query, folds, fold
):
    rows = [(n, junk(n, 50) if n % 3 == 0 else prose(n, 50)) for n in range(90)]

    def compute_scores(flip):
        flip_mask = [flip and zlib.crc32(b"%d" % n) % folds == fold for n in range(90)]
        labels = [(n, *[int((n % 3 == 0) ^ flip_mask[n])] * 2) for n in range(90)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("labels"), documents=rows, labels=labels
        )
        return values(query(spark, corpus_dir))

    assert compute_scores(flip=False) == compute_scores(flip=True)


@pytest.mark.parametrize(
    "query",
    [
        queries.main_texts,
        queries.repeated_spans,
        queries.packed_pieces,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.simhash_groups,
        queries.token_records,
        queries.licence_scan,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
