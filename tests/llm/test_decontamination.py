"""Tests for benchmark decontamination against a brute-force word n-gram lookup."""

import hashlib
import re
from collections import Counter, defaultdict
from unittest import mock

import pyarrow as pa
import pytest

from matchlake.llm import queries
from matchlake.llm.decontamination import (
    BLOCK_BYTES,
    cut_contaminated_spans,
    drop_contaminated,
    with_contamination,
)
from matchlake.llm.tasks.ngram_set import NgramSet
from matchlake.llm.tasks.text import TextBatch
from tests.llm.support import (
    assert_extras_untouched,
    documents,
    make_df,
    edge_case_rows,
    prose,
    read_rows,
)

QUESTION = "Which river runs through the old town of Tersun and into the lake?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Vodor_Plau"),
    (3, None),
    (4, "?!"),
    (5, prose("copy", 40)),
    (None, "one"),
]
CONTAMINATED_DOCS = [
    (1, f"Intro. {QUESTION.upper().replace(' ', ' -\n')} Outro"),
    (2, "which river runs through the old town of tersun"),
    (3, "vodor, plau; VODOR plau and vodorplau"),
    (4, "vodor"),
    (5, "plau"),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_reference_scanner(items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            ids_by_ngram[tuple(item_words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, ids_by_ngram))

    def scan(text):
        doc_words = words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if (ngram := tuple(doc_words[start : start + size])) in ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ids_by_ngram[ngram]
        return len(doc_words), len(hit_positions), sorted(map(str, item_ids - {None}))

    return scan


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100])
def test_contamination_matches_reference_with_single_or_multiple_broadcasts(
    spark, block_bytes
):
    rows = CONTAMINATED_DOCS + edge_case_rows()
    scan = build_reference_scanner(BENCHMARK_ITEMS)
    docs = documents(spark, rows, clashing=True)
    benchmark = make_df(spark, "benchmark", BENCHMARK_ITEMS)
    actual = with_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (row.n_words, row.n_hit, row.hit_items) == scan(row.text)
    assert [row.hit_items for row in actual if row.doc_id == 1] == [["10", "9"]]
    assert_extras_untouched(actual)


def test_hash_collisions_do_not_cause_false_positives():
    item_ids = pa.array([str(item_id) for item_id, _ in BENCHMARK_ITEMS[:-1]])
    with mock.patch("matchlake.llm.tasks.text.scramble", lambda values: values & 1):
        ngrams = NgramSet.of(
            item_ids, pa.array([text for _, text in BENCHMARK_ITEMS[:-1]]), 10
        )
        actual = ngrams.scan(
            TextBatch.of(pa.array([text for _, text in CONTAMINATED_DOCS]))
        ).to_pylist()
    assert [sorted(row["items"]) for row in actual] == [["10", "9"], [], ["2"], [], []]


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(spark, [*CONTAMINATED_DOCS, (6, None)], clashing=True)
    benchmark = make_df(spark, "benchmark", BENCHMARK_ITEMS)
    filtered_df = drop_contaminated(docs, benchmark)
    redacted_df = cut_contaminated_spans(docs, benchmark)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 4, 5, 6]
    updated_texts = {1: "Intro. ? Outro", 3: ";  and vodorplau", 6: None}
    assert {row.doc_id: row.text for row in redacted_df.collect()} == dict(
        CONTAMINATED_DOCS
    ) | updated_texts


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, CONTAMINATED_DOCS), make_df(spark, "benchmark", [])
        ).count()
        == 5
    )


def test_query_matches_reference_on_sample(spark, sample_dir):
    scan = build_reference_scanner(
        read_rows(sample_dir, "benchmark", "item_id", "text")
    )

    def build_expected_row(doc_id, text):
        n_words, n_hit, item_ids = scan(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        return doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0

    actual = sorted(
        map(tuple, queries.benchmark_contamination(spark, sample_dir).collect())
    )
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert actual == sorted(build_expected_row(*row) for row in rows)
    assert any(row[-1] for row in actual)
