"""Tests for rule statistics against naive counts, and the isolation forest on held-out documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.quality_rules import DEFAULT_THRESHOLD, QualityRules
from matchlake.llm.statistics import with_statistics
from matchlake.llm.tasks.isolation_forest import IsolationForest
from matchlake.llm.tasks.text import TextBatch
from matchlake.llm.tasks.text_statistics import count
from tests.llm.support import (
    assert_extras_untouched,
    documents,
    make_df,
    junk,
    edge_case_rows,
    prose,
    read_rows,
)

TEXT_FRAGMENTS = [
    "a ",
    "a a a a a ",
    "b a ",
    "é#",
    "|",
    "\n",
    "\r\n",
    " ",
    "\x1f",
    "\xa0",
    "🙂\n",
]
NOISY_TEXTS = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
    "".join
)


def compute_reference_metrics(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


def fit_and_apply_rules(spark, labels):
    rows = [
        (n, (junk if n % 5 == 0 else prose)(n, 60 + n % 200)) for n in range(600)
    ] + edge_case_rows()
    stats_df = with_statistics(documents(spark, rows, clashing=True))
    rules = QualityRules.fit(stats_df, make_df(spark, "labels", labels, clashing=True))
    actual = rules.judge(stats_df).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert_extras_untouched(actual)
    return rules, actual


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(NOISY_TEXTS, min_size=1, max_size=4))
def test_counts_match_reference_and_respect_document_boundaries(texts):
    counts = count(TextBatch.of(pa.array(texts * 2, pa.string())))
    for index, text in enumerate(texts * 2):
        expected = compute_reference_metrics(text)
        assert {name: counts[name][index] for name in expected} == expected


def test_anomaly_score_increases_with_distance_from_centre():
    forest = IsolationForest.fit(
        np.random.default_rng(0).normal(size=(2000, 2)), 100, 256
    )
    centre, tail, outlier, extreme_outlier = forest.scores(
        np.array([[0, 0], [2.5, 0], [6, 0], [60, 0]])
    )
    assert centre < 0.5 < tail < outlier < extreme_outlier


def test_fitted_threshold_generalizes_to_unlabelled_and_edge_case_rows(spark):
    _, actual = fit_and_apply_rules(
        spark, [(n, int(n % 5 > 0)) for n in range(300)] + [(None, 0), (301, None)]
    )
    for row in actual:
        assert {
            name: row[name] for name in compute_reference_metrics("")
        } == compute_reference_metrics(row.text)
        assert not (row.base_failed and row.kept)
        if row.doc_id in range(300, 600):
            assert row.kept == (row.doc_id % 5 > 0)
    assert all(row.base_failed for row in actual if not row.text)


def test_uses_default_threshold_and_keeps_prose_without_labels(spark):
    rules, actual = fit_and_apply_rules(spark, [])
    assert rules.threshold == DEFAULT_THRESHOLD
    assert all(
        row.kept for row in actual if row.doc_id in range(600) and row.doc_id % 5
    )


def test_query_matches_reference_and_labels_on_sample(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (
            list(row[1:6])
            == list(compute_reference_metrics(texts[row.doc_id]).values())[:5]
        )
        assert row.base_failed == (
            row.n_words < 20 or row.n_repeat_words * 10 > row.n_words * 3
        )
    forest_predictions = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == labels[row.doc_id] for row in forest_predictions]) > 0.99
    )
