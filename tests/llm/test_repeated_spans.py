"""Tests for suffix-array deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.repeated_spans import (
    ShardingConfig,
    cut_repeated_spans,
    with_repeated_spans,
)
from matchlake.llm.tasks.suffix_array import (
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from tests.llm.support import (
    assert_extras_untouched,
    documents,
    edge_case_rows,
    prose,
    read_rows,
)

TINY_SHARDS = ShardingConfig(section_windows=150, shard_bytes=400, lane_places=3)
SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x01a\xff"), min_size=8, max_size=150
).map(bytes)


def compute_reference_spans(texts, window_size):
    """Return the repeated byte spans of each distinct text."""
    encoded_texts = [(text or "").encode() for text in texts]

    def iter_windows(data):
        return (
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        )

    counts = Counter(
        hash(window) for data in encoded_texts for window in iter_windows(data)
    )
    spans = {}
    for text, data in zip(texts, encoded_texts):
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(iter_windows(data)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + window_size] = b"x" * window_size
        spans[text] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def assert_matches_reference(spark, rows, window_size, sharding):
    expected = compute_reference_spans([text for _, text in rows], window_size)
    actual = with_repeated_spans(
        documents(spark, rows, clashing=True), window_size, sharding
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert list(map(tuple, row.repeated_spans)) == expected[row.text]
    assert_extras_untouched(actual)


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 200))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 5))
def test_merge_sorted_finds_all_duplicates_across_runs(text, n_runs):
    text = text.replace(b"\x01", b"\x00")
    runs = [
        sorted(
            {
                text[start : start + 3]: start
                for start in range(run_id, len(text) - 2, n_runs)
            }.items()
        )
        for run_id in range(n_runs)
    ]
    positions = np.array([start for run in runs for _, start in run])
    run_ids = np.repeat(np.arange(n_runs), list(map(len, runs)))
    data = np.frombuffer(text, np.uint8)
    merged, repeated = merge_sorted(data, 3, positions, np.zeros_like(run_ids), run_ids)
    counts = Counter(substring for run in runs for substring, _ in run)
    assert [text[start : start + 3] for start in merged] == sorted(counts)
    assert set(repeated) == {
        start for start in positions if counts[text[start : start + 3]] > 1
    }


@pytest.mark.parametrize("sharding", [ShardingConfig(), TINY_SHARDS])
def test_finds_overlapping_excerpts_within_and_across_shards(spark, sharding):
    rng = random.Random(1)
    source = prose("source", 200)

    def join_random_excerpts(seed):
        starts = rng.sample(range(len(source)), 3)
        return prose(seed, 4).join(
            source[start : start + rng.randint(20, 200)] for start in starts
        )

    texts = [
        *map(join_random_excerpts, range(40)),
        "ab" * 200,
        "q" * 31,
        "r" * 32,
        "\x00" * 40,
        "\x00" * 30,
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 31, sharding)


def test_finds_passage_shared_by_all_documents_when_hot_keys_are_split(spark):
    passage = prose("hot", 90)
    excerpts = (passage[n % 7 : 395 + n % 90] for n in range(300))
    rows = [
        (n, prose(n, 60) + text + prose(n + 1000, 60))
        for n, text in enumerate(excerpts)
    ]
    assert_matches_reference(
        spark, rows, 400, ShardingConfig(shard_bytes=2000, lane_places=100)
    )


def test_spans_match_reference_on_edge_cases(spark):
    assert_matches_reference(spark, edge_case_rows(), 400, ShardingConfig())


def test_matches_do_not_cross_document_boundaries(spark):
    text = prose("halves", 80)[:300]
    rows = [(1, text), (2, text[:150]), (3, text[150:])]
    actual = with_repeated_spans(documents(spark, rows), 200).collect()
    assert [row.repeated_spans for row in actual] == [[], [], []]


def test_span_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    shared = prose("shared", 20)
    # In UTF-8, "é" and "ȩ" share their last byte, and "ü" and "ö" share their first byte.
    rows = [
        (1, f"1é{shared}ü"),
        (2, f"2ȩ{shared}ö"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    actual = cut_repeated_spans(documents(spark, rows, clashing=True), 50).collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: "1éü",
        2: "2ȩö",
        4: None,
        5: "",
        6: "own",
    }
    assert_extras_untouched(actual)


def test_query_returns_digest_of_deduplicated_text_on_sample(spark, sample_dir):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    spans = compute_reference_spans(list(texts.values()), 400)

    def build_expected_row(doc_id, text):
        remaining = bytearray(text.encode())
        for start, end in reversed(spans[text]):
            del remaining[start:end]
        n_bytes = len(text.encode())
        return (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans[text]),
            hashlib.sha256(remaining).hexdigest(),
        )

    actual = queries.repeated_spans(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        build_expected_row(*item) for item in texts.items()
    )
