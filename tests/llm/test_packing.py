"""Tests for sequence packing: plans against length histograms, sequences against source token IDs."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
)
from matchlake.llm.packing_plan import (
    best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from matchlake.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    edge_case_rows,
    read_rows,
    encode_with_end_token,
)


def build_length_histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def compute_expected_chunks(rows, capacity):
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = np.array(encode_with_end_token(text, 0), "<u4")
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            chunks[
                doc_id,
                chunk_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    return chunks


def assert_packed(packed_rows, input_rows, capacity):
    """Assert that all chunks are packed contiguously within capacity; return the sequence count."""
    chunks = Counter(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in packed_rows
    )
    assert chunks == compute_expected_chunks(input_rows, capacity)
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, database=None, max_examples=50)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**11)))
def test_plan_assigns_every_chunk_exactly_once(counts):
    planned_counts = Counter()
    for pattern, n_sequences in plan_sequences(
        build_length_histogram(counts, 24)
    ).items():
        assert 0 < sum(length * n_chunks for length, n_chunks in pattern) <= 24
        for length, n_chunks in pattern:
            planned_counts[length] += n_chunks * n_sequences
    assert planned_counts == Counter(counts)


def test_least_squares_finds_optimal_pattern_missed_by_best_fit():
    histogram = build_length_histogram({44: 600, 31: 600, 25: 600}, 100)
    patterns = enumerate_full_patterns(histogram)
    assert patterns.tolist() == [[44, 31, 25]]
    assert fit_pattern_counts(patterns, histogram) == pytest.approx([600])
    assert (
        plan_sequences(histogram).total()
        == 600
        < best_fit_decreasing(histogram).total()
    )


def test_large_corpus_packs_close_to_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1.1, 1_000_000).astype(int) % 2048 + 1
    )
    plan = plan_sequences(np.bincount(lengths, minlength=2049) * 1000)
    assert plan.total() <= 1.001 * lengths.sum() * 1000 / 2048


def test_assembles_sequences_with_edge_cases_and_skewed_lengths(spark):
    rows = [*edge_case_rows(), *((doc_id, "same length") for doc_id in range(300))]
    packed_df = pack_documents(
        documents(spark, rows, clashing=True), Vocabulary(end_id=0), 512
    )
    actual = packed_df.collect()
    assert_packed(actual, rows, 512)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in actual:
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences.values())


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="fits no sequence"):
        assign_to_sequences(
            spark.createDataFrame([(1, 0, 9)], "doc_id int, piece int, length int"), 8
        )


def test_query_packs_sample_close_to_lower_bound(spark, sample_dir):
    actual = queries.packed_pieces(spark, sample_dir).collect()
    n_sequences = assert_packed(
        actual, read_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert n_sequences <= sum(row.length for row in actual) / 2048 + 2
