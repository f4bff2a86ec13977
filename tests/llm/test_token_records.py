"""Tests for token records: lossless round trips and the binary format against a reference."""

import os
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from matchlake.llm import queries
from matchlake.llm.tasks.record_frames import crc32c
from matchlake.llm.tasks.text import TextBatch
from matchlake.llm.tasks.token_ids import Encoder
from matchlake.llm.token_records import TokenRecords
from matchlake.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    edge_case_rows,
    plain_tokenizer,
    prose,
    read_rows,
    encode_with_end_token,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ9 .,!'s\n\t\r$<é日🙂\xa0\u2003\u3000\x85\x1c\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


@cache
def encoder_by_word():
    return Encoder(plain_tokenizer().to_str(), 7, by_word=True, special_as_text=False)


def slow_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def compute_masked_crc(data):
    checksum = slow_crc32c(data)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
    )


def unpack_token_ids(packed_ids):
    return tuple(np.frombuffer(packed_ids, "<u4").tolist())


@pytest.fixture
def written(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 30)) for doc_id in range(40, 0, -1)]
    records = TokenRecords(spark, str(tmp_path))
    records.write(documents(spark, rows), Vocabulary(end_id=2))
    return records, sorted(rows), sorted((tmp_path / "records").iterdir())


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = encoder_by_word()(TextBatch.of(pa.array(texts)))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [encode_with_end_token(text, 7) for text in texts]


def test_per_word_encoding_matches_reference_for_low_code_points():
    text = "".join(f" a{chr(code_point)}b" for code_point in range(0x900))
    assert encoder_by_word()(TextBatch.of(pa.array([text])))[
        0
    ].tolist() == encode_with_end_token(text, 7)


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=700), min_size=1, max_size=5))
def test_crc32c_matches_bitwise_reference(messages):
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(slow_crc32c, messages),
    ]


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    records = TokenRecords(spark, str(tmp_path))
    records.write(
        documents(spark, edge_case_rows(), clashing=True),
        Vocabulary(end_id=2),
        file_bytes=1,
    )
    actual = records.read().orderBy("start").collect()
    expected = Counter(
        (doc_id, tuple(encode_with_end_token(text, 2)))
        for doc_id, text in edge_case_rows()
    )
    assert (
        Counter((row.doc_id, unpack_token_ids(row.ids)) for row in actual) == expected
    )
    non_null_ids = sorted(
        doc_id for doc_id, _ in edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(list((tmp_path / "records").iterdir())) > 1


def test_files_contain_only_framed_records(written):
    _, rows, files = written

    def serialize_record(doc_id, text):
        ids = encode_with_end_token(text, 2)
        payload = struct.pack(f"<q?B{len(ids)}H", doc_id, True, 2, *ids)
        length = struct.pack("<Q", len(payload))
        return (
            length + compute_masked_crc(length) + payload + compute_masked_crc(payload)
        )

    assert b"".join(file.read_bytes() for file in files) == b"".join(
        serialize_record(*row) for row in rows
    )


def test_shuffled_reads_are_deterministic_permutations(written):
    records = written[0]
    first, same_seed, other_seed = (
        records.read_shuffled(seed, 2).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert sorted(first) == sorted(other_seed) == records.read().collect()


def test_corrupt_record_fails_only_reads_that_include_it(written):
    records, _, files = written
    # Simulate corruption by flipping one bit in the first record's token IDs.
    data = bytearray(files[0].read_bytes())
    data[30] ^= 1
    files[0].write_bytes(data)
    assert len(records.read(records.index().filter("doc_id > 1")).collect()) == 39
    with pytest.raises(PythonException, match="damaged record at byte 0"):
        records.read().collect()


def test_write_does_not_overwrite_existing_output(spark, written):
    with pytest.raises(FileExistsError):
        written[0].write(documents(spark, []), Vocabulary(end_id=2))


def test_supports_custom_tokenizer_and_ids_above_uint16(spark, tmp_path):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = prose(1, 50)
    records = TokenRecords(spark, str(tmp_path))
    records.write(documents(spark, [(1, text), (2, None)]), Vocabulary(70_000, path))
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert [unpack_token_ids(row.ids) for row in records.read().collect()] == [
        (*expected, 70_000),
        (70_000,),
    ]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        ids = np.array(encode_with_end_token(text, 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_records(spark, sample_dir).collect()))
        == expected
    )
