"""Tokenize documents and split their token ids into pieces for sequence packing."""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from matchlake.llm.tasks.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    rechunk,
)
from matchlake.llm.tasks.text import TextBatch

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_CACHE_BYTES = 96 << 20
_ENTRY_OVERHEAD = 130


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_ALPHANUMERIC = (ascii_letters + digits).encode()
# UTF-8 lead bytes of non-ASCII characters, excluding those that can start a whitespace character.
_SAFE_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_ENDS_WORD = _byte_class(_ALPHANUMERIC)
_STARTS_WORD = _byte_class(_ALPHANUMERIC + _SAFE_LEAD_BYTES)
_VISIBLE = _byte_class(_ALPHANUMERIC + punctuation.encode())
_SEPARATORS = _byte_class(b" \n")
_BOUNDARY_PUNCTUATION = _byte_class(b".,:;!?#$%&*")
# Only match letters of up to two UTF-8 bytes, which are stable across recent Unicode versions.
_SINGLE_WORD_PATTERN = re.compile(
    f" ?[{''.join(filter(str.isalpha, map(chr, range(0x800))))}]+"
)
# Byte-level models map printable bytes to themselves and the rest to code points from U+0100 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class Encoder:
    """Encodes texts using a ``tokenizers`` JSON definition and appends ``end_id`` to each.

    With ``by_word``, texts are split at boundaries that no byte-level token can span, and each
    distinct segment is encoded once and cached. This produces the same ids several times faster.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, by_word: bool, special_as_text: bool
    ) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._model = self._tokenizer.model
        self._end_id = end_id
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        is_boundary = (
            _find_word_boundaries(texts)
            if self._by_word
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.bounds] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(texts.data, segment_offsets).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        data, offsets = TextBatch.of(
            self._encode(distinct_segments).take(segments.indices)
        )
        offsets = offsets[np.searchsorted(segment_offsets, texts.bounds)] // 4
        token_ids = np.insert(data.view(np.uint32), offsets[1:], self._end_id)
        return token_ids, offsets + np.arange(len(offsets))

    def _encode(self, segments: list[bytes]) -> pa.BinaryArray:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        token_buffers = list(map(self._known.get, segments))
        for i in [i for i, cached in enumerate(token_buffers) if cached is None]:
            segment = segments[i]
            token_buffers[i] = self._known[segment] = array(
                "I", self._ids_of(segment)
            ).tobytes()
            self._known_bytes += len(segment) + len(token_buffers[i]) + _ENTRY_OVERHEAD
        return pa.array(token_buffers, pa.binary())

    def _ids_of(self, segment: bytes) -> list[int]:
        """Tokenize a segment, skipping pre-tokenization if it is known to be a single word."""
        text = segment.decode(errors="replace")
        if self._by_word and _SINGLE_WORD_PATTERN.fullmatch(text):
            symbols = codecs.charmap_decode(segment, "strict", _BYTE_SYMBOLS)[0]
            return [token.id for token in self._model.tokenize(symbols)]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def encode_and_split(
    encoder: Encoder, max_length: int, docs: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document into pieces of ``max_length`` ids; only the first may be shorter."""
    for batch in rechunk(docs, "text"):
        token_ids, token_offsets = encoder(TextBatch.of(batch["text"]))
        token_counts = np.diff(token_offsets)
        piece_offsets = sizes_to_offsets(-(-token_counts // max_length))
        rows = parent_indices(piece_offsets)
        piece_indices = np.arange(len(rows))
        ends = (
            token_counts[rows]
            - (piece_offsets[rows + 1] - 1 - piece_indices) * max_length
        )
        starts = np.maximum(ends - max_length, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": (piece_indices - piece_offsets[rows]).astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": to_binary_array(
                    token_ids.astype("<u4").view(np.uint8),
                    4 * sizes_to_offsets(ends - starts),
                ),
            }
        )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Flag positions where the byte-level pre-tokenizer always splits, regardless of wider context."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    starts_word = np.append(texts.flags(_STARTS_WORD), False)
    starts_word[texts.bounds] = False
    is_boundary[:-1] = (texts.data == ord(" ")) & starts_word[1:]
    is_boundary[1:-1] |= texts.flags(_VISIBLE)[:-1] & texts.flags(_SEPARATORS)[1:]
    is_boundary[1:-1] |= (
        texts.flags(_ENDS_WORD)[:-1] & texts.flags(_BOUNDARY_PUNCTUATION)[1:]
    )
    return is_boundary
