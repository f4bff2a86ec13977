"""TFRecord framing: length, length checksum, payload, payload checksum.

Integers are little-endian. Checksums are CRC-32C, masked so that a payload can itself contain
framed records.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from matchlake.llm.tasks.arrays import sizes_to_offsets, parent_indices

_PAYLOAD_SLICE = slice(struct.calcsize("<QI"), -struct.calcsize("<I"))
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_BLOCK_BITS = 4
_BLOCK_BYTES = 4 << _BLOCK_BITS
# This prefix advances the CRC register from zero to the standard initial value, 0xFFFFFFFF.
_CRC_INIT_PREFIX = bytes.fromhex("54641f64")


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    fields = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return list(map(b"".join, fields))


def unframe_records(records: Sequence[bytes]) -> list[bytes | None]:
    """Return each record's payload, or ``None`` if its length or either checksum is invalid."""
    payloads = [record[_PAYLOAD_SLICE] for record in records]
    comparisons = zip(payloads, frame_records(payloads), records)
    return [
        payload if expected == record else None
        for payload, expected, record in comparisons
    ]


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A zero-initialized CRC is linear and ignores leading zeros, so the computation is vectorized
    over all blocks of all messages. Each block's CRC is then advanced past the remaining blocks
    of its message, and the results are combined with XOR.
    """
    padded = [
        bytes(-(len(_CRC_INIT_PREFIX) + len(m)) % _BLOCK_BYTES) + _CRC_INIT_PREFIX + m
        for m in messages
    ]
    block_offsets = sizes_to_offsets(
        np.array([len(message) // _BLOCK_BYTES for message in padded], np.int64)
    )
    block_crcs = np.zeros(block_offsets[-1], np.uint32)
    for word in np.frombuffer(b"".join(padded), "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        block_crcs = _advance_crc(_ADVANCE_TABLES[0], block_crcs ^ word)
    remaining_blocks = (
        block_offsets[parent_indices(block_offsets) + 1]
        - 1
        - np.arange(len(block_crcs))
    )
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        to_advance = np.flatnonzero(remaining_blocks >> bit & 1)
        block_crcs[to_advance] = _advance_crc(
            _ADVANCE_TABLES[_BLOCK_BITS + bit], block_crcs[to_advance]
        )
    return ~np.bitwise_xor.reduceat(block_crcs, block_offsets[:-1])


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    masked = (checksums >> 15 | checksums << 17) + _MASK_DELTA
    return [struct.pack("<I", checksum) for checksum in masked.tolist()]


def _advance_crc(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    low = table[0].take(registers & 0xFF) ^ table[1].take(registers >> 8 & 0xFF)
    return low ^ table[2].take(registers >> 16 & 0xFF) ^ table[3].take(registers >> 24)


def _build_advance_tables() -> list[np.ndarray]:
    """Build per-byte lookup tables, where table ``k`` advances a CRC by ``4 << k`` zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(32):
        table = table >> 1 ^ _POLYNOMIAL * (table & 1)
    tables = [table]
    for _ in range(31):
        tables.append(_advance_crc(tables[-1], tables[-1]))
    return tables


_ADVANCE_TABLES = _build_advance_tables()
