"""Build per-shard suffix arrays and longest common prefix (LCP) arrays, and merge sorted runs."""

from __future__ import annotations

import numpy as np

from matchlake.llm.tasks.arrays import flag_run_starts

# Two ranks and a position must fit into one 64-bit sort key.
MAX_BYTES = (1 << 21) - 1


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling as in Larsson and Sadakane, "Faster suffix sorting" (2007). Each pass
    sorts only the groups that are still tied, by the rank of the suffix that follows their known
    common prefix, which doubles the sorted prefix length.
    """
    size = len(data)
    bits = np.uint64(MAX_BYTES.bit_length())
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint32)
    slots = suffixes = np.arange(size)
    prefix_length = 5
    keys = _uint64_prefixes(data)[:size] >> np.uint64(64 - 8 * prefix_length)
    while True:
        packed = np.sort(keys << bits | suffixes.view(np.uint64))
        suffixes = (packed & np.uint64(MAX_BYTES)).view(np.int64)
        suffix_array[slots] = suffixes
        is_group_start = flag_run_starts(packed >> bits)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        if prefix_length >= depth or not is_tied.any():
            return suffix_array
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        next_ranks = ranks.take(suffixes + prefix_length, mode="clip")
        keys = ranks[suffixes].astype(np.uint64) << bits | next_ranks
        prefix_length *= 2


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, capped at ``depth``.

    As in Kasai et al. (2001), suffixes are visited in text order. When a suffix and its predecessor
    both advance past one matching byte, their LCP decreases by exactly one. Only the last suffix
    of each such chain needs a direct comparison, which is vectorized across all chains.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array[:-1])
    continues_chain = (np.diff(predecessors) == 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    chain_ends = np.append(np.flatnonzero(~continues_chain), size - 1)
    match_ends = chain_ends + _common_prefix_lengths(
        data, chain_ends, predecessors[chain_ends], depth
    )
    lcp = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(size)
    return np.minimum(lcp, depth)[suffix_array]


def merge_sorted(
    data: np.ndarray,
    depth: int,
    positions: np.ndarray,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs pairwise, using binary search, until one run remains.

    Each run lists distinct strings ``data[position:position + depth]`` in ascending order. Inputs
    must be sorted by ``group_ids`` and ``run_ids``, with run ids starting at 0 in each group.
    Returns the merged, deduplicated positions and the positions of all duplicated strings.
    """
    strings = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
    is_duplicate = np.zeros(len(data), bool)
    while run_ids.any():
        run_keys = group_ids << 32 | run_ids
        is_odd_run = run_ids % 2 == 1
        left_indices = np.flatnonzero(~is_odd_run)
        right_indices = np.flatnonzero(is_odd_run)
        left_positions = positions[left_indices]
        right_strings = strings[positions[right_indices]]
        low = np.searchsorted(
            run_keys[left_indices], run_keys[right_indices] - 1, "left"
        )
        run_ends = np.searchsorted(
            run_keys[left_indices], run_keys[right_indices] - 1, "right"
        )
        high = run_ends
        while (is_active := low < high).any():
            middle = np.minimum((low + high) // 2, run_ends - 1)
            is_less = strings[left_positions[middle]] < right_strings
            low = np.where(is_active & is_less, middle + 1, low)
            high = np.where(is_active & ~is_less, middle, high)
        candidates = left_positions[np.minimum(low, run_ends - 1)]
        is_equal = strings[candidates] == right_strings
        is_duplicate[candidates[is_equal]] = is_duplicate[
            positions[right_indices[is_equal]]
        ] = True
        merged = np.insert(left_indices, low[~is_equal], right_indices[~is_equal])
        positions = positions[merged]
        group_ids = group_ids[merged]
        run_ids = run_ids[merged] // 2
    return positions, np.flatnonzero(is_duplicate)


def _uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position, including the end, into an order-preserving uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,)).astype(np.uint64)


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, exact up to ``depth``."""
    prefixes = _uint64_prefixes(data)
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    lcp, tied = np.full(len(left_starts), depth), np.arange(len(left_starts))
    for offset in range(0, depth, 8):
        left, right = (
            prefixes.take(starts[tied] + offset, mode="clip")
            for starts in (left_starts, right_starts)
        )
        is_mismatch = left != right
        unmatched_bytes = np.searchsorted(
            byte_limits, (left ^ right)[is_mismatch], "right"
        )
        lcp[tied[is_mismatch]] = offset + 8 - unmatched_bytes
        tied = tied[~is_mismatch]
    return np.minimum(lcp, len(data) - np.maximum(left_starts, right_starts))
