"""The three stages of duplicate window detection: anchoring, shard indexing and merging.

A window is a substring of ``width`` bytes. The last two stages emit segments: rows that cover
consecutive windows of one document. A segment with null ``ranks`` is a confirmed duplicate. A
segment with ``ranks``, the suffix array order of its windows within their shard, is a candidate
for the cross-shard merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from matchlake.llm.tasks.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flag_run_starts,
    to_list_array,
    concat_ranges,
    rechunk,
)
from matchlake.llm.tasks.suffix_array import (
    build_lcp_array,
    merge_sorted,
    build_suffix_array,
)
from matchlake.llm.tasks.text import SpanHasher, TextBatch

RUNS_SCHEMA = "doc binary, start int, windows int, anchor bigint, places int"
SEGMENTS_SCHEMA = "doc binary, start int, end int, route bigint, shard bigint, bytes binary, ranks array<int>"

_SEGMENTS_ARROW_SCHEMA = pa.schema(
    {
        "doc": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "route": pa.int64(),
        "shard": pa.int64(),
        "bytes": pa.binary(),
        "ranks": pa.list_(pa.int32()),
    }
)
_MERGED_SHARD_ID = -1
_MERGE_BYTES = 1 << 17
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def anchor_runs(
    width: int, sections: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group the windows of sections (``doc``, ``start``, ``bytes``) into runs that share an anchor.

    A window's anchor is its minimizer: the minimum hash of its half-length substrings. Identical
    windows therefore have the same anchor. ``places`` is the number of occurrences of the anchor
    in the run, capped at 2.
    """
    for batch in rechunk(sections, "bytes"):
        data, offsets = TextBatch.of(batch["bytes"])
        hashes, anchor_positions = _find_anchors(SpanHasher(data), width)
        is_boundary = flag_run_starts(anchor_positions)
        is_boundary[offsets[:-1]] = True
        starts = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, starts, "right") - 1
        start_limits = offsets[1:] - width + 1
        starts, rows = (
            starts[starts < start_limits[rows]],
            rows[starts < start_limits[rows]],
        )

        anchors = hashes[anchor_positions[starts]].view(np.int64)
        run_starts = np.flatnonzero(flag_run_starts(rows, anchors))
        anchor_counts = np.minimum(np.diff(run_starts, append=len(starts)), 2)
        starts = starts[run_starts]
        rows = rows[run_starts]
        ends = np.minimum(np.append(starts[1:], len(data)), start_limits[rows])
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "start": (
                    batch["start"].to_numpy()[rows] + starts - offsets[rows]
                ).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "anchor": anchors[run_starts],
                "places": anchor_counts.astype(np.int32),
            }
        )


def index_shards(
    width: int, shard_bytes: int, lane_places: int, passages: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows within each shard and emit candidates that may occur in other shards.

    Passages have ``doc``, ``start``, ``bytes`` and ``runs``. Each run's ``total`` is the
    corpus-wide sum of ``places`` for its anchor. Candidates are deduplicated within the shard, and
    an anchor's windows are split into one bucket per ``lane_places`` occurrences to limit skew.
    """
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, batch in enumerate(
        rechunk(passages, "bytes", shard_bytes), first_shard_id
    ):
        windows = _Windows(batch, width)
        runs = batch["runs"].flatten()
        run_lengths, anchors, anchor_counts, corpus_counts = (
            runs.field(name).to_numpy()
            for name in ("windows", "anchor", "places", "total")
        )
        run_by_position = np.full(len(windows.data), -1)
        run_by_position[windows.positions] = np.repeat(
            np.arange(len(runs)), run_lengths
        )

        suffix_array = build_suffix_array(windows.data, width)
        group_ids = np.cumsum(
            build_lcp_array(windows.data, suffix_array, width) < width
        )
        is_window = run_by_position[suffix_array] >= 0
        suffix_array = suffix_array[is_window]
        is_group_start = flag_run_starts(group_ids[is_window])
        yield windows.repeated(
            np.sort(suffix_array[~(is_group_start & np.roll(is_group_start, -1))])
        )

        anchor_codes = np.unique(anchors, return_inverse=True)[1]
        is_cross_shard = (
            np.bincount(anchor_codes, anchor_counts)[anchor_codes] != corpus_counts
        )
        distinct_positions = np.minimum.reduceat(
            suffix_array, np.flatnonzero(is_group_start)
        )
        candidates = distinct_positions[
            is_cross_shard[run_by_position[distinct_positions]]
        ]
        n_buckets = -(-corpus_counts[run_by_position[candidates]] // lane_places)
        yield windows.ranked(
            candidates,
            _compute_routing_keys(windows.data, width, candidates, n_buckets),
            shard_id,
        )


def merge_routes(
    width: int, stretches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find windows duplicated across shards, given segments sorted by ``route`` and ``shard``.

    Segments are merged in chunks, so a routing key can have any number of rows. Only its distinct
    windows are carried over to the next chunk.
    """
    carryover = pa.RecordBatch.from_pylist([], _SEGMENTS_ARROW_SCHEMA)
    for chunk in rechunk(stretches, "bytes", _MERGE_BYTES):
        batch = pa.concat_batches([carryover, chunk.cast(_SEGMENTS_ARROW_SCHEMA)])
        windows = _Windows(batch, width)
        routing_keys = batch["route"].to_numpy()
        group_ids = np.cumsum(flag_run_starts(routing_keys))
        run_ids = np.cumsum(flag_run_starts(routing_keys, batch["shard"].to_numpy()))
        order = np.argsort(
            run_ids[windows.rows] << 32 | batch["ranks"].flatten().to_numpy()
        )
        run_ids -= run_ids[np.searchsorted(group_ids, group_ids)]
        merged, duplicates = merge_sorted(
            windows.data,
            width,
            windows.positions[order],
            group_ids[windows.rows],
            run_ids[windows.rows],
        )
        yield windows.repeated(duplicates)
        last_group = merged[
            merged >= windows.bounds[np.searchsorted(group_ids, group_ids[-1])]
        ]
        carryover = windows.ranked(
            last_group, np.full(len(last_group), routing_keys[-1]), _MERGED_SHARD_ID
        )


class _Windows:
    """Sliding windows over (``doc``, ``start``, ``bytes``) rows.

    Each window is identified by its position in the concatenated bytes.
    """

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self._batch, self._width = batch, width
        self.data, self.bounds = TextBatch.of(batch["bytes"])
        window_counts = np.diff(self.bounds) - width + 1
        self.positions = concat_ranges(self.bounds[:-1], window_counts)
        self.rows = np.repeat(np.arange(len(window_counts)), window_counts)

    def repeated(self, positions: np.ndarray) -> pa.RecordBatch:
        """Build confirmed duplicate segments from window positions in ascending order."""
        columns, segment_offsets = self._stretches(positions)
        null_columns = {
            name: pa.nulls(len(segment_offsets) - 1)
            for name in ("route", "shard", "bytes", "ranks")
        }
        return pa.record_batch(columns | null_columns).cast(_SEGMENTS_ARROW_SCHEMA)

    def ranked(
        self, positions_by_rank: np.ndarray, routing_keys: np.ndarray, shard_id: int
    ) -> pa.RecordBatch:
        """Build candidate segments from lexicographically sorted windows and their routing keys."""
        ranks = np.argsort(positions_by_rank)
        positions = positions_by_rank[ranks]
        routing_keys = routing_keys[ranks]
        columns, segment_offsets = self._stretches(positions, routing_keys)
        sizes = columns["end"] - columns["start"]
        columns["route"], columns["shard"] = routing_keys[
            segment_offsets[:-1]
        ], np.full(len(sizes), shard_id)
        columns["bytes"] = self._bytes(positions[segment_offsets[:-1]], sizes)
        columns["ranks"] = to_list_array(ranks, segment_offsets)
        return pa.record_batch(columns).cast(_SEGMENTS_ARROW_SCHEMA)

    def _stretches(
        self, positions: np.ndarray, *keys: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Group consecutive windows with equal keys into segments; ``positions`` must be ascending.

        Returns the ``doc``, ``start`` and ``end`` columns and the segment offsets into ``positions``.
        """
        rows = np.searchsorted(self.bounds, positions, "right") - 1
        run_starts = np.flatnonzero(
            flag_run_starts(positions - np.arange(len(positions)), rows, *keys)
        )
        segment_offsets = np.append(run_starts, len(positions))
        rows = rows[run_starts]
        starts = (
            self._batch["start"].to_numpy()[rows]
            + positions[run_starts]
            - self.bounds[rows]
        )
        ends = starts + np.diff(segment_offsets) + self._width - 1
        return {
            "doc": self._batch["doc"].take(rows),
            "start": starts,
            "end": ends,
        }, segment_offsets

    def _bytes(self, starts: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
        view = memoryview(self.data)
        joined = b"".join(
            view[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        )
        return to_binary_array(np.frombuffer(joined, np.uint8), sizes_to_offsets(sizes))


def _find_anchors(hasher: SpanHasher, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-window hash at each position and the position of each window's minimizer."""
    hashes = hasher(slice(0, -(width // 2)), slice(width // 2, None))
    return hashes, _sliding_argmin(hashes, width - width // 2 + 1)


def _compute_routing_keys(
    data: np.ndarray, width: int, positions: np.ndarray, n_buckets: np.ndarray
) -> np.ndarray:
    """Compute keys shared by identical windows and by adjacent windows in the same bucket.

    The windows around an anchor are split into ``n_buckets`` buckets by their distance from it. A
    bucket's key is the hash of the bytes common to all its windows, ranging from just the anchor
    (one bucket) to a whole window (many buckets). This bounds the number of distinct windows per
    key, even for heavily skewed anchors.
    """
    hasher = SpanHasher(data)
    bucket_sizes = np.maximum((width - width // 2 + 1) // n_buckets, 1)
    last_starts = (
        positions
        + (_find_anchors(hasher, width)[1][positions] - positions) % bucket_sizes
    )
    return hasher(last_starts, last_starts - bucket_sizes + 1 + width).view(np.int64)


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``window_size`` hashes.

    Hashes are compared by their upper 32 bits, with ties broken by position. Each window is a
    suffix of one aligned block followed by a prefix of the next.
    """
    blocks = np.full(-(-len(hashes) // window_size) * window_size, ~np.uint64(0))
    blocks[: len(hashes)] = hashes & ~_LOW_32_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    prefix_min = np.minimum.accumulate(blocks.reshape(-1, window_size), axis=1).ravel()
    suffix_min = np.minimum.accumulate(
        blocks[::-1].reshape(-1, window_size), axis=1
    ).ravel()[::-1]
    window_min = np.minimum(
        suffix_min[: len(hashes) - window_size + 1],
        prefix_min[window_size - 1 : len(hashes)],
    )
    return (window_min & _LOW_32_MASK).view(np.int64)
