"""Write tokenized documents to record files and read selected records back by byte offset."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from matchlake.llm.tasks.arrays import sizes_to_offsets, flag_run_starts, rechunk
from matchlake.llm.tasks.record_frames import frame_records, unframe_records
from matchlake.llm.tasks.text import TextBatch, factorize
from matchlake.llm.tasks.token_ids import Encoder
from matchlake.tasks.file_systems import open_file_system

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, size bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Payload header: doc_id, a not-null flag for doc_id, and the number of bytes per token id.
_HEADER_FORMAT = "<q?B"
_READ_BYTES = 4 << 20


def write_records(
    folder: str,
    id_bytes: int,
    file_bytes: int,
    encode: Encoder,
    docs: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents in order and yield their index rows.

    ``start`` is relative to the partition. Each file is written to a temporary path and renamed
    once complete. Task retries are idempotent because they rewrite the same files.
    """
    fs, base_path = open_file_system(folder)
    fs.create_dir(base_path)
    partition_id = TaskContext.get().partitionId()
    token_start = 0
    batches = rechunk(docs, "text")
    for file_index, first_batch in enumerate(batches):
        file_name = f"part-{partition_id:06}-{file_index:04}.tfrecord"
        file_offset = 0
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(temp_path) as file:
            for batch in chain([first_batch], batches):
                token_ids, token_offsets = encode(TextBatch.of(batch["text"]))
                records = frame_records(
                    _encode_payloads(
                        batch["doc_id"],
                        token_ids.astype(f"<u{id_bytes}"),
                        token_offsets,
                    )
                )
                file.write(b"".join(records))
                record_offsets = file_offset + sizes_to_offsets(
                    np.array(list(map(len, records)))
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": token_start + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "file": pa.repeat(file_name, len(records)),
                        "offset": record_offsets[:-1],
                        "size": np.diff(record_offsets),
                        "part": np.full(len(records), partition_id, np.int32),
                    }
                )
                token_start, file_offset = (
                    token_start + token_offsets[-1],
                    record_offsets[-1],
                )
                if file_offset >= file_bytes:
                    break
        fs.move(temp_path, f"{base_path}/{file_name}")


def read_records(
    folder: str, index: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read and validate records in index order, coalescing adjacent records into one read."""
    fs, base_path = open_file_system(folder)
    for batch in index:
        offsets = batch["offset"].to_numpy()
        sizes = batch["size"].to_numpy()
        cumulative_bytes = sizes_to_offsets(sizes)[:-1]
        is_chunk_start = flag_run_starts(cumulative_bytes // _READ_BYTES)
        is_read_start = is_chunk_start | flag_run_starts(
            factorize(batch["file"]), offsets - cumulative_bytes
        )
        for chunk_start, chunk_end in pairwise(
            [*np.flatnonzero(is_chunk_start), len(batch)]
        ):
            records = []
            for start_row, end_row in pairwise(
                [
                    *(
                        chunk_start
                        + np.flatnonzero(is_read_start[chunk_start:chunk_end])
                    ),
                    chunk_end,
                ]
            ):
                buffer_offsets = sizes_to_offsets(sizes[start_row:end_row]).tolist()
                with fs.open_input_file(
                    f"{base_path}/{batch['file'][start_row]}"
                ) as file:
                    data = file.read_at(buffer_offsets[-1], offsets[start_row])
                records += [
                    data[start:stop] for start, stop in pairwise(buffer_offsets)
                ]
            yield _decode_payloads(
                batch[chunk_start:chunk_end], unframe_records(records)
            )


def _encode_payloads(
    doc_ids: pa.Array, token_ids: np.ndarray, token_offsets: np.ndarray
) -> list[bytes]:
    return [
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids[start:end].tobytes()
        for doc_id, (start, end) in zip(
            doc_ids.to_pylist(), pairwise(token_offsets.tolist())
        )
    ]


def _decode_payloads(
    index: pa.RecordBatch, payloads: list[bytes | None]
) -> pa.RecordBatch:
    if None in payloads:
        corrupt_row = payloads.index(None)
        raise OSError(
            f"damaged record at byte {index['offset'][corrupt_row]} of {index['file'][corrupt_row]}"
        )
    doc_ids, token_buffers = [], []
    for payload in payloads:
        doc_id, has_doc_id, id_bytes = struct.unpack_from(_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_doc_id else None)
        token_ids = np.frombuffer(
            payload, f"<u{id_bytes}", offset=struct.calcsize(_HEADER_FORMAT)
        )
        token_buffers.append(token_ids.astype("<u4").tobytes())
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": index["start"],
            "n_tokens": pa.array(
                [len(buffer) // 4 for buffer in token_buffers], pa.int64()
            ),
            "ids": pa.array(token_buffers, pa.binary()),
        }
    )
