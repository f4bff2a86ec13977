"""List, read and write landing zone files, one folder at a time."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs

from matchlake.tasks.file_systems import open_file_system

_LISTING_SCHEMA = pa.schema(
    {
        "competition_code": pa.string(),
        "snapshot_date": pa.date32(),
        "endpoint": pa.string(),
        "size_bytes": pa.int64(),
        "fetched_at": pa.timestamp("us"),
    }
)
_SUFFIX = ".json"
_EMPTY_NAME = "%"
# Separators, control characters, the escape character, and prefixes that mark a file as hidden.
_UNSAFE_CHARS = re.compile(r"[/\\:\x00-\x1f%]|\A[._]")
_BATCH_BYTES = 16 << 20


def escape(value: str) -> str:
    """Percent-encode a string as a single path segment that is never empty, hidden or ``..``."""
    return (
        _UNSAFE_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value) or _EMPTY_NAME
    )


def unescape(segment: str) -> str | None:
    """Decode a path segment, or return ``None`` if ``escape`` could not have produced it."""
    value = "" if segment == _EMPTY_NAME else unquote(segment)
    return value if escape(value) == segment else None


def list_competitions(
    root: str, _: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_file_system(root)
    codes = (
        unescape(entry.base_name)
        for entry in _list_entries(filesystem, base, fs.FileType.Directory)
    )
    yield pa.record_batch(
        {"competition_code": pa.array(codes, pa.string()).drop_null()}
    )


def list_files(
    root: str,
    days: Collection[date] | None,
    endpoints: Collection[str] | None,
    competitions: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of file metadata per competition. ``fetched_at`` is the modification time."""
    filesystem, base = open_file_system(root)
    for code in (
        code for batch in competitions for code in batch["competition_code"].to_pylist()
    ):
        rows, folder = [], f"{base}/{escape(code)}"
        for day in _list_dates(filesystem, folder) if days is None else days:
            for entry in _list_entries(
                filesystem, f"{folder}/{day.isoformat()}", fs.FileType.File
            ):
                name = entry.base_name
                endpoint = (
                    unescape(name.removesuffix(_SUFFIX))
                    if name.endswith(_SUFFIX)
                    else None
                )
                if endpoint is not None and (
                    endpoints is None or endpoint in endpoints
                ):
                    rows.append(
                        (
                            code,
                            day,
                            endpoint,
                            entry.size,
                            entry.mtime.replace(tzinfo=None),
                        )
                    )
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_LISTING_SCHEMA)


def read_files(root: str, listed: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each listed file into a ``content`` column, yielding batches of bounded size."""
    filesystem, base = open_file_system(root)
    for batch in listed:
        contents, buffered_bytes = [], 0
        for end, row in enumerate(batch.to_pylist(), start=1):
            with filesystem.open_input_file(_file_path(base, row)) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                rows = batch[end - len(contents) : end]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path and rename it, so task retries are idempotent."""
    filesystem, base = open_file_system(root)
    for batch in batches:
        for row in batch.to_pylist():
            folder = _folder_path(base, row)
            temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(temp_path) as file:
                file.write(row["content"])
            filesystem.move(temp_path, _file_path(base, row))
        yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})


def _folder_path(base: str, row: dict) -> str:
    return (
        f"{base}/{escape(row['competition_code'])}/{row['snapshot_date'].isoformat()}"
    )


def _file_path(base: str, row: dict) -> str:
    return f"{_folder_path(base, row)}/{escape(row['endpoint'])}{_SUFFIX}"


def _list_entries(
    filesystem: fs.FileSystem, folder: str, file_type: fs.FileType
) -> list[fs.FileInfo]:
    entries = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [entry for entry in entries if entry.type == file_type]


def _list_dates(filesystem: fs.FileSystem, folder: str) -> list[date]:
    days = (
        _parse_date(entry.base_name)
        for entry in _list_entries(filesystem, folder, fs.FileType.Directory)
    )
    return list(filter(None, days))


def _parse_date(name: str) -> date | None:
    try:
        day = date.fromisoformat(name)
    except ValueError:
        return None
    return day if day.isoformat() == name else None
