"""Count the paths and value types of JSON documents."""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa

COUNTS_SCHEMA = """endpoint string, path string, json_type string, occurrences bigint,
                documents bigint, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz"""

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def paths_of(body: str) -> Counter[tuple[str, str]]:
    """Count values by path and JSON type. The result is empty if ``body`` is not a JSON object."""
    try:
        root = _parse(body)
    except ValueError:
        return Counter()
    counts: Counter[tuple[str, str]] = Counter()
    # Process all values at a path together to reduce per-value overhead.
    stack = _group_values_by_path("", [root]) if isinstance(root, dict) else []
    while stack:
        path, values = stack.pop()
        type_counts = Counter(map(type, values))
        for value_type, count in type_counts.items():
            counts[path, _JSON_TYPES[value_type]] += count
        if dict in type_counts:
            stack += _group_values_by_path(
                f"{path}.", [v for v in values if isinstance(v, dict)]
            )
        if list in type_counts:
            stack.append(
                (f"{path}[]", [e for v in values if isinstance(v, list) for e in v])
            )
    return counts


def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch of responses by endpoint, path and JSON type."""
    for batch in batches:
        totals: dict[tuple[str, str, str], tuple] = {}
        endpoints = batch["endpoint"].to_pylist()
        timestamps = batch["fetched_at"].to_pylist()
        for endpoint, ts, body in zip(endpoints, timestamps, batch["body"]):
            for (path, json_type), count in paths_of(body.as_py()).items():
                key = endpoint, path, json_type
                occurrences, documents, min_ts, max_ts = totals.get(key) or (
                    0,
                    0,
                    ts,
                    ts,
                )
                totals[key] = (
                    occurrences + count,
                    documents + 1,
                    min(min_ts, ts),
                    max(max_ts, ts),
                )
        if totals:
            columns = map(list, [*zip(*totals), *zip(*totals.values())])
            yield pa.record_batch(dict(zip(COUNTS_SCHEMA.split()[::2], columns)))


def _parse(body: str) -> object:
    """Parse JSON, falling back to the slower pure-Python scanner for deeply nested documents.

    The C scanner has a fixed depth limit; the Python scanner only needs a higher recursion limit.
    """
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    try:
        return decoder.decode(body)
    except RecursionError:
        decoder.scan_once, limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(limit + 2 * (body.count("[") + body.count("{")))
        try:
            return decoder.decode(body)
        finally:
            sys.setrecursionlimit(limit)


def _group_values_by_path(prefix: str, objects: list[dict]) -> list[tuple[str, list]]:
    by_key = defaultdict(list)
    for obj in objects:
        for key, value in obj.items():
            by_key[key].append(value)
    # Unpaired surrogates are valid in JSON keys but cannot be encoded as UTF-8.
    return [
        (prefix + key.encode(errors="replace").decode(), v) for key, v in by_key.items()
    ]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
