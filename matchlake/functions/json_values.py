"""Strict JSON parsing using Spark's built-in functions.

Spark's parsers stop after the first value, so they accept ``{"a": 1} junk``. To detect trailing
content, the input is wrapped in an array with an end marker as its second element. The input is
well-formed if and only if the parser finds the marker in that position.

Spark's casts are also lenient (2.5 becomes 2, ``2026-4`` becomes a date), so values are read as
strings and cast only if they match the expected format for their type.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from matchlake.functions.expressions import named_exprs
from matchlake.session import DUPLICATE_KEYS_SETTING

# Maximum nesting depth supported by Spark's parsers, minus one level for the wrapper array.
MAX_DEPTH = 999

# Randomized to avoid collisions with input data.
_END_MARKER = f"end_{uuid.uuid4().hex}"

# Required format for each column type, whether or not the value is quoted.
_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}

_IN_STRING = r'(?:[^"\\]++|\\.)*+'
_NUMBER = "-?[0-9][-+.0-9eE]*+"
_STRING_OR_NUMBER_PATTERN = f'"({_IN_STRING})"|({_NUMBER})'
# Matches the start of a number that may not round-trip through a parser: fraction, exponent or -0.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"


def from_text(text: str, column_type: str) -> str:
    """Cast a string to ``column_type``, or to null if it is malformed, invalid or out of range."""
    if column_type == "string":
        return text
    matches_format = rf"{text} RLIKE r'\A{_TYPE_PATTERNS[column_type]}\z'"
    return f"if({matches_format}, try_cast({text} AS {column_type}), NULL)"


def to_text(value: str, column_type: str) -> str:
    """Format a typed value as in the source JSON, regardless of the session time zone."""
    text = f"CAST({value} AS string)"
    if column_type == "timestamp_ntz":
        return f"replace(substring_index({text}, '.', 1), ' ', 'T') || 'Z'"
    return text


def schema_from_paths(paths: Iterable[str], leaf_type: str = "string") -> str:
    """Build a nested struct type from dotted paths such as ``matches[].score.winner``."""
    children: dict[str, list[str]] = {}
    for path in paths:
        head, _, subpath = path.partition(".")
        children.setdefault(head, []).extend([subpath] if subpath else [])
    fields = []
    for head, subpaths in children.items():
        field_type = schema_from_paths(subpaths, leaf_type) if subpaths else leaf_type
        if head.endswith("[]"):
            field_type = f"array<{field_type}>"
        fields.append(f"`{head.removesuffix('[]')}`: {field_type}")
    return f"struct<{', '.join(fields)}>"


def with_json_tree(df: DataFrame, text: str) -> DataFrame:
    """Parse ``text`` into a variant for the ``json_*`` accessors below.

    Adds the non-null flags ``is_json`` and ``is_object``, plus ``tree``, which is null unless the
    input is a single well-formed object. For duplicate keys, the last value is used.
    """
    if df.sparkSession.conf.get(DUPLICATE_KEYS_SETTING) != "true":
        raise RuntimeError(
            "parsing needs a session from build_session() or prepare_session()"
        )
    has_end_marker = f"try_variant_get(_marked, '$[1].{_END_MARKER}') IS NOT NULL"
    is_object = f"try_variant_get(_marked, '$[0]', '{schema_from_paths([_END_MARKER])}') IS NOT NULL"
    return (
        df.select(
            "*", *named_exprs(_marked=f"try_parse_json({_wrap_with_end_marker(text)})")
        )
        .select(
            "*",
            *named_exprs(
                is_json=has_end_marker, is_object=f"{has_end_marker} AND {is_object}"
            ),
        )
        .select("*", *named_exprs(tree="if(is_object, _marked, NULL)"))
        .drop("_marked")
    )


def json_at(path: str, target_type: str = "variant") -> str:
    """Extract ``path`` from ``tree`` with a lenient cast; null if the path does not resolve."""
    return f"try_variant_get(tree, '$[0].{path}', '{target_type}')"


def json_string(path: str) -> str:
    """Extract the value at ``path`` if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({json_at(path)}) = 'STRING', {json_at(path, 'string')}, NULL)"


def json_length(path: str) -> str:
    """Count the elements at ``path`` if it is a JSON array, otherwise null."""
    # Cast elements to a struct that matches none of their fields to avoid copying them.
    return f"array_size({json_at(path, f'array<{schema_from_paths([_END_MARKER])}>')})"


def json_typed(path: str, column_type: str) -> str:
    """Extract the value at ``path`` if it is valid for ``column_type``, otherwise null."""
    variant_type = f"schema_of_variant({json_at(path)})"
    text = json_at(path, "string")
    if column_type in ("int", "bigint"):
        return f"""CASE {variant_type} WHEN 'BIGINT' THEN {json_at(path, column_type)}
                               WHEN 'STRING' THEN {from_text(text, column_type)} END"""
    if column_type != "string":
        return from_text(text, column_type)
    # A variant renders 2.0 as 2; only its DECIMAL type shows that it had a fractional part.
    return f"""CASE WHEN {variant_type} IN ('STRING', 'BIGINT', 'BOOLEAN', 'DOUBLE') THEN {text}
                    WHEN {variant_type} LIKE 'DECIMAL%'
                    THEN {text} || if(try_cast({text} AS bigint) IS NULL, '', '.0') END"""


def with_json_texts(df: DataFrame, text: str, paths: Iterable[str]) -> DataFrame:
    """Extract multiple paths from large JSON payloads, as strings, into the ``document`` struct.

    The fast path uses ``from_json``, which is several times faster than variant parsing but is
    reliable only if the input matches the schema and all its numbers are plain integers. Other
    rows are flagged ``is_irregular`` and fall back to ``with_json_tree``. ``is_json`` is set for
    all rows, and ``tree`` only for fallback rows. Both paths preserve number formatting.
    """
    schema = schema_from_paths([*paths, _END_MARKER])
    fast_parse = f"""from_json(
        '{{"{_END_MARKER}":' || {_wrap_with_end_marker(text)} || '}}',
        '{_END_MARKER} array<{schema}>, mismatch string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', 'mismatch'))"""
    use_fast_path = f"_quick.mismatch IS NULL AND get(_quick.{_END_MARKER}, 1).{_END_MARKER} IS NOT NULL"
    use_fast_path += f" AND NOT {text} RLIKE r'{_LOSSY_NUMBER_PATTERN}'"
    # Quote every number to preserve its formatting, which a variant would normalise.
    quoted_json = (
        f"""regexp_replace({text}, r'{_STRING_OR_NUMBER_PATTERN}', '"$1$2"')"""
    )
    document = f"""CASE WHEN _regular THEN get(_quick.{_END_MARKER}, 0)
                        WHEN is_object
                        THEN try_variant_get(try_parse_json({quoted_json}), '$', '{schema}') END"""
    parsed_df = df.select("*", *named_exprs(_quick=fast_parse)).select(
        "*", *named_exprs(_regular=use_fast_path)
    )
    return with_json_tree(parsed_df, f"if(_regular, NULL, {text})").select(
        *df.columns,
        "tree",
        *named_exprs(
            is_json="_regular OR is_json",
            is_irregular="NOT _regular",
            document=document,
        ),
    )


def mask_numbers(text: str) -> str:
    """Replace JSON numbers with marker-delimited strings so parsing preserves their formatting."""
    pattern = f'("{_IN_STRING}")|({_NUMBER})'
    masked = (
        f"""regexp_replace({text}, r'{pattern}', '$1"{_END_MARKER}$2{_END_MARKER}"')"""
    )
    return f"""replace({masked}, '"{_END_MARKER}{_END_MARKER}"')"""


def unmask_numbers(text: str) -> str:
    """Reverse ``mask_numbers`` on any fragment of its output."""
    return f"""replace(replace({text}, '"{_END_MARKER}'), '{_END_MARKER}"')"""


def is_too_deep(text: str) -> str:
    """Check whether nesting exceeds ``MAX_DEPTH``, ignoring brackets inside strings."""
    brackets = rf"""regexp_replace({text}, r'"{_IN_STRING}"?|[^"\[\]{{}}]++', '')"""
    next_depth = (
        f"if(depth > {MAX_DEPTH}, depth, depth + if(bracket IN ('[', '{{'), 1, -1))"
    )
    return f"aggregate(split({brackets}, ''), 0, (depth, bracket) -> {next_depth}) > {MAX_DEPTH}"


def _wrap_with_end_marker(text: str) -> str:
    return f"""'[' || {text} || ',{{"{_END_MARKER}":""}}]'"""
