"""Document validation rules, as SQL expressions that return an error message or null.

The rules expect the columns produced by ``with_json_texts`` (``body``, ``is_json``, ``tree`` and
``document``), plus the document's entries in a column named after the endpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

from matchlake.functions.json_values import (
    MAX_DEPTH,
    from_text,
    is_too_deep,
    json_at,
    schema_from_paths,
)
from matchlake.operators.layout import EndpointLayout, entry_field_expr
from matchlake.schemas import COMPETITION_CODE, Field


def first_error(layout: EndpointLayout) -> str:
    """Build SQL returning ``<reason>: <detail>`` for the first failed rule, or null if valid."""
    depth_message = (
        f"malformed_json: the body is nested more than {MAX_DEPTH} levels deep"
    )
    errors = [
        _error_if(f"NOT is_json AND {is_too_deep('body')}", depth_message),
        _error_if("NOT is_json", "malformed_json: the body is not well-formed JSON"),
        *_shape_errors(layout),
        *_missing_id_errors(layout),
        *_value_type_errors(layout),
        _non_scalar_text_error(layout),
        *_max_length_errors(layout),
    ]
    return f"coalesce({', '.join(errors)})"


def _shape_errors(layout: EndpointLayout) -> Iterator[str]:
    """Yield structure checks. A mismatched value is null in ``document`` but set in ``tree``."""
    endpoint = layout.endpoint
    array_col = f"document.{endpoint}"
    yield _error_if("document IS NULL", "bad_shape: the body is not an object")
    is_not_array = f"{array_col} IS NULL AND {json_at(endpoint)} IS NOT NULL"
    is_not_array += f" AND NOT is_variant_null({json_at(endpoint)})"
    yield _error_if(is_not_array, f"bad_shape: {endpoint} is not an array")
    yield _error_if(
        f"exists({array_col}, e -> e IS NULL)",
        f"bad_shape: {endpoint} holds a non-object",
    )
    if layout.is_grouped:
        tables = (
            f"array_compact({json_at(endpoint, 'array<struct<table: string>>')}.table)"
        )
        has_non_array = (
            f"array_size({tables}) > array_size(array_compact({array_col}.table))"
        )
        yield _error_if(has_non_array, "bad_shape: a table is not an array")
        has_non_object = f"exists({endpoint}, e -> e.element IS NULL)"
        yield _error_if(has_non_object, "bad_shape: a table holds a non-object")


def _missing_id_errors(layout: EndpointLayout) -> Iterator[str]:
    if any(field.name == "id" for field in layout.entry_fields):
        is_missing = f"exists({layout.endpoint}, e -> e.element.id IS NULL)"
        yield _error_if(is_missing, "missing_id: an element has no id")


def _value_type_errors(layout: EndpointLayout) -> Iterator[str]:
    """Yield type checks. Document-level fields are skipped when the endpoint's array is empty."""

    def is_invalid(text: str, column_type: str) -> str:
        return f"{text} IS NOT NULL AND {from_text(text, column_type)} IS NULL"

    for column_type in sorted(
        {field.type for field in layout.entry_fields} - {"string"}
    ):
        values = _field_values(
            layout, [f for f in layout.entry_fields if f.type == column_type]
        )
        message = f"bad_value: not a valid {column_type}"
        yield _error_for_any(values, is_invalid("v", column_type), message)
    for field in layout.fields_from("document"):
        is_non_empty = f"array_size(document.{layout.endpoint}) > 0"
        condition = (
            f"{is_non_empty} AND {is_invalid(f'document.{field.path}', field.type)}"
        )
        yield _error_if(
            condition, f"bad_value: {field.path} is not a valid {field.type}"
        )


def _non_scalar_text_error(layout: EndpointLayout) -> str:
    """Build the check for an object or array in a string field.

    Read as text, such a value looks like a string that starts with a bracket. Only the rare
    documents with a leading bracket in a value are reparsed to distinguish the two.
    """
    fields = [field for field in layout.entry_fields if field.type == "string"]
    needs_reparse = (
        f"exists({_field_values(layout, fields)}, v -> substr(v, 1, 1) IN ('{{', '['))"
    )
    schema = schema_from_paths(layout.paths, leaf_type="variant")
    entries = layout.entries(f"try_variant_get(try_parse_json(body), '$', '{schema}')")
    values = ", ".join(entry_field_expr("entry", field) for field in fields)
    has_non_scalar = f"""exists({entries}, entry ->
        exists(array({values}), v -> schema_of_variant(v) RLIKE '^(OBJECT|ARRAY)'))"""
    error = _error_if(has_non_scalar, "bad_value: an object or array in place of text")
    return f"if({needs_reparse}, {error}, NULL)"


def _max_length_errors(layout: EndpointLayout) -> Iterator[str]:
    is_code_too_long = f"length(competition_code) > {COMPETITION_CODE.max_length}"
    yield _error_if(is_code_too_long, "too_long: the competition code")
    for limit in sorted(
        {field.max_length for field in layout.entry_fields if field.max_length}
    ):
        values = _field_values(
            layout, [f for f in layout.entry_fields if f.max_length == limit]
        )
        yield _error_for_any(
            values, f"length(v) > {limit}", f"too_long: over {limit} characters"
        )


def _field_values(layout: EndpointLayout, fields: list[Field]) -> str:
    """Build SQL concatenating the values of ``fields`` across all entries into one array."""
    return f"concat({', '.join(entry_field_expr(layout.endpoint, field) for field in fields)})"


def _error_if(condition: str, message: str) -> str:
    return f"if({condition}, '{message}', NULL)"


def _error_for_any(values: str, predicate: str, message: str) -> str:
    """Build SQL returning ``message`` plus the first ``v`` matching ``predicate``, or null."""
    return (
        f"'{message}: ' || get(filter(array_distinct({values}), v -> {predicate}), 0)"
    )
