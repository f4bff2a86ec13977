"""Validate JSON documents against the raw schemas and flatten them into typed rows.

A document is validated as a whole while it is still one row, and exploded only if it passes.
Neither step shuffles or leaves the JVM, and both work on streams.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.functions.expressions import named_exprs, struct_of
from matchlake.functions.json_values import (
    from_text,
    mask_numbers,
    schema_from_paths,
    unmask_numbers,
    with_json_texts,
)
from matchlake.operators.layout import EndpointLayout, entry_field_expr
from matchlake.operators.validation import first_error
from matchlake.schemas import ENDPOINTS, Field


def parse_documents(
    responses: DataFrame, endpoints: Iterable[str] = ENDPOINTS, payloads: bool = True
) -> DataFrame:
    """Parse and validate the ``body`` of each response from one of ``endpoints``.

    The result replaces ``body`` with these columns:

    ``error``
        Null for a valid document, else ``<reason>: <detail>``. The reason is the first match
        among malformed_json, bad_shape, missing_id, bad_value and too_long.
    ``season_id``
        The document-level season id, if present and an integer.
    ``has_list``
        Whether the document is valid and its list is not empty.
    ``record_count``
        The number of rows the document flattens to; 0 if it is invalid.
    one column per endpoint
        The entries that ``flatten`` turns into rows. With ``payloads``, each includes its raw JSON.
    """
    layouts = {endpoint: EndpointLayout(endpoint) for endpoint in endpoints}
    paths = [
        "season.id",
        *(path for layout in layouts.values() for path in layout.paths),
    ]

    def endpoint_case_expr(expressions: Iterable[str]) -> str:
        cases = (f"WHEN '{name}' THEN {sql}" for name, sql in zip(layouts, expressions))
        return f"CASE endpoint {' '.join(cases)} END"

    def valid_entries_expr(endpoint: str) -> str:
        entries = _with_payloads(layouts[endpoint]) if payloads else endpoint
        return f"if(endpoint = '{endpoint}' AND error IS NULL, {entries}, NULL)"

    validated = (
        with_json_texts(responses.filter(col("endpoint").isin(*layouts)), "body", paths)
        .select(
            "*",
            *named_exprs(
                **{name: layouts[name].entries("document") for name in layouts}
            ),
        )
        .select(
            "*",
            *named_exprs(error=endpoint_case_expr(map(first_error, layouts.values()))),
        )
    )
    list_length = endpoint_case_expr(f"array_size(document.{name})" for name in layouts)
    entry_count = endpoint_case_expr(f"array_size({name})" for name in layouts)
    output_exprs = {
        "error": "error",
        "season_id": from_text("document.season.id", "bigint"),
        "has_list": f"error IS NULL AND coalesce({list_length}, 0) > 0",
        "record_count": f"if(error IS NULL, coalesce({entry_count}, 0), 0)",
        **{name: valid_entries_expr(name) for name in layouts},
    }
    # Spark pushes a filter below a projection by copying its expressions, which here would parse
    # each body repeatedly. Wrapping the output in a generator blocks that predicate pushdown.
    output_struct = struct_of(f"{sql} AS {name}" for name, sql in output_exprs.items())
    passthrough_columns = [column for column in responses.columns if column != "body"]
    return validated.selectExpr(*passthrough_columns, f"inline(array({output_struct}))")


def flatten(documents: DataFrame, endpoint: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode an endpoint's valid documents from ``parse_documents`` into one typed row per entry.

    Each row has the document columns in ``keep``, its position in the document, the raw table
    columns that are loaded from documents, and ``raw_payload`` if payloads were parsed.
    """
    entries = documents.select("*", *named_exprs(entry=f"explode({endpoint})"))
    has_payloads = "raw_payload" in entries.schema["entry"].dataType.names
    return entries.select(
        *keep,
        *(f"entry.{index}" for index in EndpointLayout(endpoint).position_columns),
        *named_exprs(
            **{
                field.name: _typed_value(field)
                for field in ENDPOINTS[endpoint].loaded_fields
            }
        ),
        *(["entry.raw_payload"] if has_payloads else []),
    )


def typed_entries(endpoint: str, columns: Iterable[str]) -> str:
    """Return SQL for a parsed document's entries as an array of structs of raw table ``columns``."""
    fields = map(ENDPOINTS[endpoint].field, columns)
    entry_struct = struct_of(
        f"{_typed_value(field)} AS {field.name}" for field in fields
    )
    return f"transform({endpoint}, entry -> {entry_struct})"


def _with_payloads(layout: EndpointLayout) -> str:
    """Return SQL that adds each element's full JSON text to its entry as ``raw_payload``."""
    schema = schema_from_paths([layout.element_path])
    variant_fallback = (
        f"try_variant_get(parse_json({mask_numbers('body')}), '$', '{schema}')"
    )
    json_texts = f"if(is_irregular, {variant_fallback}, from_json(body, '{schema}')).{layout.endpoint}"
    field_names = [*layout.position_columns, "element"]
    if layout.is_grouped:
        json_texts = f"flatten(array_compact({json_texts}.table))"
        field_names.append("`group`")
    payload = f"if(is_irregular, {unmask_numbers('text')}, text) AS raw_payload"
    entry_struct = struct_of(
        [*(f"e.{name} AS {name}" for name in field_names), payload]
    )
    return f"zip_with({layout.endpoint}, {json_texts}, (e, text) -> {entry_struct})"


def _typed_value(field: Field) -> str:
    """Return SQL for a field's typed value in ``entry``. A plain cast is safe after validation."""
    if not field.path or field.origin == "document":
        return field.name
    value = f"CAST({entry_field_expr('entry', field)} AS {field.type})"
    return f"coalesce({value}, 0)" if field.zero_if_null else value
