"""Map the rows of a raw table to JSON paths in an endpoint's documents.

Each *entry* becomes one row. For most endpoints it is an element of the document's list;
for standings, the list holds groups, and the entries are the elements of each group's ``table``.
"""

from __future__ import annotations

from dataclasses import dataclass

from matchlake.functions.expressions import struct_of
from matchlake.schemas import ENDPOINTS, Field


@dataclass(frozen=True)
class EndpointLayout:
    """The JSON paths of one endpoint, and SQL that flattens its entries into a single array."""

    endpoint: str

    def fields_from(self, *origins: str) -> list[Field]:
        return [
            f for f in ENDPOINTS[self.endpoint].fields if f.path and f.origin in origins
        ]

    @property
    def entry_fields(self) -> list[Field]:
        return self.fields_from("group", "element")

    @property
    def is_grouped(self) -> bool:
        return bool(self.fields_from("group"))

    @property
    def position_columns(self) -> list[str]:
        """The 0-based index columns that locate an entry in its document."""
        return ["group_index", "item_index"] if self.is_grouped else ["item_index"]

    @property
    def element_path(self) -> str:
        return f"{self.endpoint}[].table[]" if self.is_grouped else f"{self.endpoint}[]"

    @property
    def paths(self) -> list[str]:
        """The JSON path from the document root to each entry field."""
        prefixes = {"element": self.element_path, "group": f"{self.endpoint}[]"}
        return [f"{prefixes[field.origin]}.{field.path}" for field in self.entry_fields]

    def entries(self, document: str) -> str:
        """Return SQL for an array of entry structs: position, ``group`` (if any) and ``element``."""
        list_expr = f"{document}.{self.endpoint}"
        if not self.is_grouped:
            return f"transform({list_expr}, (e, i) -> struct(i AS item_index, e AS element))"
        group_struct = struct_of(
            f"g.{f.path} AS `{f.path}`" for f in self.fields_from("group")
        )
        entry_struct = f"struct(n AS group_index, i AS item_index, {group_struct} AS `group`, e AS element)"
        group_entries = (
            f"transform(coalesce(g.table, array()), (e, i) -> {entry_struct})"
        )
        return f"flatten(transform({list_expr}, (g, n) -> {group_entries}))"


def entry_field_expr(entry: str, field: Field) -> str:
    """Return SQL for a field's value in an entry, or its array of values in an array of entries."""
    return f"{entry}.`{field.origin}`.{field.path}"
