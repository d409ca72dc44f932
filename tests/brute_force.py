"""Naive Python reference implementations of the cell, header and document rules for job tests."""

import json
import math
import re
from collections.abc import Iterable, Sequence
from datetime import date, time

HEADER_TO_COLUMN = {
    "service date": "service_date",
    "site name": "site_name",
    "material class": "material_class",
    "weight (lbs)": "weight",
}
RECORD_FIELDS = ("Year", "MonthYear", "Site Name", "Material Class", "Weight (lbs)")


def label(cell: str | None) -> str:
    return "nan" if cell is None else cell.strip()


def number(cell: str | None) -> float | None:
    text = (cell or "").strip()
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if set(text) <= set("0123456789+-.eE") and math.isfinite(value) else None
    )


def day(cell: str | None) -> date | None:
    time_pattern = r"(?P<hour>\d\d?):(?P<minute>\d\d)"
    patterns = (
        rf"(?P<y>\d{{4}})-(?P<m>\d\d?)-(?P<d>\d\d?)"
        rf"([ T]{time_pattern}(:(?P<second>\d\d)(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?",
        rf"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{{4}})( {time_pattern}(:(?P<second>\d\d))?)?",
    )
    for pattern in patterns:
        if match := re.fullmatch(pattern, (cell or "").strip(), re.ASCII):
            parts = {name: int(text or 0) for name, text in match.groupdict().items()}
            try:
                time(parts["hour"], parts["minute"], parts["second"])
                return (
                    date(parts["y"], parts["m"], parts["d"])
                    if parts["y"] >= 1000
                    else None
                )
            except ValueError:
                return None
    return None


def resolve_headers(
    headers: Sequence[str | None],
) -> tuple[list[tuple[str, str, str]], bool]:
    """Return each column's normalized name, final name and match type, plus a rejection flag."""
    filled_headers = [
        header or f"Unnamed: {offset}" for offset, header in enumerate(headers)
    ]
    names = []
    for offset, header in enumerate(filled_headers):
        duplicate_count = filled_headers[:offset].count(header)
        names.append(
            " ".join(
                (f"{header}.{duplicate_count}" if duplicate_count else header)
                .lower()
                .split()
            )
        )

    matches = {}
    for target, final_name in HEADER_TO_COLUMN.items():
        candidates = [
            ("exact" if name == target else "substring", offset)
            for offset, name in enumerate(names)
            if name and offset not in matches and (name in target or target in name)
        ]
        if candidates:
            match_type, offset = min(candidates)
            matches[offset] = (final_name, match_type)
    columns = [
        (name, *matches.get(offset, (name, "extra")))
        for offset, name in enumerate(names)
    ]
    name_collisions = [
        name
        for name, _, match_type in columns
        if match_type == "extra" and name in HEADER_TO_COLUMN.values()
    ]
    return columns, len(set(names)) < len(names) or bool(name_collisions)


def map_cells_to_columns(
    headers: Sequence[str | None], cells: Sequence[str | None]
) -> dict[str, str]:
    """Return non-null cells by final column name, or an empty dict if the headers are rejected."""
    columns, is_rejected = resolve_headers(headers)
    pairs = [] if is_rejected else zip(columns, cells)
    return {final_name: cell for (_, final_name, _), cell in pairs if cell is not None}


def parse_sheet_records(rows: Iterable[dict[str, str]]) -> list[tuple]:
    records = []
    for row in map(dict, {frozenset(row.items()) for row in rows}):
        if service_day := day(row.get("service_date")):
            labels = label(row.get("site_name")), label(row.get("material_class"))
            weight = number(row.get("weight")) or 0.0
            records.append(
                (f"{service_day:%Y}", f"{service_day:%Y-%m}", *labels, weight)
            )
    return records


def waste_document(text: str | None) -> dict | None:
    document = _parse_strict_json(text)
    item_types = {"material_classes": str, "site_locations": str, "records": dict}
    if isinstance(document, dict):
        if all(
            _is_list_of(document.get(key), item_type)
            for key, item_type in item_types.items()
        ):
            return document
    return None


def efficiency_document(text: str | None) -> list[dict] | None:
    document = _parse_strict_json(text)
    return document if _is_list_of(document, dict) else None


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def _parse_strict_json(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def _is_list_of(value, item_type: type) -> bool:
    return isinstance(value, list) and all(
        isinstance(item, item_type) for item in value
    )
