"""Build small XLSX files for tests."""

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Cell styles 0 to 4: General, a built-in date format, a custom date format, and two custom number formats.
STYLES_XML = rf"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="[$-409]d\-mmm\-yy;@"/>
<numFmt numFmtId="165" formatCode="0.0&quot; pounds&quot;"/>
<numFmt numFmtId="166" formatCode="[Red]0\ \l\b\s"/>
</numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>
<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
</cellXfs></styleSheet>"""

Sheet = Sequence[Sequence[str | float | None]] | str


def workbook(sheets: dict[str, Sheet], from_1904: bool = False) -> bytes:
    """Return XLSX workbook bytes from sheets given as rows of values or raw row XML."""
    shared_strings: dict[str, int] = {}
    parts = {"xl/styles.xml": STYLES_XML}
    sheet_elements = []
    relationships = [("styles", "styles.xml"), ("sharedStrings", "/xl/strings.xml")]
    for name, sheet in sheets.items():
        rows_xml = (
            sheet if isinstance(sheet, str) else _build_rows_xml(sheet, shared_strings)
        )
        # Number parts in reverse sheet order so readers must resolve them through relationships.
        part_path = f"worksheets/sheet{len(sheets) - len(sheet_elements)}.xml"
        parts[f"xl/{part_path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} r:id="r{len(relationships)}"/>'
        )
        relationships.append(("worksheet", part_path))

    string_items_xml = "".join(
        f"<si><t>{escape(text, {chr(13): '&#13;'})}</t></si>" for text in shared_strings
    )
    parts["xl/strings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{string_items_xml}</sst>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def _build_rows_xml(rows: Sheet, shared_strings: dict[str, int]) -> str:
    def build_cell_xml(address: str, value: str | float) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_no: int, values: Sequence) -> str:
        cells = (
            (f"{chr(ord('A') + col_idx)}{row_no}", v)
            for col_idx, v in enumerate(values)
        )
        cells_xml = "".join(
            build_cell_xml(address, value)
            for address, value in cells
            if value is not None
        )
        return f'<row r="{row_no}">{cells_xml}</row>' if cells_xml else ""

    return "".join(
        build_row_xml(row_no, values) for row_no, values in enumerate(rows, start=1)
    )


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries_xml = "".join(
        f'<Relationship Id="r{rel_id}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{entries_xml}</Relationships>'
