"""Cell text of one xlsx file (ECMA-376). Runs inside tasks, one file at a time."""

import io
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Texts that spreadsheet exports use for "no value".
NULL_STRINGS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}

# The size of the grid, and the built-in number formats that show a date or time.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

# Quoted text, escaped or padding characters, and colours or locales in a custom number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


class Workbook:
    """An open workbook. Damage of any kind surfaces as an exception."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main = dict(self._links("").values()).get("officeDocument", "xl/workbook.xml")
        book, links = self._parse(main), self._links(main)
        parts = dict(links.values())

        self._sheets: dict[str, str | None] = {}
        for sheet in book.find("{*}sheets"):
            link = next(
                (value for key, value in sheet.items() if key.endswith("}id")), None
            )
            self._sheets.setdefault(
                sheet.attrib["name"], links[link][1] if link in links else None
            )

        strings = self._parse(parts.get("sharedStrings", "xl/sharedStrings.xml"))
        self._strings = [_join_text_runs(item) for item in strings.iterfind("{*}si")]
        self._date_styles = _date_styles(
            self._parse(parts.get("styles", "xl/styles.xml"))
        )
        self._from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in book.iterfind("{*}workbookPr")
        )

    @property
    def sheet_names(self) -> list[str]:
        return list(self._sheets)

    def rows(self, sheet_name: str) -> list[list[str | None]]:
        """Row 1 up to the last row with a value. Each row ends at its last value."""
        filled: dict[int, list[str | None]] = {}
        row_no = 0
        with self._archive.open(self._sheets[sheet_name]) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag.endswith("}row") or element.tag == "row":
                    row_no = _check_bounds(int(element.get("r", row_no + 1)), MAX_ROWS)
                    if cells := self._cells(element):
                        filled[row_no] = cells
                    element.clear()
        return [
            filled.get(number, []) for number in range(1, max(filled, default=0) + 1)
        ]

    def _cells(self, row: Element) -> list[str | None]:
        namespace = row.tag.removesuffix("row")
        filled: dict[int, str] = {}
        col_no = 0
        for cell in row.findall(f"{namespace}c"):
            col_no = _check_bounds(
                _parse_column_number(cell.get("r", "")) or col_no + 1, MAX_COLUMNS
            )
            text = self._cell_text(cell, namespace)
            if text not in NULL_STRINGS:
                filled[col_no] = text
        return [filled.get(number) for number in range(1, max(filled, default=0) + 1)]

    def _cell_text(self, cell: Element, namespace: str) -> str:
        kind = cell.get("t", "n")
        stored = cell.findtext(f"{namespace}v")
        if kind == "inlineStr":
            return "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
        if kind == "e" or not stored:
            return ""
        if kind == "s":
            return self._strings[_check_bounds(int(stored) + 1, len(self._strings)) - 1]
        if kind == "b":
            return str(stored.strip() in ("1", "true"))
        if kind == "d":
            return _format_datetime(datetime.fromisoformat(stored).replace(tzinfo=None))
        if kind == "str":
            return stored
        if int(cell.get("s", 0)) in self._date_styles:
            return self._serial_text(float(stored))
        return _format_number(float(stored))

    def _serial_text(self, days: float) -> str:
        if self._from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # The 1900 system counts a 29 February 1900, day 60, that never was.
            epoch = datetime(1899, 12, 31 if days < 60 else 30)
        try:
            return _format_datetime(epoch + timedelta(days=days))
        except OverflowError:
            return ""

    def _parse(self, part: str) -> Element:
        """The root of an XML part; an empty element if the archive lacks the part."""
        if part not in self._archive.namelist():
            return Element("absent")
        return ElementTree.fromstring(self._archive.read(part))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """A part's relationships by id, each as its kind and the path that it points to."""
        folder, name = posixpath.split(part)
        return {
            link.get("Id"): (
                posixpath.basename(link.get("Type", "")),
                posixpath.normpath(
                    posixpath.join("/", folder, link.get("Target"))
                ).lstrip("/"),
            )
            for link in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }


def _date_styles(styles: Element) -> set[int]:
    is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom.get("formatCode", "")).split(";")[0]
        is_date[int(custom.get("numFmtId"))] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, number_format in enumerate(formats)
        if is_date.get(number_format)
    }


def _join_text_runs(item: Element) -> str:
    """Plain or formatted text, without phonetic guides."""
    pieces = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(piece.text or "" for piece in pieces)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _check_bounds(number: int, limit: int) -> int:
    if not 1 <= number <= limit:
        raise ValueError(f"position {number} is outside 1 to {limit}")
    return number


def _format_number(value: float) -> str:
    return format(Decimal(repr(value + 0.0)), "f").removesuffix(".0")


def _format_datetime(moment: datetime) -> str:
    nearest_second = (moment + timedelta(seconds=0.5)).replace(microsecond=0)
    return nearest_second.isoformat(" ").removesuffix(" 00:00:00")
