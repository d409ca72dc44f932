"""Service date parsing and ``yyyy-MM`` month keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockledger.functions.periods import MONTH_NAMES
from dockledger.functions.text import SPACE, strip

_YEAR = r"([1-9]\d{3})"
_HOURS_MINUTES = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d"
_ISO_TIME = rf"[ T]{_HOURS_MINUTES}(?:{_SECONDS}(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?"
_ISO_DATE = rf"{_YEAR}-(\d\d?)-(\d\d?)(?:{_ISO_TIME})?"
_US_DATE = rf"(\d\d?)/(\d\d?)/{_YEAR}(?: {_HOURS_MINUTES}(?:{_SECONDS})?)?"

# A single replacement normalizes ISO and US dates to year-month-day and any other text to "--".
_DATE_OR_ANY_PATTERN = rf"(?s)\A{SPACE}*+(?:{_ISO_DATE}|{_US_DATE}|.*){SPACE}*+\z"
_YMD_REPLACEMENT = "$1$6-$2$4-$3$5"
_NO_DATE = "--"

# Other date formats used by docks. Where formats are ambiguous, the more likely one comes first.
FALLBACK_DATE_FORMATS = (
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yy",
    "d/M/yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
    "MMM d, yyyy",
    "MMM d yyyy",
    "d MMM yyyy",
    "yyyy-MM",
)
_FIELD_PATTERNS = {
    "yyyy": _YEAR,
    "yy": r"(\d\d)",
    "MMM": "(" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + ")",
    "MM": r"(\d\d)",
    "M": r"(\d\d?)",
    "dd": r"(\d\d)",
    "d": r"(\d\d?)",
}


def coerce_date(cell: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse a ``yyyy-M-d`` or ``M/d/yyyy`` date, returning null if it is invalid.

    A trailing time or offset is ignored. Cells are parsed independently, so formats can be mixed.
    Bare numbers such as ``45570`` are not dates. Additional ``formats`` are tried as fallbacks.
    """
    normalized = F.regexp_replace(cell, _DATE_OR_ANY_PATTERN, _YMD_REPLACEMENT)
    parsed_date = F.nullif(normalized, F.lit(_NO_DATE)).try_cast("date")
    return F.coalesce(
        parsed_date, *(parse_date_with_format(cell, fmt) for fmt in formats)
    )


def parse_date_with_format(cell: Column | str, fmt: str) -> Column:
    """Parse a whole stripped cell with ``fmt``; null unless it is a valid date in years 1000-9999.

    ``yy`` means 20yy, and ``MMM`` matches a full or three-letter English month name, ignoring case.
    Formats without a day default to the first of the month. Spark's built-in patterns are either
    more lenient or raise errors.
    """
    tokens = re.findall(r"(?s)y+|M+|d+|.", fmt)
    fields = [token for token in tokens if token[0] in "yMd"]
    field_types = "".join(sorted(field[0] for field in fields))
    if field_types not in ("Mdy", "My") or not set(fields) <= _FIELD_PATTERNS.keys():
        raise ValueError(
            f"{fmt!r} needs one year and one month, out of {list(_FIELD_PATTERNS)}"
        )
    pattern = "".join(
        _FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )

    date_parts = {"d": F.lit("1")}
    for group, field in enumerate(fields, start=1):
        text = F.regexp_extract(strip(cell), rf"(?i)\A{pattern}\z", group)
        if field == "MMM":
            month_abbrs = F.lit([name[:3].lower() for name in MONTH_NAMES])
            text = F.array_position(month_abbrs, F.lower(F.substring(text, 1, 3))).cast(
                "string"
            )
        date_parts[field[0]] = F.concat(F.lit("20"), text) if field == "yy" else text
    parsed_date = F.concat_ws(
        "-", date_parts["y"], date_parts["M"], date_parts["d"]
    ).try_cast("date")
    return F.when(strip(cell).rlike(rf"(?i)\A{pattern}\z"), parsed_date)


def match_date_format(cell: Column | str, formats: Sequence[str]) -> Column:
    """Return a struct of the first matching format (``form``) and parsed date (``day``), or null."""
    dates = {fmt: parse_date_with_format(cell, fmt) for fmt in formats}
    matches = (
        F.when(date.isNotNull(), F.struct(F.lit(fmt), date))
        for fmt, date in dates.items()
    )
    return F.coalesce(*matches, F.lit(None)).cast("struct<form:string,day:date>")


def month_key(date_col: Column) -> Column:
    """Extract ``yyyy-MM`` from a date or timezone-naive timestamp."""
    return F.substring(date_col.cast("string"), 1, 7)


def year_key(date_col: Column) -> Column:
    """Extract ``yyyy`` from a date, timezone-naive timestamp or month key."""
    return F.substring(date_col.cast("string"), 1, 4)


def month_index(month_year: Column | str) -> Column:
    """Convert a month key to months since year 0, so that months can be subtracted."""
    year = F.substring(month_year, 1, 4).cast("int")
    return year * 12 + F.substring(month_year, 6, 2).cast("int") - 1


def month_from_index(index: Column) -> Column:
    """Convert a month index back to a month key. Inverse of ``month_index``."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)
