"""Helpers for surgical log periods, which are entered as free-text year and month fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockledger.functions.numbers import coerce_number, format_quantity
from dockledger.functions.text import clean_text

# English month names in calendar order.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Fraction of the biohazard weight included in the index.
INDEX_FACTOR = 0.7
# Sort year for periods whose year cannot be parsed.
FALLBACK_YEAR = 2024

# Prefixes for a chart point's weight and hours captions.
WEIGHT_CAPTION = "Raw Biohaz Weight: "
HOURS_CAPTION = "Total Surgery Volume: "


def clean_year(cell: Column | str) -> Column:
    """Clean a year label, removing the trailing ``.0`` that spreadsheets add to numbers."""
    return F.regexp_replace(clean_text(cell), r"\.0\z", "")


def period_label(month: Column | str, year: Column | str) -> Column:
    """Build a chart label such as ``October 2024``."""
    return F.concat_ws(" ", month, year)


def month_number(month: Column) -> Column:
    """Map an exact month name to 1-12. Any other text defaults to 1 and sorts with January."""
    return F.coalesce(_position_or_null(MONTH_NAMES, month), F.lit(1))


def year_number(year: Column, default: int = FALLBACK_YEAR) -> Column:
    """Parse the year as a numeric sort key."""
    return coerce_number(year, default)


def calendar_month(year: Column, month: Column) -> Column:
    """Return ``yyyy-MM`` for a four-digit year and an exact month name, otherwise null."""
    return _month_key(year, _position_or_null(MONTH_NAMES, month))


def lenient_calendar_month(year: Column, month: Column) -> Column:
    """Like ``calendar_month``, but ignore case and also accept three-letter names and 1-12."""
    names = tuple(name.lower() for name in MONTH_NAMES)
    month_num = F.coalesce(
        _position_or_null(names, F.lower(month)),
        _position_or_null(tuple(name[:3] for name in names), F.lower(month)),
        F.when(month.rlike(r"\A(?:0?[1-9]|1[0-2])\z"), month).cast("bigint"),
    )
    return _month_key(year, month_num)


def scaled_ratio(weight: Column, hours: Column, factor: float = INDEX_FACTOR) -> Column:
    """Return pounds per hour times ``factor``, or null for 0 hours since JSON has no infinity."""
    return F.try_divide(weight * factor, hours)


def period_captions(weight: Column, hours: Column) -> list[Column]:
    """Build the ``weight_caption`` and ``hours_caption`` columns for a chart point."""
    return [
        F.concat(F.lit(WEIGHT_CAPTION), format_quantity(weight, "lbs")).alias(
            "weight_caption"
        ),
        F.concat(F.lit(HOURS_CAPTION), format_quantity(hours, "Hours")).alias(
            "hours_caption"
        ),
    ]


def _position_or_null(names: tuple[str, ...], text: Column) -> Column:
    return F.nullif(F.array_position(F.lit(list(names)), text), F.lit(0))


def _month_key(year: Column, month_num: Column) -> Column:
    key = F.concat(year, F.lit("-"), F.lpad(month_num.cast("string"), 2, "0"))
    return F.when(year.rlike(r"\A\d{4}\z"), key)
