"""Cleaning, normalization and hashing of labels and other cell text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus U+001C to U+001F. The ideographic space (U+3000) is the highest of these.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))
# The same characters as a regex character class.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

MISSING_LABEL = "nan"
# Labels for missing values. They are included in totals but never offered as selectable options.
PLACEHOLDERS = (MISSING_LABEL, "")


def strip(cell: Column | str) -> Column:
    """Strip leading and trailing whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def clean_text(cell: Column | str, missing: str = MISSING_LABEL) -> Column:
    """Strip a cell and replace null with ``missing``, preserving case and inner whitespace."""
    return F.coalesce(strip(cell), F.lit(missing))


def normalize_text(cell: Column | str) -> Column:
    """Strip, lowercase, and collapse each run of whitespace to a single space."""
    return F.regexp_replace(F.lower(strip(cell)), f"{SPACE}+", " ")


def fold_label(label: Column | str) -> Column:
    """Apply Unicode NFC, then ``normalize_text``. Uses a pandas UDF, so run it on distinct labels."""
    normalize_nfc = F.pandas_udf(lambda labels: labels.str.normalize("NFC"), "string")
    return normalize_text(normalize_nfc(label))


def is_placeholder(label: str) -> Column:
    """Check whether the named label column holds a missing-value placeholder."""
    return F.col(label).isin(*PLACEHOLDERS)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words in the full text, or an empty array for null."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.array_distinct(words)


def digest(*values: Column | str) -> Column:
    """Compute an order-sensitive 32-byte SHA-256 digest. Null and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def truncate_digest(full_digest: Column | str) -> Column:
    """Keep the first 16 bytes. The collision probability among a trillion digests is about 1e-15."""
    return F.substring(full_digest, 1, 16)
