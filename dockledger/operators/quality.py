"""Data quality checks for rows that cleaning drops, defaults to zero or double-counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import (
    checkpoint,
    join_group_aggregates,
    with_column_evaluated_once,
)
from dockledger.functions.dates import (
    FALLBACK_DATE_FORMATS,
    coerce_date,
    match_date_format,
)
from dockledger.functions.numbers import coerce_number, plain_number
from dockledger.functions.text import clean_text, digest, truncate_digest, strip
from dockledger.operators.ranking import get_top_n_per_group, compute_order_statistics
from dockledger.operators.records import (
    LINE_ID_COLUMNS,
    cell_columns,
    exclude_placeholders,
    dedupe_keep_first,
    is_blank,
)

POUNDS_PER_KILOGRAM = 2.20462
_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"
# Weight formats that cleaning cannot parse but whose intended value is recoverable.
RECOVERABLE_WEIGHT_PATTERNS = {
    "grouped": r"\A-?\d{1,3}(?:,\d{3})++(?:\.\d+)?\z",
    "pounds": rf"(?i)\A{_NUMBER_PATTERN} *lbs?\z",
    "kilograms": rf"(?i)\A{_NUMBER_PATTERN} *kg\z",
}

PICKUP_KEY_COLUMNS = (
    "manifest_no",
    "service_day",
    "site_name",
    "material_class",
    "weight",
)

MAX_FILING_AGE_DAYS = 730
MIN_OUTLIER_GROUP = 20
OUTLIER_IQR_MULTIPLIER = 3.0
AUDIT_SAMPLE_SIZE = 20


def find_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return each line dropped by cleaning, with its raw cells and first applicable ``reason``.

    Lines are joined to first occurrences by line ID rather than by cell values, so a row with
    millions of duplicates is not a hot key. The join key is a block of 64 consecutive lines, which
    compress well together, and each block's first occurrences are stored as a bitmask. Only this
    join shuffles the cell text.
    """
    block_id = F.shiftright("row_no", 6)
    row_bit = F.expr("shiftleft(1L, int(row_no & 63))")
    blocks = dedupe_keep_first(_hash_text_cells(lines)).groupBy(
        "delivery_id", block_id.alias("_block")
    )
    bitmasks = blocks.agg(F.bit_or(row_bit).alias("_firsts")).hint("shuffle_hash")
    joined = lines.withColumn("_block", block_id).join(
        bitmasks, ["delivery_id", "_block"], "left"
    )
    reason = (
        F.when(is_blank(lines), "blank")
        .when(F.zeroifnull(row_bit.bitwiseAND(F.col("_firsts"))) == 0, "duplicate")
        .when(clean_text("service_date", missing="") == "", "missing_date")
        .when(coerce_date("service_date").isNull(), "bad_date")
    )
    classified = joined.select(
        *LINE_ID_COLUMNS, "_block", *cell_columns(lines), reason.alias("reason")
    )
    return classified.dropna(subset="reason").distinct().drop("_block")


def _hash_text_cells(lines: DataFrame) -> DataFrame:
    """Replace all string cells with one truncated hash, which is enough to detect duplicates.

    The raw bytes are hashed, since decoding would make different malformed characters equal.
    """
    dtypes = dict(lines.dtypes)
    string_cols = [name for name in cell_columns(lines) if dtypes[name] == "string"]
    text_hash = truncate_digest(
        digest(*(F.col(name).cast("binary") for name in string_cols))
    )
    return lines.withColumn("_texts", text_hash).drop(*string_cols)


def reparse_invalid_dates(
    lines: DataFrame, formats: Sequence[str] = FALLBACK_DATE_FORMATS
) -> DataFrame:
    """Reparse lines dropped for an invalid date, using the first match in ``formats``."""
    invalid_lines = lines.filter(
        (strip("service_date") != "") & coerce_date("service_date").isNull()
    )
    parsed = with_column_evaluated_once(
        dedupe_keep_first(invalid_lines),
        "read",
        match_date_format("service_date", formats),
    )
    return parsed.select(
        *LINE_ID_COLUMNS,
        "service_date",
        F.col("read.form").alias("date_form"),
        F.col("read.day").alias("service_day"),
        clean_text("site_name").alias("site_name"),
        clean_text("material_class").alias("material_class"),
        coerce_number("weight_lbs").alias("weight"),
    )


def compute_line_funnel(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the blank, duplicate, undated and kept lines in each delivery."""
    raw_counts = (
        lines.select(*LINE_ID_COLUMNS, is_blank(lines).alias("blank"))
        .distinct()
        .groupBy("delivery_id")
        .agg(F.count("*").alias("line_count"), F.count_if("blank").alias("blank_lines"))
    )
    has_valid_date = F.col("dated")
    deduped_totals = (
        dedupe_keep_first(lines.filter(~is_blank(lines)))
        .withColumn("dated", coerce_date("service_date").isNotNull())
        .groupBy("delivery_id")
        .agg(
            F.count_if(~has_valid_date).alias("undated_lines"),
            F.count_if(has_valid_date).alias("kept_lines"),
            F.count_if(has_valid_date & plain_number("weight_lbs").isNull()).alias(
                "zeroed_lines"
            ),
            F.sum(F.when(has_valid_date, coerce_number("weight_lbs"))).alias("weight"),
        )
    )
    funnel = (
        raw_counts.join(deduped_totals, "delivery_id", "left")
        .join(deliveries.select("delivery_id", "file_path"), "delivery_id", "full")
        .fillna(0)
    )
    # Count duplicates by subtraction to avoid joining first occurrences back to all lines.
    non_duplicate_count = (
        F.col("blank_lines") + F.col("undated_lines") + F.col("kept_lines")
    )
    return funnel.select(
        "delivery_id",
        "file_path",
        "line_count",
        "blank_lines",
        (F.col("line_count") - non_duplicate_count).alias("duplicate_lines"),
        "undated_lines",
        "kept_lines",
        "zeroed_lines",
        "weight",
    )


def with_recoverable_weight(records: DataFrame) -> DataFrame:
    """Add an unparseable weight's intended value as ``recoverable_lbs``, and the failure ``reason``.

    A plain number matches none of the recoverable patterns, so it gets 0.
    """
    text, reason = F.col("text"), F.col("reason")
    format_matches = [
        F.when(text.rlike(pattern), name)
        for name, pattern in RECOVERABLE_WEIGHT_PATTERNS.items()
    ]
    classified = records.withColumn(
        "text", clean_text("weight_lbs", missing="")
    ).withColumn(
        "reason",
        F.coalesce(F.when(text == "", "missing"), *format_matches, F.lit("other")),
    )
    numeric_text = F.when(
        reason.isin(*RECOVERABLE_WEIGHT_PATTERNS),
        F.regexp_replace(text, r"[^-.\d]", ""),
    )
    lbs_per_unit = F.when(reason == "kilograms", POUNDS_PER_KILOGRAM).otherwise(1.0)
    return classified.withColumn(
        "recoverable_lbs", F.zeroifnull(numeric_text.cast("double") * lbs_per_unit)
    )


def summarize_unparseable_weights(records: DataFrame) -> DataFrame:
    """Count weights defaulted to 0 and sum their recoverable pounds, per site and failure reason."""
    return (
        with_recoverable_weight(records.filter(plain_number("weight_lbs").isNull()))
        .groupBy("site_name", "reason")
        .agg(
            F.count("*").alias("record_count"),
            F.sum("recoverable_lbs").alias("recoverable_lbs"),
        )
    )


def find_misdated_records(
    records_with_ids: DataFrame,
    deliveries: DataFrame,
    max_age_days: int = MAX_FILING_AGE_DAYS,
) -> DataFrame:
    """Return records dated after their first line landed, or over ``max_age_days`` days before."""
    age_days = F.datediff(F.col("landed_at").cast("date"), "service_day")
    problem = F.when(age_days < 0, "future").when(age_days > max_age_days, "too_old")
    classified = records_with_ids.join(deliveries, "delivery_id").withColumn(
        "problem", problem
    )
    return classified.dropna(subset="problem").select(
        *LINE_ID_COLUMNS,
        "file_path",
        "site_name",
        "service_day",
        "landed_at",
        "weight",
        "problem",
    )


def find_duplicate_pickups(records: DataFrame) -> DataFrame:
    """Return numbered pickups that are duplicates after cleaning, with their overcounted weight."""
    copies = F.col("copies")
    pickup_counts = (
        _select_numbered_pickups(records)
        .groupBy(*PICKUP_KEY_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    return pickup_counts.filter(copies > 1).withColumn(
        "excess_weight", F.col("weight") * (copies - 1)
    )


def find_conflicting_manifests(records: DataFrame) -> DataFrame:
    """Return manifest numbers whose records differ in day, site, class or weight."""
    versions = checkpoint(_select_numbered_pickups(records).distinct())
    version_counts = versions.groupBy("manifest_no").agg(
        F.count("*").alias("version_count")
    )
    # Multiple distinct counts expand their input, so filter to the few conflicting manifests first.
    conflicts = join_group_aggregates(
        versions, version_counts.filter(F.col("version_count") > 1), ["manifest_no"]
    )
    return conflicts.groupBy("manifest_no", "version_count").agg(
        F.count_distinct("service_day").alias("day_count"),
        F.count_distinct("site_name").alias("site_count"),
        F.count_distinct("material_class").alias("class_count"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )


def find_high_weight_outliers(
    records_with_ids: DataFrame, iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return records whose weight exceeds ``Q3 + iqr_multiplier * IQR`` for their group.

    Quartiles are exact and computed over the positive weights of each class and container type.
    """
    group_cols = ["material_class", "container_type"]
    positive_weights = checkpoint(
        records_with_ids.withColumn(
            "container_type", clean_text("container_type")
        ).select(*LINE_ID_COLUMNS, *group_cols, "weight")
    ).filter(F.col("weight") > 0)

    rank_fns = {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(n * 3 / 4)}
    quartiles = compute_order_statistics(
        positive_weights.groupBy(*group_cols, "weight").count(),
        group_cols,
        "weight",
        rank_fns,
    )
    upper_limit = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    limits = quartiles.filter(F.col("group_count") >= MIN_OUTLIER_GROUP).select(
        *group_cols, upper_limit.alias("upper_limit")
    )
    joined = join_group_aggregates(positive_weights, limits, group_cols).select(
        *positive_weights.columns, "upper_limit"
    )
    return joined.filter(F.col("weight") > F.col("upper_limit"))


def sample_per_site(
    records_with_ids: DataFrame, sample_size: int = AUDIT_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a uniform random sample of up to ``sample_size`` records per site.

    Records are ordered by a seeded hash of their first line's ID, so the sample depends on the seed
    and not on row order, partitioning or task retries.
    """
    columns = (*LINE_ID_COLUMNS, "site_name", "month_year", "weight")
    population = exclude_placeholders(
        checkpoint(records_with_ids.select(*columns)), "site_name"
    )
    sort_key = F.xxhash64(F.lit(seed), *LINE_ID_COLUMNS)
    sampled = get_top_n_per_group(
        population, sample_size, order=[sort_key, *LINE_ID_COLUMNS], by=["site_name"]
    )
    site_size = F.col("count")
    return sampled.join(population.groupBy("site_name").count(), "site_name").select(
        *columns,
        (site_size / F.least(site_size, F.lit(sample_size))).alias("stands_for"),
    )


def _select_numbered_pickups(records: DataFrame) -> DataFrame:
    stripped = records.withColumn("manifest_no", strip("manifest_no"))
    return stripped.filter(F.col("manifest_no") != "").select(*PICKUP_KEY_COLUMNS)
