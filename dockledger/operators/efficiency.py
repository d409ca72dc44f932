"""The monthly index of biohazard pounds per operating-room hour.

The period is the only key shared by the waste log and the case log. Both logs are unioned into one
schema and aggregated together, which avoids a join. Only the partial sums of each period are
shuffled, so no facility or month can be a hot key. Log rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import with_column_evaluated_once
from dockledger.functions.numbers import coerce_number, net_sum, round_metric
from dockledger.functions.periods import (
    INDEX_FACTOR,
    MONTH_NAMES,
    calendar_month,
    clean_year,
    month_number,
    period_label,
    lenient_calendar_month,
    scaled_ratio,
    year_number,
)
from dockledger.functions.text import clean_text
from dockledger.operators.ranking import with_position
from dockledger.sources.documents import POINT_KEYS

PERIOD_COLUMNS = ("year", "month")
_RAW_PERIOD_COLUMNS = ("year_text", "month_text")
# Maps each log's measure column to its row count column.
ROW_COUNT_COLUMNS = {"bio_weight": "bio_rows", "surg_hours": "case_rows"}
# Only hours are used as a denominator, so only they need offsetting values to sum to exactly zero.
_SUM_FUNCTIONS = {"bio_weight": F.sum, "surg_hours": net_sum}


def with_period(df: DataFrame) -> DataFrame:
    """Add cleaned ``year`` and ``month`` strings. Case is preserved and null becomes ``nan``."""
    return df.withColumns(
        {"year": clean_year("year_text"), "month": clean_text("month_text")}
    )


def aggregate_monthly_biowaste(
    biowaste: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``bio_rows`` and ``bio_weight`` per period. Unparseable weights count as 0."""
    return merge_raw_period_sums(
        _aggregate_raw_entries(_select_biowaste_entries(biowaste, by), by), by
    )


def aggregate_monthly_surgery_hours(
    cases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``case_rows`` and ``surg_hours`` per period. Unparseable durations count as 0."""
    return merge_raw_period_sums(
        _aggregate_raw_entries(_select_case_entries(cases, by), by), by
    )


def sum_by_period(
    biowaste: DataFrame, cases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate both logs by period. A log's sum is null for periods in which it has no rows."""
    return merge_raw_period_sums(sum_by_raw_period(biowaste, cases, by), by)


def sum_by_raw_period(
    biowaste: DataFrame, cases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate both logs by raw period, so each distinct value is cleaned only once."""
    entries = _select_biowaste_entries(biowaste, by).unionByName(
        _select_case_entries(cases, by), allowMissingColumns=True
    )
    return _aggregate_raw_entries(entries, by)


def merge_raw_period_sums(raw_sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate the output of ``sum_by_raw_period`` by cleaned period."""
    return (
        with_period(raw_sums)
        .groupBy(*by, *PERIOD_COLUMNS)
        .agg(*summed_measures(_get_measure_columns(raw_sums)))
    )


def summed_measures(measures: Sequence[str] = tuple(ROW_COUNT_COLUMNS)) -> list[Column]:
    """Return aggregate expressions that roll up the output of ``sum_by_period``."""
    counts = [
        F.sum(ROW_COUNT_COLUMNS[name]).alias(ROW_COUNT_COLUMNS[name])
        for name in measures
    ]
    return counts + [_SUM_FUNCTIONS[name](name).alias(name) for name in measures]


def in_both_logs() -> Column:
    return (F.col("bio_rows") > 0) & (F.col("case_rows") > 0)


def with_coverage_status(sums: DataFrame) -> DataFrame:
    """Add a ``status`` column indicating which logs contain the period."""
    status = F.when(in_both_logs(), "both").when(F.col("bio_rows") > 0, "waste_only")
    return sums.withColumn("status", status.otherwise("cases_only"))


def index_ratio(factor: float = INDEX_FACTOR) -> Column:
    """Return the unrounded index for an aggregated row."""
    return scaled_ratio(F.col("bio_weight"), F.col("surg_hours"), factor)


def get_matched_periods(sums: DataFrame, factor: float = INDEX_FACTOR) -> DataFrame:
    """Return the periods present in both logs, with their ``label`` and rounded ``metric``."""
    return sums.filter(in_both_logs()).withColumns(
        {
            "label": period_label("month", "year"),
            "metric": round_metric(index_ratio(factor)),
        }
    )


def period_order() -> list[Column]:
    """Return sort keys: year and month numbers where parseable, then their text as tiebreakers."""
    year, month = map(F.col, PERIOD_COLUMNS)
    return [year_number(year), month_number(month), year, month]


def build_efficiency_series(
    biowaste: DataFrame, cases: DataFrame, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Build the overall index series, with each period's chronological ``position``."""
    return with_position(
        get_matched_periods(sum_by_period(biowaste, cases), factor), period_order()
    )


def build_efficiency_series_by(
    biowaste: DataFrame, cases: DataFrame, owner: str, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Build one series per value of the ``owner`` column, such as a facility or a workbook."""
    periods = get_matched_periods(sum_by_period(biowaste, cases, [owner]), factor)
    owner_window = Window.partitionBy(owner).orderBy(period_order())
    return periods.withColumn("position", F.row_number().over(owner_window))


def project_efficiency(series: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols``, ``position`` and the four published columns."""
    return series.select(*keep_cols, "position", *POINT_KEYS)


def operating_months(
    biowaste: DataFrame, cases: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return sums for strictly parsed calendar months present in both logs with positive hours."""
    sums = sum_by_period(biowaste, cases, by).filter(
        in_both_logs() & (F.col("surg_hours") > 0)
    )
    return filter_calendar_periods(sums).select(
        *by, *PERIOD_COLUMNS, "month_year", "bio_weight", "surg_hours"
    )


def filter_calendar_periods(df: DataFrame) -> DataFrame:
    """Add ``month_year`` and keep the rows whose period strictly parses as a calendar month."""
    parsed = with_column_evaluated_once(
        df, "month_year", calendar_month(*map(F.col, PERIOD_COLUMNS))
    )
    return parsed.filter(F.col("month_year").isNotNull())


def build_repaired_series(sums: DataFrame, factor: float = INDEX_FACTOR) -> DataFrame:
    """Re-aggregate period sums by leniently parsed (best-guess) calendar month."""
    parsed = with_column_evaluated_once(
        sums, "month_year", lenient_calendar_month(*map(F.col, PERIOD_COLUMNS))
    )
    row_count = F.col("bio_rows") + F.col("case_rows")
    repaired_count = F.when(F.col("month").isin(*MONTH_NAMES), 0).otherwise(row_count)
    months = (
        parsed.filter(F.col("month_year").isNotNull())
        .groupBy("month_year")
        .agg(*summed_measures(), F.sum(repaired_count).alias("repaired_rows"))
    )
    matched = months.filter(in_both_logs()).withColumn("ratio", index_ratio(factor))
    return matched.select(
        "month_year", "bio_weight", "surg_hours", "ratio", "repaired_rows"
    )


def _select_biowaste_entries(biowaste: DataFrame, by: Sequence[str]) -> DataFrame:
    return biowaste.select(
        *by, *_RAW_PERIOD_COLUMNS, coerce_number("weight_lbs").alias("bio_weight")
    )


def _select_case_entries(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    return cases.select(
        *by, *_RAW_PERIOD_COLUMNS, coerce_number("surgery_hours").alias("surg_hours")
    )


def _aggregate_raw_entries(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    return entries.groupBy(*by, *_RAW_PERIOD_COLUMNS).agg(
        *(
            F.count(name).alias(ROW_COUNT_COLUMNS[name])
            for name in _get_measure_columns(entries)
        ),
        *(
            _SUM_FUNCTIONS[name](name).alias(name)
            for name in _get_measure_columns(entries)
        ),
    )


def _get_measure_columns(df: DataFrame) -> list[str]:
    return [name for name in ROW_COUNT_COLUMNS if name in df.columns]
