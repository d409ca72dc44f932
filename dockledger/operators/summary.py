"""What the waste page shows: a total, a monthly trend and a grid of years by material class.

The three need not agree. The trend adds up to the total, but the grid leaves out other years and
records without a class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import checkpoint
from dockledger.functions.numbers import sum_or_zero
from dockledger.functions.text import is_placeholder
from dockledger.operators.ranking import with_position
from dockledger.operators.records import exclude_placeholders, sum_weight_by
from dockledger.operators.selections import (
    ALL,
    CHOICE_COLUMNS,
    EXCLUDED_LABELS,
    matches,
)

# The years on the axis of the annual chart.
CHART_YEARS = ("2024", "2025", "2026")


def total_weight(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum ``weight`` per group, defaulting to 0."""
    return records.groupBy(*by).agg(sum_or_zero("weight").alias("weight"))


def compute_monthly_trend(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the weight for each month that has records. Gaps are not filled."""
    return total_weight(
        records.filter(F.col("month_year").isNotNull()), [*by, "month_year"]
    )


def sum_by_year_and_class(
    records: DataFrame,
    classes: DataFrame,
    years: Sequence[str] = CHART_YEARS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the weight for each of the ``classes`` per year, filling missing combinations with 0."""
    key_cols = [*by, "year", "material_class"]
    grid = classes.withColumn("year", F.explode(F.array_distinct(F.lit(list(years)))))
    totals = total_weight(records.filter(F.col("year").isin(*years)), key_cols)
    return grid.join(totals, key_cols, "left").withColumn(
        "weight", F.zeroifnull("weight")
    )


def build_page_sections(
    views: DataFrame,
    records: DataFrame,
    classes: DataFrame,
    years: Sequence[str] = CHART_YEARS,
) -> DataFrame:
    """Build all three sections for each view, as rows of section, period, class and weight.

    ``views`` has one row per view, and its columns are the view key in ``records`` and
    ``classes``. Records may be pre-aggregated.
    """
    by, blank = views.columns, F.lit("")

    def build_section(
        name: str, totals: DataFrame, period: Column, material: Column
    ) -> DataFrame:
        columns = {"section": F.lit(name), "period": period, "material_class": material}
        return totals.withColumns(columns).select(*by, *columns, "weight")

    # Union in the view rows with null weights so that a view without records still gets a total.
    total = total_weight(views.unionByName(records, allowMissingColumns=True), by)
    annual = sum_by_year_and_class(records, classes, years, by)
    return (
        build_section("total", total, blank, blank)
        .union(
            build_section(
                "trend", compute_monthly_trend(records, by), F.col("month_year"), blank
            )
        )
        .union(build_section("annual", annual, F.col("year"), F.col("material_class")))
    )


def build_unfiltered_page(
    records: DataFrame, efficiency_series: DataFrame, years: Sequence[str] = CHART_YEARS
) -> DataFrame:
    """Build both tabs unfiltered: the three waste sections and ``efficiency``, with positions."""
    totals = checkpoint(sum_weight_by(records, "year", "month_year", "material_class"))
    view = records.sparkSession.range(1, numPartitions=1).drop("id")
    sections = build_page_sections(view, totals, _distinct_classes(totals), years)
    waste_rows = with_position(sections, ["period", "material_class"], by=["section"])
    efficiency_rows = efficiency_series.withColumnsRenamed(
        {"label": "period", "bio_weight": "weight"}
    ).withColumns({"section": F.lit("efficiency"), "material_class": F.lit("")})
    return waste_rows.unionByName(efficiency_rows, allowMissingColumns=True).select(
        "section",
        "position",
        "period",
        "material_class",
        "weight",
        "surg_hours",
        "metric",
    )


def summarize_selections(
    records: DataFrame,
    selections: Sequence[tuple[str, str]],
    years: Sequence[str] = CHART_YEARS,
) -> DataFrame:
    """Build the page for each ``(site, class)`` selection in a single pass over the records.

    Every selection's grid lists the classes found in the unfiltered records.
    """
    pairs = list(dict.fromkeys(selections))

    def to_choice_struct(pair: tuple[str, str]) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for value, name in zip(pair, CHOICE_COLUMNS))
        )

    def explode_selections(df: DataFrame) -> DataFrame:
        return df.select("*", F.inline(F.array(*map(to_choice_struct, pairs))))

    # Unselected sites only count towards ALL, so collapse them into one group to keep totals small.
    selected_site = F.when(
        F.col("site_name").isin([site for site, _ in pairs]), F.col("site_name")
    )
    collapsed = records.withColumn("site_name", selected_site)
    totals = checkpoint(
        sum_weight_by(collapsed, "year", "month_year", "site_name", "material_class")
    )

    matching_choices = F.array_compact(
        F.array(*(F.when(matches(*pair), to_choice_struct(pair)) for pair in pairs))
    )
    views = explode_selections(records.sparkSession.range(1, numPartitions=1)).drop(
        "id"
    )
    classes = explode_selections(_distinct_classes(totals))
    return build_page_sections(
        views, totals.select("*", F.inline(matching_choices)), classes, years
    )


def build_annual_charts(
    records: DataFrame, years: Sequence[str] = CHART_YEARS
) -> DataFrame:
    """Build the annual chart for every site choice, with a row per class and a column per year."""
    years = list(dict.fromkeys(years))
    key_cols = ["site_choice", "material_class"]
    year_aggs = [
        sum_or_zero(F.when(F.col("year") == year, F.col("weight"))) for year in years
    ]
    year_cols = [f"weight_{year}" for year in years]
    totals = checkpoint(
        records.groupBy("site_name", "material_class")
        .agg(*year_aggs)
        .toDF(*key_cols, *year_cols)
    )
    # The site list is small but the cross join expands it, so prevent partition coalescing.
    num_partitions = records.sparkSession.sparkContext.defaultParallelism
    selectable = totals.filter(
        ~F.col("site_choice").isin(*EXCLUDED_LABELS)
    ).repartition(num_partitions, "site_choice")
    totals_by_class = F.map_from_entries(
        F.collect_list(F.struct("material_class", F.struct(*year_cols)))
    )
    sites = selectable.groupBy("site_choice").agg(totals_by_class.alias("sums"))
    all_sites = (
        exclude_placeholders(totals, "material_class")
        .groupBy("material_class")
        .sum(*year_cols)
    )

    # Every chart lists every class, so the cross join yields the final rows and is never shuffled.
    class_totals = F.try_element_at("sums", "material_class")
    grid = sites.crossJoin(_distinct_classes(totals))
    per_site = grid.select(
        *key_cols, *(F.zeroifnull(class_totals[name]).alias(name) for name in year_cols)
    )
    return per_site.union(all_sites.select(F.lit(ALL), "*"))


def reconcile_grid(records: DataFrame, years: Sequence[str] = CHART_YEARS) -> DataFrame:
    """Split each site's total into annual chart weight, other years and unclassified weight."""
    weight = F.col("weight")
    is_chart_year = F.col("year").isin(*years)
    is_unclassified = is_placeholder("material_class")
    return records.groupBy("site_name").agg(
        sum_or_zero(weight).alias("total_weight"),
        sum_or_zero(F.when(is_chart_year & ~is_unclassified, weight)).alias(
            "grid_weight"
        ),
        sum_or_zero(F.when(~is_chart_year, weight)).alias("other_years_weight"),
        sum_or_zero(F.when(is_chart_year & is_unclassified, weight)).alias(
            "unclassified_weight"
        ),
    )


def _distinct_classes(totals: DataFrame) -> DataFrame:
    return (
        exclude_placeholders(totals, "material_class")
        .select("material_class")
        .distinct()
    )
