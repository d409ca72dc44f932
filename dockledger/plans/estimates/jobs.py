"""Jobs that fit models to the waste records, surgical logs and text sheets."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.models import (
    column_roles,
    forecast,
    material_class,
    missing_months,
    peer_groups,
    service_lines,
    weights,
)
from dockledger.operators.headers import with_layout
from dockledger.operators.summary import CHART_YEARS
from dockledger.plans.inputs import load_identified_records, load_logs, load_records
from dockledger.sources.tables import SHEET_HEADERS, SHEET_ROWS

FIRST_YEAR = int(CHART_YEARS[0])
CURRENT_YEAR = int(CHART_YEARS[-1])


def material_class_model(
    spark: SparkSession, tables: str, test_from: int = CURRENT_YEAR
) -> DataFrame:
    """Suggest the material class of records that lack one, which the annual chart leaves out.

    Returns the ``unlabelled`` records and, as a ``test``, the labelled ones from the year
    ``test_from`` on, which the model has not seen.
    """
    return material_class.suggest_classes(
        load_identified_records(spark, tables), test_from
    )


def weight_imputation(
    spark: SparkSession, tables: str, test_from: int = CURRENT_YEAR
) -> DataFrame:
    """Impute missing or unparseable pickup weights (in pounds), which otherwise count as 0.

    Returns the ``missing`` weights and a held-out ``test`` set of known weights from the year
    ``test_from`` onward.
    """
    return weights.impute_weights(load_identified_records(spark, tables), test_from)


def missing_month_estimates(
    spark: SparkSession,
    tables: str,
    first_year: int = FIRST_YEAR,
    last_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Estimate waste for the months a site did not report, so annual totals are complete.

    One row per site and missing month. The estimate scales the site's baseline by that month's
    relative volume at other sites.
    """
    records = load_records(spark, tables)
    return missing_months.estimate_missing_months(records, first_year, last_year)


def waste_forecast(
    spark: SparkSession,
    tables: str,
    year: int = CURRENT_YEAR,
    horizon: int = forecast.HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each site's monthly waste from January of ``year`` and compare it with actuals.

    Covers ``horizon`` months for sites that reported in at least six months of the previous year.
    """
    return forecast.forecast_sites(load_records(spark, tables), year, horizon)


def site_mix_clusters(
    spark: SparkSession,
    tables: str,
    groups: int = peer_groups.NUM_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Cluster sites into peer groups by material mix so similar sites can be compared.

    One row per site with at least 30 weighed records. A large distance indicates an outlier.
    """
    return peer_groups.cluster_sites(load_records(spark, tables), groups, seed)


def missorted_waste_review(
    spark: SparkSession, tables: str, min_odds: float = material_class.MIN_ODDS_AGAINST
) -> DataFrame:
    """Build a segregation review queue of pickups whose values are atypical for their class.

    One row per flagged pickup, most suspicious first, with the anomalous values and likely class.
    """
    return material_class.build_review_queue(
        load_identified_records(spark, tables), min_odds
    )


def service_line_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate biohazard pounds per hour for each surgical specialty from monthly totals.

    One row per specialty. Rates are non-negative and shared across all facilities.
    """
    return service_lines.fit_rates(*load_logs(spark, tables))


def column_role_model(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the date, site, class and weight columns of nonstandard sheets from cell values.

    One row per non-empty column of each such sheet. An ``extra`` column with a different predicted
    role is probably a required column with an unrecognized header.
    """
    layouts = with_layout(SHEET_HEADERS.read(spark, tables))
    return column_roles.predict_roles(layouts, SHEET_ROWS.read(spark, tables))
