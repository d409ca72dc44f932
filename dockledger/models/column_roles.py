"""Infer column roles from cell values for sheets whose headers do not match exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import checkpoint, join_group_aggregates
from dockledger.functions.text import distinct_words, normalize_text
from dockledger.models.naive_bayes import NaiveBayes, features
from dockledger.operators.headers import REQUIRED_COLUMNS, TARGET_HEADERS
from dockledger.operators.sheets import filter_accepted_sheets

EXTRA_ROLE = "extra"

_COLUMN_KEY = ("sheet_id", "col_no", "resolved_role")


def predict_roles(layouts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return each non-empty column's header-resolved role and the role predicted from its cells.

    The model is trained on the sheets whose four required headers all match exactly, and is applied
    to all others. Headers and column numbers are not used as features.
    """
    cells = checkpoint(_count_cell_values(layouts, sheet_rows))
    training = cells.filter("is_exact").select("*", _cell_features("cell"))
    model = NaiveBayes.fit(training, "resolved_role")

    # Average over each column's cells so that its score does not depend on its length.
    to_score = cells.filter(~F.col("is_exact"))
    lengths = to_score.groupBy(*_COLUMN_KEY).agg(F.sum("count").alias("length"))
    examples = join_group_aggregates(to_score, lengths, _COLUMN_KEY).select(
        "*", _cell_features("cell")
    )
    predictions = model.predict(
        examples, list(_COLUMN_KEY), share=F.col("count") / F.col("length")
    )
    return predictions.select(*_COLUMN_KEY, F.col("prediction").alias("predicted_role"))


def _count_cell_values(layouts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Count each non-null value per column of the accepted sheets, up to the header width."""
    header_names = F.col("layout.normalized_names")
    missing_headers = F.array_except(F.lit(list(TARGET_HEADERS.values())), header_names)
    roles = F.transform("layout.final_names", _role)
    sheets = filter_accepted_sheets(layouts).select(
        "sheet_id",
        (F.size(missing_headers) == 0).alias("is_exact"),
        roles.alias("roles"),
    )
    cells_with_header = F.slice("cells", 1, F.size("roles"))
    cells = sheet_rows.join(sheets, "sheet_id").select(
        *sheets.columns, F.posexplode(cells_with_header).alias("offset", "cell")
    )
    cells_with_role = cells.filter(F.col("cell").isNotNull()).withColumns(
        {"col_no": F.col("offset") + 1, "resolved_role": F.get("roles", "offset")}
    )
    return cells_with_role.groupBy(*_COLUMN_KEY, "is_exact", "cell").count()


def _role(final_name: Column) -> Column:
    return F.when(final_name.isin(*REQUIRED_COLUMNS), final_name).otherwise(EXTRA_ROLE)


def _cell_features(column: str) -> Column:
    """Build word and shape features, e.g. shape ``9-9-9`` for a date or ``a a`` for two words."""
    shape = F.regexp_replace(
        F.regexp_replace(normalize_text(column), r"\p{L}+", "a"), r"\d+", "9"
    )
    return features(shape=F.array(shape), words=distinct_words(column))
