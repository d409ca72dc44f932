"""Locate, merge and replace text spans using built-in Spark functions.

A span is a row with zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets. All
operations are linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost regex matches, each with its ``value`` and preceding ``gap`` length."""
    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    pairs = F.zip_with(
        values,
        F.split(text, pattern),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")),
    )
    return F.filter(pairs, lambda pair: pair["value"].isNotNull())


def matches_to_spans(
    df: DataFrame, match_array: Column, by: Sequence[str]
) -> DataFrame:
    """Explode ``matches`` output into spans with their ``value``. ``by`` must be a unique key."""
    exploded = df.select(*by, F.posexplode(match_array).alias("number", "match"))
    value = F.col("match.value")
    window = (
        Window.partitionBy(*by)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = exploded.select(
        *by, value, F.sum(F.col("match.gap") + F.length(value)).over(window)
    )
    with_end = with_end.toDF(*by, "value", "end")
    return with_end.select(
        *by, (F.col("end") - F.length("value")).alias("start"), "end", "value"
    )


def drop_nested_spans(
    spans: DataFrame, by: str, tiebreakers: Sequence[Column | str] = ()
) -> DataFrame:
    """Drop spans contained in another span of the same text, and add ``new_start``.

    ``new_start`` is the span's first offset not covered by an earlier span. Among spans with equal
    offsets, the first in ``tiebreakers`` order is kept.
    """
    window = Window.partitionBy(by).orderBy("start", F.desc("end"), *tiebreakers)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    clipped = spans.withColumn("new_start", F.greatest("start", prev_max_end))
    return clipped.filter(F.col("new_start") < F.col("end"))


def collect_edits(spans: DataFrame, by: str) -> DataFrame:
    """Collect each text's spans and their ``replacement`` as sorted, non-overlapping ``edits``."""
    edit = F.struct(F.col("new_start").alias("start"), "end", "replacement")
    disjoint = drop_nested_spans(spans, by, ["replacement"])
    return disjoint.groupBy(by).agg(F.sort_array(F.collect_list(edit)).alias("edits"))


def apply_edits(text: Column, edits: Column, units: Column | None = None) -> Column:
    """Apply ``edits`` from ``collect_edits``, or return the text unchanged if ``edits`` is null.

    Offsets refer to code points, or to the elements of ``units`` if a custom split is provided.
    """

    def rebuild(parts: Column) -> Column:
        def get_text_before(edit_index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(edits, edit_index - 1)["end"], F.lit(0))
            length = (end - start).cast("int")
            return F.array_join(F.slice(parts, (start + 1).cast("int"), length), "")

        def apply_edit(edit: Column, index: Column) -> Column:
            return F.concat(get_text_before(index, edit["start"]), edit["replacement"])

        segments = F.transform(edits, apply_edit)
        return F.concat(
            F.array_join(segments, ""), get_text_before(F.size(edits), F.size(parts))
        )

    parts = F.split(text, "") if units is None else units
    return F.when(edits.isNull(), text).otherwise(let(parts, rebuild))


def replace_text(
    documents: DataFrame, key: Column, changes: DataFrame, text: Column
) -> DataFrame:
    """Replace the text of each row, preserving all other columns.

    ``changes`` must have at most one row per join ``key``. The ``text`` expression can reference
    the original ``text`` and the columns of ``changes``, which are null for unmatched documents.
    """
    keyed = documents.select(F.struct("*").alias("row"), key.alias("key"))
    joined = keyed.join(changes, "key", "left").withColumn("text", F.col("row.text"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
