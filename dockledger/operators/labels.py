"""Detect spelling variants of labels using normalization and fuzzy matching."""

from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import checkpoint, join_group_aggregates
from dockledger.functions.text import digest, fold_label
from dockledger.operators.components import with_connected_component
from dockledger.operators.records import exclude_placeholders, aggregate_records
from dockledger.operators.selections import unpivot_labels


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Return dropdown labels that differ from another only in case, spacing or Unicode form."""
    group_keys = ["dimension", "folded"]
    totals = aggregate_records(
        unpivot_labels(records, "weight"), ["dimension", "label"]
    )
    labels = checkpoint(totals.withColumn("folded", fold_label("label")))
    groups = labels.groupBy(group_keys).agg(
        _most_frequent_label("label").alias("suggested_label"),
        F.count("*").alias("spellings"),
    )
    return join_group_aggregates(
        labels, groups.filter(F.col("spellings") > 1), group_keys
    ).select(
        "dimension", "label", "folded", "suggested_label", "record_count", "weight"
    )


def group_aliases(records: DataFrame, label_col: str = "site_name") -> DataFrame:
    """Group labels whose normalized forms are transitively connected by single-character edits.

    Edits that change digits are excluded, so ``Clinic 1`` and ``Clinic 2`` are not merged.
    """
    totals = aggregate_records(records, [label_col]).withColumn(
        "folded", fold_label(label_col)
    )
    labels = exclude_placeholders(
        checkpoint(totals.withColumn("form", digest("folded"))), label_col
    )
    edges = _build_single_edit_edges(labels.select("form", "folded").distinct())
    members = checkpoint(with_connected_component(labels.drop("folded"), "form", edges))
    groups = members.groupBy("component").agg(
        _most_frequent_label(label_col).alias("canonical_name"),
        F.count("*").alias("group_size"),
        F.sum("weight").alias("group_weight"),
    )
    return join_group_aggregates(members, groups, ["component"]).select(
        label_col, "canonical_name", "group_size", "record_count", "group_weight"
    )


def _build_single_edit_edges(normalized_labels: DataFrame) -> DataFrame:
    """Build enough edges to connect all labels within edit distance 1, without comparing pairs.

    Two strings are within one edit if and only if they share a prefix and suffix around a gap of
    at most one character. Each (prefix, suffix) pair is a blocking key, and each label is linked
    to the minimum ``form`` in each of its blocks. A block holds at most one label per character
    of the alphabet.
    """
    min_form = F.min("form").over(Window.partitionBy("before", "after"))
    return _hash_prefixes_and_suffixes(normalized_labels).select(
        "form", min_form.alias("lowest")
    )


def _hash_prefixes_and_suffixes(normalized_labels: DataFrame) -> DataFrame:
    """Hash the prefix (``before``) and suffix (``after``) around each empty or non-digit gap.

    Each character is hashed with its offset from the start (prefix) or end (suffix) of the label,
    and the hashes are XORed. Both can then be computed as running aggregates, which keeps the
    cost linear in the label length.
    """
    chars = normalized_labels.select(
        "form",
        F.length("folded").alias("length"),
        F.posexplode(F.array_append(F.split("folded", ""), "")).alias("at", "letter"),
    )
    prefix_char_hash = F.xxhash64("letter", "at")
    suffix_char_hash = F.xxhash64("letter", F.col("length") - F.col("at"))
    running_window = Window.partitionBy("form").orderBy("at")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_xor = F.bit_xor(suffix_char_hash)
    hashed = chars.withColumns(
        {
            "before": F.bit_xor(prefix_char_hash)
            .over(running_window)
            .bitwiseXOR(prefix_char_hash),
            "beyond": suffix_xor.over(full_window).bitwiseXOR(
                suffix_xor.over(running_window)
            ),
        }
    )
    suffix_without_char = F.when(~F.col("letter").isin("", *digits), F.col("beyond"))
    suffix_hashes = F.array(
        F.col("beyond").bitwiseXOR(suffix_char_hash), suffix_without_char
    )
    return hashed.select(
        "form", "before", F.explode(suffix_hashes).alias("after")
    ).dropna()


def _most_frequent_label(label_col: str) -> Column:
    """Return the label with the most records, breaking ties by ascending code point order."""
    return F.min_by(label_col, F.struct(-F.col("record_count"), label_col))
