"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical shingle sets, using the first document as the representative.
2. Sort shingles by document frequency, rarest first. Shingles unique to one set cannot contribute
   to an intersection, so only their count is kept. This filters out most documents.
3. Apply prefix filtering: two similar sets must share a shingle in their short prefixes. Sets are
   partitioned by prefix shingle into cells of bounded size, and two cells are compared only if
   they share a prefix shingle.
4. Each task builds a prefix tree from one cell and probes it with the other. It emits one edge and
   one count per set instead of all matching pairs, so a large cluster of near duplicates is spread
   over many tasks and produces few rows.
5. Compute the connected components of the edges.

Shingles are compared by hashes of at least 56 bits.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import Materializer, scratch_tables, written
from dockledger.llm.arrays import flatten_list_array, split
from dockledger.llm.documents import (
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    total,
    with_duplicate_stats,
    filter_by_ids,
)
from dockledger.llm.packs import find_shared_keys
from dockledger.llm.prefix_tree import PrefixTree
from dockledger.llm.words import Words, between_spaces
from dockledger.operators.components import with_connected_component

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# Rounds of label propagation over shared prefixes. Sets are grouped by the smallest id they reach.
ANCHOR_ROUNDS = 3
# Target number of shingles per cell. Each set adds a fixed overhead of SET_LOAD.
CELL_LOAD = 300_000
SET_LOAD = 100


def find_similarity_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts
    as one shingle. Two documents are linked if their Jaccard similarity is at least ``percent``
    percent, and each component is identified by its smallest document id.

    Texts that are null or have no words are never linked. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the maximum text.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("a shingle needs a word, and percent must be from 1 to 100")
    texts = deduplicate_by_id(select_id_and_text(documents))

    def hash_shingles(chunk: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return Words(chunk, between_spaces).windows(shingle_words, or_whole=True)

    def fingerprint_sets(chunk: list[str]) -> tuple[list[int], list[bytes]]:
        sets = [_sorted_unique(hashes) for hashes in split(*hash_shingles(chunk))]
        return [len(hashes) for hashes in sets], [
            hashlib.sha256(hashes).digest() for hashes in sets
        ]

    with scratch_tables(documents.sparkSession) as materialize:
        doc_stats = with_duplicate_stats(
            map_texts(texts, fingerprint_sets, "size bigint, digest binary"),
            materialize,
        )
        is_first = F.col("doc_id") == F.col("first_id")
        representatives = doc_stats.filter(is_first).drop("first_id")
        distinct_texts = filter_by_ids(
            texts, doc_stats.filter(~is_first), materialize, "anti"
        )
        shared_shingles = find_shared_keys(
            distinct_texts,
            lambda chunk: [hash_shingles(chunk)],
            total(representatives, "size"),
        )

        sets = materialize(
            _build_ordered_sets(
                materialize(shared_shingles), representatives, percent, materialize
            )
        )
        cell_pairs = _replicate_sets_for_join(sets, materialize).groupBy(
            "home", "guest"
        )
        schema = "first_id bigint, leader bigint, partners bigint"
        edges = materialize(
            cell_pairs.applyInArrow(lambda rows: _join_cells(rows, percent), schema)
        )
        match_counts = materialize(
            edges.groupBy("first_id").agg(F.sum("partners").alias("partners"))
        )
        components = with_connected_component(
            doc_stats, "first_id", edges.select("first_id", "leader")
        )
        n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
        return written(
            components.join(match_counts, "first_id", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.expr("if(size > 0, component, doc_id)").alias("component_id"),
                F.when(F.col("size") > 0, n_links).otherwise(0).alias("n_links"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Keep one unchanged row for the smallest id in each component, plus all null-id rows."""
    components = find_similarity_components(documents, shingle_words, percent)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    deduplicated = filter_by_ids(
        deduplicate_by_id(documents), duplicates, written, "anti"
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def _build_ordered_sets(
    shared_shingles: DataFrame,
    representatives: DataFrame,
    percent: int,
    materialize: Materializer,
) -> DataFrame:
    """Return sorted ``tokens`` and a ``prefix`` for sets with enough shared shingles to match."""
    doc_frequencies = materialize(shared_shingles.groupBy("key").count())
    frequency_bucket = F.floor(2 * F.log2("count"))
    token = F.shiftleft(frequency_bucket, 56).bitwiseOR(F.shiftrightunsigned("key", 8))
    tokens = F.sort_array(F.collect_list(token)).alias("tokens")
    sets = (
        shared_shingles.join(doc_frequencies, "key")
        .groupBy("doc_id")
        .agg(tokens)
        .join(representatives, "doc_id")
    )

    overlap_slack = (
        F.size("tokens") - F.expr(f"(size * {percent} + 99) div 100")
    ).cast("int")
    return sets.filter(overlap_slack >= 0).withColumn(
        "prefix", F.slice("tokens", 1, overlap_slack + 1)
    )


def _replicate_sets_for_join(sets: DataFrame, materialize: Materializer) -> DataFrame:
    """Replicate each set once per (``home``, ``guest``) cell pair that includes its ``cell``."""
    prefixes = sets.select("doc_id", F.explode("prefix").alias("token"))
    anchors = sets.selectExpr("doc_id", "doc_id AS anchor")
    for _ in range(ANCHOR_ROUNDS):
        by_token = prefixes.join(anchors, "doc_id").groupBy("token")
        candidate_anchors = prefixes.join(
            materialize(by_token.agg(F.min("anchor").alias("anchor"))), "token"
        )
        anchors = candidate_anchors.groupBy("doc_id").agg(
            F.min("anchor").alias("anchor")
        )
    loads = sets.select("doc_id", (F.size("tokens") + SET_LOAD).alias("load"))
    anchored = materialize(anchors.join(loads, "doc_id"))

    cell_counts = anchored.groupBy("anchor").agg(
        F.ceil(F.sum("load") / CELL_LOAD).alias("parts")
    )
    cell = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    cells = materialize(
        anchored.join(materialize(cell_counts), "anchor").select(
            "doc_id", cell.alias("cell")
        )
    )

    token_cells = materialize(
        prefixes.join(cells, "doc_id").select("token", "cell").distinct()
    )
    overlaps = token_cells.toDF("token", "home").join(
        token_cells.toDF("token", "guest"), "token"
    )
    cell_pairs = overlaps.filter("home <= guest").select("home", "guest").distinct()
    join_sides = cell_pairs.withColumn(
        "cell", F.explode(F.array_distinct(F.array("home", "guest")))
    )
    return sets.drop("prefix").join(cells, "doc_id").join(join_sides, "cell")


def _join_cells(rows: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's local component id and matching document count for a cell pair."""
    rows = rows.sort_by("doc_id")
    sets = split(*flatten_list_array(rows["tokens"]))
    ids, sizes, copies, cell, build_cell, probe_cell = (
        rows[name].to_numpy()
        for name in ("doc_id", "size", "copies", "cell", "home", "guest")
    )
    build_rows = np.flatnonzero(cell == build_cell)
    probe_rows = np.flatnonzero(cell == probe_cell)
    tree = PrefixTree([sets[i] for i in build_rows], sizes[build_rows])

    component_ids = ids.copy()
    match_counts = np.zeros(len(ids), np.int64)
    for build_index, matches in tree.similar(
        [sets[i] for i in probe_rows], sizes[probe_rows], percent
    ):
        build_row = build_rows[build_index]
        matched_rows = probe_rows[matches]
        if build_cell[0] == probe_cell[0]:
            matched_rows = matched_rows[matched_rows > build_row]
        match_counts[build_row] += copies[matched_rows].sum()
        match_counts[matched_rows] += copies[build_row]
        if (component_ids[matched_rows] != component_ids[build_row]).any():
            ids_to_merge = np.append(
                component_ids[matched_rows], component_ids[build_row]
            )
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    result = pa.table(
        {"first_id": ids, "leader": component_ids, "partners": match_counts}
    )
    return result.filter(match_counts > 0)
