"""Build an inner-product nearest-neighbour graph with NN-descent.

NN-descent (Dong, Charikar and Li, 2011) starts from a random graph and relies on a neighbour of a
neighbour being a likely neighbour. Each iteration collects every node's *neighbourhood*: its
neighbours and up to the same number of reverse neighbours. A local join scores the pairs within
each neighbourhood, and every node keeps its best candidates so far.

Neighbourhood size is bounded regardless of the data, and a vector is sent once to each block of
neighbourhoods that needs it, so hub nodes do not cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import scratch_tables, written
from dockledger.llm.arrays import flatten_list_array
from dockledger.llm.documents import deduplicate_by_id
from dockledger.operators.ranking import get_top_n_per_group

# Memory budget for the vectors sent to one task.
BLOCK_BYTES = 192 << 20
BLOCKS_PER_CORE = 2

# Maximum candidate edges a node gets from each neighbourhood it belongs to, per iteration.
INTRODUCTIONS = 2

_NEIGHBOURHOODS_PER_BATCH = 64
_EDGE_SCHEMA = "node bigint, neighbour bigint, score double, fresh boolean"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph-based vector index.

    ``nodes`` has one ``node`` per distinct ``vector``, with its ``links`` to other nodes.
    ``members`` maps each ``vec_id`` to its ``node``; a node's id is its smallest ``vec_id``.
    """

    nodes: DataFrame
    members: DataFrame
    dimensions: int
    degree: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid for search.

    Drops rows with a null id, or whose ``embedding`` is null, all zeros or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector.
    """
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    vector = F.col("embedding").cast(f"array<{element_type}>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    valid_rows = embeddings.where(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return deduplicate_by_id(valid_rows, "vec_id", ["vector"])


def build_graph(
    embeddings: DataFrame, degree: int = 32, tolerance: float = 0.1
) -> NeighbourGraph:
    """Index all valid vectors, iterating until the fraction of new edges is at most ``tolerance``.

    Identical vectors share a node so that duplicates do not fill each other's neighbour lists.
    Shorter vectors are treated as zero-padded.
    """
    with scratch_tables(embeddings.sparkSession) as materialize:
        valid_rows = materialize(select_valid_vectors(embeddings))
        vectors = materialize(
            valid_rows.groupBy("vector").agg(F.min("vec_id").alias("node"))
        )
        members = written(valid_rows.join(vectors, "vector").select("node", "vec_id"))
        num_nodes, dimensions = (
            vectors.agg(F.count("*"), F.max(F.size("vector"))).fillna(1).first()
        )
        num_blocks = block_count(vectors, bytes_each=2 * degree * 8 * dimensions)

        edges = materialize(
            _top_k_edges(_build_random_edges(vectors, num_nodes, degree), degree)
        )
        while True:
            neighbourhoods = materialize(
                _build_neighbourhoods(edges, degree).join(vectors, "node", "right")
            )
            if (
                edges.agg(F.avg(F.col("fresh").cast("int"))).first()[0] or 0
            ) <= tolerance:
                break
            old_edges = edges.withColumn("fresh", F.lit(False))
            edges = materialize(
                _top_k_edges(
                    old_edges.union(
                        _generate_candidate_edges(neighbourhoods, num_blocks)
                    ),
                    degree,
                )
            )

        links = F.coalesce("links", F.array()).alias("links")
        nodes = written(neighbourhoods.select("node", "vector", links))
    return NeighbourGraph(nodes, members, dimensions, degree)


def block_count(df: DataFrame, bytes_each: int) -> int:
    """Return the number of blocks needed to bound per-block memory and use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        BLOCKS_PER_CORE * num_cores, math.ceil(df.count() * bytes_each / BLOCK_BYTES)
    )


def block_id(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks)).alias("block")


def to_padded_matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to the longest list or ``width`` if greater."""
    values, lengths = flatten_list_array(vectors)
    width = max(width, lengths.max(initial=0))
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _build_random_edges(vectors: DataFrame, count: int, degree: int) -> DataFrame:
    """Build random edges by hashing nodes into small rings twice, linking each to its successors."""

    def link_ring(ring: pa.Table) -> pa.Table:
        ring = ring.sort_by("seat")
        ids = ring["node"].to_numpy()
        matrix = to_padded_matrix(ring["vector"]).astype(np.float64)
        src = np.arange(len(ids))[:, None]
        dst = (src + np.arange(1, min(degree + 1, len(ids)))) % len(ids)
        scores = (matrix @ matrix.T)[src, dst]
        return _edge_table(ids.repeat(dst.shape[1]), ids[dst.ravel()], scores.ravel())

    replicated = vectors.withColumn("deal", F.explode(F.lit([0, 1])))
    replicated = replicated.withColumn("seat", F.xxhash64("deal", "node"))
    rings = replicated.withColumn(
        "ring", F.pmod("seat", F.lit(count // (8 * degree) + 1))
    )
    return rings.groupBy("deal", "ring").applyInArrow(link_ring, _EDGE_SCHEMA)


def _top_k_edges(edges: DataFrame, degree: int) -> DataFrame:
    """Keep the top ``degree`` edges per node. An edge stays ``fresh`` only if new to the graph."""
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    )
    top_edges = edges.withColumn("rank", rank).where(F.col("rank") <= degree)
    return top_edges.groupBy("node", "neighbour").agg(
        F.max("score").alias("score"), F.bool_and("fresh").alias("fresh")
    )


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Return each node's neighbourhood ``links``, ``fresh`` flags and score threshold (``bar``)."""
    reverse_edges = edges.selectExpr(
        "neighbour AS node", "node AS neighbour", "score", "fresh"
    )
    top_reverse_edges = get_top_n_per_group(
        reverse_edges, degree, [F.desc("score"), "neighbour"], ["node"]
    )
    all_edges = edges.unionByName(
        top_reverse_edges.drop("position", "score"), allowMissingColumns=True
    )
    unique_edges = (
        all_edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("score").alias("score"), F.bool_and("fresh").alias("fresh"))
    )
    neighbourhoods = unique_edges.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("neighbour", "fresh"))).alias("circle"),
        F.when(F.count("score") >= degree, F.min("score"))
        .otherwise(-math.inf)
        .alias("bar"),
    )
    return neighbourhoods.selectExpr(
        "node", "circle.neighbour AS links", "circle.fresh AS fresh", "bar"
    )


def _generate_candidate_edges(neighbourhoods: DataFrame, num_blocks: int) -> DataFrame:
    adjacency = neighbourhoods.where(F.size("links") > 1).select(
        block_id("node", num_blocks), "links", "fresh"
    )
    member_ids = neighbourhoods.select(
        block_id("node", num_blocks), F.explode("links").alias("node")
    ).distinct()
    members = member_ids.join(neighbourhoods.select("node", "vector", "bar"), "node")
    return (
        adjacency.groupBy("block")
        .cogroup(members.groupBy("block"))
        .applyInArrow(_local_join, _EDGE_SCHEMA)
    )


def _local_join(hosts: pa.Table, guests: pa.Table) -> pa.Table:
    """Return the edges between members of the same neighbourhood that would improve the graph.

    ``hosts`` holds a block's adjacency lists, and ``guests`` their members' vectors and thresholds.
    """
    ids = guests["node"].to_numpy()
    thresholds = guests["bar"].to_numpy()
    member_indices = pd.Index(ids).get_indexer(to_padded_matrix(hosts["links"]).ravel())
    fresh = to_padded_matrix(hosts["fresh"])
    valid_mask = (
        np.arange(fresh.shape[1]) < flatten_list_array(hosts["links"])[1][:, None]
    )
    score_pairs = partial(
        _score_neighbour_pairs, to_padded_matrix(guests["vector"]), thresholds
    )

    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(hosts), _NEIGHBOURHOODS_PER_BATCH):
        batch = slice(start, start + _NEIGHBOURHOODS_PER_BATCH)
        candidates += score_pairs(
            member_indices.reshape(fresh.shape)[batch], valid_mask[batch], fresh[batch]
        )
    src, dst, scores = map(np.concatenate, zip(*candidates))
    _, unique_indices = np.unique(src * len(ids) + dst, return_index=True)
    return _edge_table(
        ids[src[unique_indices]], ids[dst[unique_indices]], scores[unique_indices]
    )


def _score_neighbour_pairs(
    vectors: np.ndarray,
    bars: np.ndarray,
    seats: np.ndarray,
    taken: np.ndarray,
    fresh: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score a batch of neighbourhoods, yielding the top pairs above the thresholds in ``bars``.

    ``seats`` holds member indices into ``vectors``, and ``taken`` is False for padding. Pairs whose
    members were both present in the previous iteration have already been compared and are skipped.
    """
    member_vectors = vectors[seats].astype(np.float64)
    scores = member_vectors @ member_vectors.transpose(0, 2, 1)
    is_new_pair = (fresh[:, :, None] | fresh[:, None, :]) & taken[:, None, :]
    scores = np.where(
        is_new_pair & ~np.eye(seats.shape[1], dtype=bool), scores, -np.inf
    )[taken]
    neighbourhood_indices = taken.nonzero()[0]
    src = seats[taken]
    rows = np.arange(len(scores))
    for _ in range(INTRODUCTIONS):
        best_cols = scores.argmax(axis=1)
        best_scores = scores[rows, best_cols]
        scores[rows, best_cols] = -np.inf
        improves = best_scores > bars[src]
        yield src[improves], seats[
            neighbourhood_indices[improves], best_cols[improves]
        ], best_scores[improves]


def _edge_table(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
) -> pa.Table:
    fresh = np.ones(len(nodes), bool)
    return pa.table(
        {"node": nodes, "neighbour": neighbours, "score": scores, "fresh": fresh}
    )
