"""Batched approximate nearest-neighbour queries using greedy beam search on a neighbour graph.

Each query keeps a beam of the best nodes visited so far and a list of pending links, ordered by
the score of their parent node. In each hop, a block of queries joins its highest-priority pending
links with the graph and traverses the fetched subgraph as far as possible. The search ends when
no node in any beam has a pending link.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import scratch_tables, written
from dockledger.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    split,
)
from dockledger.llm.neighbour_graph import (
    NeighbourGraph,
    to_padded_matrix,
    block_count,
    block_id,
    select_valid_vectors,
)
from dockledger.operators.ranking import get_top_n_per_group

# Maximum number of nodes a query requests per hop. The rest are deferred to later hops.
NODES_PER_HOP = 1024

_SEARCH_STATE_COLUMNS = ("beam", "scores", "pending", "promises")


def search_nearest(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int,
    beam: int = 256,
    entry_points: int = 64,
) -> DataFrame:
    """Find the approximate top ``count`` neighbours by inner product for each valid query.

    Queries have the same schema as the indexed rows and never match their own id. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``; ties go
    to the smaller id. Each search starts from ``entry_points`` random nodes, plus the node for the
    query's id if there is one. A wider ``beam`` improves recall.
    """
    beam_width = max(beam, count + 1)
    sampled_nodes = (
        graph.nodes.select("node").orderBy(F.xxhash64("node")).limit(entry_points)
    )
    entry_nodes = F.lit([row.node for row in sampled_nodes.collect()]).cast(
        "array<bigint>"
    )

    with scratch_tables(queries.sparkSession) as materialize:
        pending = F.array_union(F.array_compact(F.array("node")), entry_nodes)
        state = materialize(
            select_valid_vectors(queries)
            .join(graph.members, "vec_id", "left")
            .select(
                F.col("vec_id").alias("query_id"),
                F.col("vector").cast("array<double>"),
                F.array().cast("array<bigint>").alias("beam"),
                F.array().cast("array<double>").alias("scores"),
                pending.alias("pending"),
                F.array_repeat(F.lit(np.inf), F.size(pending)).alias("promises"),
                pending.alias("asks"),
            )
        )
        is_active = F.size("pending") > 0
        schema = ", ".join(map(" ".join, state.dtypes))
        finished = state.where(~is_active)
        node_bytes = 8 * (graph.dimensions + 2 * graph.degree)
        num_blocks = block_count(state, bytes_each=NODES_PER_HOP * node_bytes)
        while not state.where(is_active).isEmpty():
            active_queries = (
                state.where(is_active)
                .select(block_id("query_id", num_blocks), "*")
                .drop("asks")
            )
            requests = state.select(
                block_id("query_id", num_blocks), F.explode("asks").alias("node")
            )
            fetched_nodes = requests.distinct().join(graph.nodes, "node")
            cogrouped = active_queries.groupBy("block").cogroup(
                fetched_nodes.groupBy("block")
            )
            state = materialize(
                cogrouped.applyInArrow(
                    lambda left, right: _search_block(beam_width, left, right), schema
                )
            )
            finished = finished.union(state.where(~is_active))

        top_nodes = F.slice(F.arrays_zip("beam", "scores"), 1, count + 1)
        node_scores = finished.select(
            "query_id", F.inline(top_nodes).alias("node", "score")
        )
        # Ties go to the smaller id, so only a node's lowest-id members can appear in the results.
        candidates = node_scores.join(
            materialize(
                get_top_n_per_group(graph.members, count + 1, ["vec_id"], ["node"])
            ),
            "node",
        )
        neighbours = candidates.where(F.col("vec_id") != F.col("query_id"))
        ranked = get_top_n_per_group(
            neighbours, count, [F.desc("score"), "vec_id"], ["query_id"]
        )
        return written(
            ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")
        )


@dataclass(frozen=True)
class _Subgraph:
    """The subgraph fetched for one block of queries."""

    index: pd.Index
    vectors: np.ndarray
    links: np.ndarray
    link_offsets: np.ndarray

    def walk(
        self,
        beam_width: int,
        query: np.ndarray,
        beam: np.ndarray,
        scores: np.ndarray,
        pending: np.ndarray,
        priorities: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Follow pending links within this subgraph. A link's priority is its parent's score."""
        visited = np.zeros(len(self.index) + 1, bool)
        visited[self.index.get_indexer(beam)] = True
        rows = self.index.get_indexer(pending)
        while (is_local := rows >= 0).any():
            new_rows = pd.unique(rows[is_local & ~visited[rows]])
            visited[new_rows] = True
            prev_size = len(beam)
            beam = np.append(beam, self.index.values[new_rows])
            scores = np.append(
                scores, np.einsum("ij,j->i", self.vectors[new_rows], query)
            )
            top_indices = _top_k_indices(beam, scores, beam_width)
            beam = beam[top_indices]
            scores = scores[top_indices]
            is_new = top_indices >= prev_size

            expanded = new_rows[top_indices[is_new] - prev_size]
            starts = self.link_offsets[expanded]
            degrees = self.link_offsets[expanded + 1] - starts
            links = self.links[concat_ranges(starts, degrees)]
            is_deferred = ~is_local & (priorities >= scores[-1])
            pending = np.append(pending[is_deferred], links)
            priorities = np.append(
                priorities[is_deferred], scores[is_new].repeat(degrees)
            )
            rows = np.append(rows[is_deferred], self.index.get_indexer(links))

        order = np.argsort(-priorities, kind="stable")
        is_duplicate = pd.Index(np.append(beam, pending[order])).duplicated()[
            len(beam) :
        ]
        return (
            beam,
            scores,
            pending[order[~is_duplicate]],
            priorities[order[~is_duplicate]],
        )


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores, by descending score and then ascending id."""
    kth = min(count, len(scores)) - 1
    candidates = np.flatnonzero(~(-scores > np.partition(-scores, kth)[kth]))
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:count]]


def _search_block(
    beam_width: int, active_queries: pa.Table, fetched_nodes: pa.Table
) -> pa.Table:
    query_vectors = to_padded_matrix(active_queries["vector"])
    node_vectors = to_padded_matrix(fetched_nodes["vector"], query_vectors.shape[1])
    query_vectors = to_padded_matrix(active_queries["vector"], node_vectors.shape[1])
    links, degrees = flatten_list_array(fetched_nodes["links"])
    subgraph = _Subgraph(
        pd.Index(fetched_nodes["node"].to_numpy()),
        node_vectors,
        links,
        lengths_to_offsets(degrees),
    )

    state = (
        split(*flatten_list_array(active_queries[name]))
        for name in _SEARCH_STATE_COLUMNS
    )
    next_state = dict(
        zip(
            _SEARCH_STATE_COLUMNS,
            zip(*map(partial(subgraph.walk, beam_width), query_vectors, *state)),
        )
    )
    next_state["asks"] = [pending[:NODES_PER_HOP] for pending in next_state["pending"]]
    list_columns = {
        name: to_list_array(np.concatenate(parts), [len(part) for part in parts])
        for name, parts in next_state.items()
    }
    return pa.table(
        {
            "query_id": active_queries["query_id"],
            "vector": active_queries["vector"],
            **list_columns,
        }
    )
