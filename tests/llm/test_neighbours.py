"""Test graph-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from dockledger.llm import neighbour_graph
from dockledger.llm.graph_search import search_nearest
from dockledger.llm.jobs import nearest_neighbours
from dockledger.llm.neighbour_graph import build_graph
from tests.llm.support import read_table
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    """Build a DataFrame from (id, vector) rows, with extra columns to expose name collisions."""
    schema = "vec_id bigint, embedding array<double>, node string, score string, vector string"
    return spark.createDataFrame([(*row, "a", "b", "c") for row in rows], schema)


def compute_recall(
    results_df, vectors: np.ndarray, queries: dict[int, np.ndarray], k: int
) -> float:
    """Return recall@k, asserting that the scores and their ordering are correct."""
    results_by_query = results_df.toPandas().sort_values("rank").groupby("query_id")
    hits = 0
    assert results_by_query.groups.keys() == queries.keys()
    for query_id, rows in results_by_query:
        scores = (vectors * queries[query_id]).sum(axis=1)
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.tolist() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        assert [*zip(-rows.score, rows.vec_id)] == sorted(zip(-rows.score, rows.vec_id))
        true_neighbours = [
            n for n in np.argsort(-scores, kind="stable") if n != query_id
        ][:k]
        hits += len({*true_neighbours} & {*rows.vec_id})
    return hits / (k * len(queries))


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0, 5.0]),
        (4, [-2.0]),
        (4, [-2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])]
    )
    assert_rows_equal(
        search_nearest(build_graph(df), df.where("vec_id NOT IN (1, 3)"), count=20),
        [(2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 4, -2.0)]
        + [(4, n, n, -2.0) for n in (1, 2, 3)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    graph = build_graph(embeddings(spark, rows))
    assert search_nearest(graph, embeddings(spark, [(1, [1.0])]), count=3).isEmpty()


def test_recall_for_new_queries_with_varying_norms_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK_BYTES", 2 << 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 24)) * rng.uniform(0.5, 1.5, (6_000, 1))
    vectors[::3] = vectors[0]
    queries = dict(enumerate([*rng.normal(size=(50, 24)), vectors[0]], 10_000))

    graph = build_graph(embeddings(spark, enumerate(vectors.tolist())))
    assert (graph.nodes.count(), graph.members.count()) == (4_001, 6_000)
    queries_df = embeddings(
        spark, [(n, query.tolist()) for n, query in queries.items()]
    )
    assert (
        compute_recall(
            search_nearest(graph, queries_df, count=10, beam=40), vectors, queries, 10
        )
        >= 0.9
    )


def test_job_recall_on_sample_embeddings(spark, sample):
    rows = sorted(read_table(sample, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    queries = {n: vectors[n] for n in range(0, len(vectors), 20)}
    assert (
        compute_recall(nearest_neighbours(spark, sample), vectors, queries, 20) >= 0.95
    )
