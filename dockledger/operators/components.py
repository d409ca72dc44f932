"""Connected components of an undirected graph.

Applies randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020) until no edges remain. Each iteration keeps only a fraction of the nodes,
regardless of graph diameter, and never collects a node's neighbours in one place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import scratch_tables, written


def with_connected_component(
    nodes: DataFrame, key: str, raw_edges: DataFrame
) -> DataFrame:
    """Add ``component``: the smallest ``key`` in each row's connected component, including its own.

    ``raw_edges`` has two key columns. Edge direction, duplicates and self-loops are ignored.
    """
    singletons = nodes.withColumn("component", F.col(key))
    with scratch_tables(nodes.sparkSession) as materialize:
        edges, mappings = materialize(_distinct_edges(raw_edges)), []
        while not edges.isEmpty():
            parents = materialize(_choose_representatives(edges, seed=len(mappings)))
            # Pointer jumping: follow two more parent links to reduce the number of iterations.
            mappings.append(
                materialize(
                    _relabel(_relabel(parents, "leader", parents), "leader", parents)
                )
            )
            contracted = _relabel(
                _relabel(edges, "one", mappings[-1]), "other", mappings[-1]
            )
            edges = materialize(_distinct_edges(contracted))
        if not mappings:
            return singletons

        roots = mappings.pop()
        for mapping in reversed(mappings):
            roots = _relabel(mapping, "leader", roots)
        roots = materialize(roots)
        min_keys = materialize(
            roots.groupBy("leader").agg(F.min("node").alias("lowest"))
        )
        components = written(roots.join(min_keys, "leader").select("node", "lowest"))
    return _relabel(singletons, "component", components)


def _distinct_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.select(
        F.least(*raw_edges.columns), F.greatest(*raw_edges.columns)
    ).toDF("one", "other")
    return edges.filter(F.col("one") != F.col("other")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours.

    The first iteration (seed 0) picks the lowest key instead. This immediately resolves every
    star-shaped component centred on its smallest key, which is how most callers build edges.
    """

    def sort_key(endpoint: str) -> Column:
        node_hash = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(node_hash.alias("lot"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.least(sort_key("one"), sort_key("other")).alias("winner"),
    )
    return candidates.groupBy("node").agg(F.min("winner")["node"].alias("leader"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, if it has one."""
    joined = df.join(mapping.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(df.columns)
