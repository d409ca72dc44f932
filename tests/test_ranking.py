"""Test partitioned ranking and connected components against reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dockledger.operators.components import with_connected_component
from dockledger.operators.ranking import compute_order_statistics, with_position
from tests import brute_force
from tests.support import assert_rows_equal


@pytest.fixture
def many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaaaaabcd"), rng.randint(-90, 90) / 4, n) for n in range(3_000)
    ]
    return spark.createDataFrame(
        [*rows, ("lone", 1.0, -1)], "group string, value double, id int"
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_positions_match_window_row_number(many_slices, skewed, by):
    sort_keys = [F.desc("value"), "id"]
    expected = skewed.select(
        "*", F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    )
    assert_rows_equal(with_position(skewed, sort_keys, by), expected.collect())


def test_order_statistics_match_sorted_list(many_slices, skewed):
    ranks = {"first": lambda size: F.lit(1), "third": lambda size: F.ceil(size / 3)}
    result = compute_order_statistics(
        skewed.groupBy("group", "value").count(), ["group"], "value", ranks
    )
    rows = skewed.collect()
    expected = [
        (group, size, values[0], values[(size + 2) // 3 - 1])
        for group, size in Counter(row.group for row in rows).items()
        for values in [sorted(row.value for row in rows if row.group == group)]
    ]
    assert_rows_equal(result, expected)


def test_connected_components_on_long_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40 + 1), 700)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:400]),
    ]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(170)] * 2

    result = with_connected_component(
        spark.createDataFrame([(node,) for node in nodes], "id bigint"),
        "id",
        spark.createDataFrame(edges, "one bigint, other bigint"),
    )
    components = brute_force.find_connected_components(nodes, edges)
    assert_rows_equal(result, [(node, min(components[node])) for node in nodes])
