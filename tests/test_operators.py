"""Test the distributed sequence and graph operators against brute-force implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoprelay.operators.graph import connected_components, transitive_closure
from shoprelay.operators.sequence import with_group_sequence
from shoprelay.storage.folders import Scratch
from tests.helpers import rows, settings


class CountingScratch(Scratch):
    passes = 0

    def table(self, df):
        self.passes += 1
        return super().table(df)


def shortest_distances(edges, start):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for src, dst in edges:
            if src == node and dst not in distances:
                distances[dst] = distances[node] + 1
                frontier.append(dst)
    return distances


def test_group_sequence_across_partitions_matches_window_functions(spark):
    events_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, id % 50, 7) AS owner",
        "hash(id) % 4 AS at",
        "id",
        "nullif(id % 5, 0) AS value",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sequenced_df = with_group_sequence(
            events_df, "owner", ["at", "id"], ["value"], Scratch(spark)
        )
        assert len(sequenced_df.inputFiles()) == 8
        actual = rows(sequenced_df, "id", "seq", "previous", "next")
    window = Window.partitionBy("owner").orderBy("at", "id")
    row_struct = F.struct("at", "id", "value")
    window_cols = [
        expr.over(window)
        for expr in (F.row_number(), F.lag(row_struct), F.lead(row_struct))
    ]
    assert actual == rows(events_df.select("id", *window_cols))


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_chain_star_and_random_edges(spark, shuffled):
    rng, chain = random.Random(1), list(range(100))
    if shuffled:
        rng.shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(200, 260)),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)] + [
        (900, 900)
    ]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(shortest_distances(undirected_edges, node))
        for node, _ in undirected_edges
    }

    scratch = CountingScratch(spark)
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), scratch
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    assert scratch.passes <= 10


def test_transitive_closure_of_deep_graph_with_cycles_and_multiple_parents(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(40)] + [(5, 5), (3, 9), (3, 9)]
    edges += [(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(45)]
    expected = [
        (ancestor, descendant, distance)
        for ancestor in {parent for parent, _ in edges}
        for descendant, distance in shortest_distances(edges, ancestor).items()
        if distance
    ]
    scratch = CountingScratch(spark)
    closure_df = transitive_closure(
        spark.createDataFrame(edges, "a long, b long"), scratch
    )
    assert rows(closure_df) == sorted(expected)
    assert scratch.passes <= 7
