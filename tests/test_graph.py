"""Small chunks and region keys with no locality force the many iterations that normally only large graphs need."""

import random
import tracemalloc

import pytest
from pyspark.sql.functions import col, lit

from cinderwind.operators import graph
from cinderwind.operators.graph import connected_components, find_tree_roots
from cinderwind.operators.recurrence import apply_recurrence
from tests.support import make_df, reference_components, values


@pytest.mark.parametrize("chunk_rows", [400, 1_000_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, chunk_rows):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(1200)]
        + [(-1, -n) for n in range(2, 600)]
        + [(2**62, 2**62)]
    )
    edges += [(rng.randint(2000, 3000), rng.randint(2000, 3000)) for _ in range(500)]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), col("b"), chunk_rows
    )
    labels = values(components_df, "node", "component")
    nodes = {node for edge in edges for node in edge}
    assert [node for node, _ in labels] == sorted(nodes)
    actual = {
        frozenset(node for node, label in labels if label == component_id)
        for component_id in set(dict(labels).values())
    }
    assert actual == reference_components(nodes, edges)


@pytest.mark.parametrize("chunk_rows", [500, 1_000_000])
def test_finds_roots_of_deep_and_wide_trees(spark, chunk_rows):
    rng = random.Random(2)
    node_ids = rng.sample(range(10**9), 1500)
    parents = {node_ids[n]: node_ids[n - 1] for n in range(1, 900)}
    parents |= {node_ids[n]: node_ids[rng.randrange(900, n)] for n in range(901, 1500)}
    expected = {}
    for node, parent in parents.items():
        root, depth = expected.get(parent, (parent, 0))
        expected[node] = (root, depth + 1)
    roots_df = find_tree_roots(
        make_df(spark, "node long, parent long", parents.items()),
        col("node"),
        chunk_rows,
    )
    assert values(roots_df, "node", "root", "steps") == sorted(
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    )


def test_labelling_large_region_stays_within_memory_limit(spark, monkeypatch):
    original_label_chunk = graph._label_chunk

    def label_with_memory_limit(*edges):
        tracemalloc.start()
        labels = original_label_chunk(*edges)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        if peak_bytes > 2**25:
            raise MemoryError(f"Labelling took {peak_bytes} bytes.")
        return labels

    monkeypatch.setattr(graph, "_label_chunk", label_with_memory_limit)
    chain_df = spark.range(600_000).selectExpr("id AS a", "id + 1 AS b")
    assert values(
        connected_components(chain_df, lit(0)).groupBy("component").count(), "count"
    ) == [600_001]


def test_empty_graph_returns_empty_result(spark):
    assert connected_components(
        make_df(spark, "a long, b long", []), col("a")
    ).isEmpty()
    assert find_tree_roots(
        make_df(spark, "node long, parent long", []), col("node")
    ).isEmpty()


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
def test_state_is_carried_across_chunks_but_not_across_series(spark, chunk_rows):
    rows = [
        (f"s{series}", n, float(series + n))
        for series in range(30)
        for n in range(series % 12)
    ]
    expected, state = [], {}
    for key, _, value in sorted(rows):
        state[key] = state.get(key, 8.0) / 2 + value
        expected.append(state[key])
    reversed_df = make_df(spark, "key string, n int, value double", reversed(rows))

    def halve_and_add(previous_state, row):
        return {"level": previous_state["level"] / 2 + row["value"]}

    result_df = apply_recurrence(
        reversed_df, "key", "n", ["value"], {"level": 8.0}, halve_and_add, chunk_rows
    )
    assert [level for *_, level in values(result_df, "key", "n", "level")] == expected
