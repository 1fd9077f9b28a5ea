from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest

from tablewarden.lineage import jobs, structure
from tablewarden.operators.graph.branching import average_branching_factor
from tablewarden.operators.graph.components import strongly_connected_components
from tablewarden.operators.graph.paths import (
    shortest_path_lengths,
    longest_path_lengths,
    transitive_closure,
)
from tablewarden.operators.graph.ranking import page_rank
from tablewarden.scratch import watching_steps
from tests.helpers import assert_same_rows, make_df, run_sql


def generate_random_edges(
    num_nodes: int, num_edges: int, seed: int
) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    }


LONG_CHAIN = {(node, node + 1) for node in range(150)} | {(3, 9), (40, 42), (100, 120)}
GRAPHS = {
    "random": generate_random_edges(60, 90, seed=1),
    "long ring": LONG_CHAIN | {(150, 20)},
    "chain of rings": {
        edge
        for n in range(0, 24, 2)
        for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2))
    },
    "hub": {edge for n in range(1, 30) for edge in ((0, n), (n + 20, 0))} | {(0, 0)},
}


def compute_bfs_depths(edges, origin) -> dict:
    depths, frontier = {origin: 0}, {origin}
    while frontier:
        depth = max(depths.values()) + 1
        frontier = {dst for src, dst in edges if src in frontier and dst not in depths}
        depths |= dict.fromkeys(frontier, depth)
    return depths


def compute_exact_pagerank(edges) -> dict:
    nodes = {
        node: index
        for index, node in enumerate(sorted({node for edge in edges for node in edge}))
    }
    transitions = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        transitions[nodes[dst], nodes[src]] = 1
    transitions /= np.maximum(transitions.sum(axis=0), 1)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions, np.full(len(nodes), 0.15)
            ),
            strict=True,
        )
    )


def make_edges_df(spark, edges):
    return make_df(spark, "src int, dst int", sorted(edges))


@pytest.mark.parametrize("name", GRAPHS)
def test_transitive_closure_and_strongly_connected_components(spark, name):
    edges = GRAPHS[name]
    reachable = {
        node: compute_bfs_depths(edges, node)
        for node in {node for edge in edges for node in edge}
    }
    expected_pairs = [
        (src, dst, depth)
        for src in reachable
        for dst, depth in reachable[src].items()
        if src != dst
    ]
    assert_same_rows(transitive_closure(make_edges_df(spark, edges)), expected_pairs)

    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected_sccs = [
        (node, min(members), len(members))
        for node, members in scc_by_node.items()
        if len(members) > 1
    ]
    assert_same_rows(
        strongly_connected_components(make_edges_df(spark, edges)), expected_sccs
    )


def test_transitive_closure_materializes_each_pair_once(spark):
    steps = []
    with watching_steps(steps.append):
        closure_df = transitive_closure(
            make_edges_df(spark, {(node, node + 1) for node in range(14)})
        )
    assert (
        sum(step.rows.count() for step in steps if "depth" in step.rows.columns)
        == closure_df.count()
        == 105
    )


def test_shortest_paths_from_duplicate_and_unknown_origins(spark):
    edges = GRAPHS["long ring"]
    origins = [0, 77, 77, -1]
    expected = [
        (origin, *entry)
        for origin in set(origins)
        for entry in compute_bfs_depths(edges, origin).items()
    ]
    assert_same_rows(
        shortest_path_lengths(
            make_edges_df(spark, edges), make_df(spark, "origin int", zip(origins))
        ),
        expected,
    )


@pytest.mark.parametrize(
    "edges",
    [LONG_CHAIN, generate_random_edges(40, 300, seed=2)],
    ids=["long chain", "dense"],
)
def test_longest_paths(spark, edges):
    edges = {(src, dst) for src, dst in edges if src < dst}

    @cache
    def longest_path_length(node):
        return max(
            (longest_path_length(src) + 1 for src, dst in edges if dst == node),
            default=0,
        )

    expected = [
        (node, longest_path_length(node)) for node in sorted({dst for _, dst in edges})
    ]
    assert_same_rows(longest_path_lengths(make_edges_df(spark, edges)), expected)


def test_pagerank_is_within_tolerance_with_rank_sink_cycle(spark):
    edges = {(node, 0) for node in range(2, 200)} | {(0, 1), (1, 0)}
    assert dict(page_rank(make_edges_df(spark, edges)).collect()) == pytest.approx(
        compute_exact_pagerank(edges), rel=0.005
    )


def test_pagerank_when_high_branching_factor_prevents_matrix_squaring(spark):
    edges = GRAPHS["hub"]
    assert average_branching_factor(make_edges_df(spark, edges)) > 10
    assert dict(page_rank(make_edges_df(spark, edges)).collect()) == pytest.approx(
        compute_exact_pagerank(edges), rel=0.005
    )


def test_importance_ignores_self_loops_duplicates_and_null_endpoints(spark):
    edges = [
        ("a", "c"),
        ("a", "c"),
        ("b", "c"),
        ("c", "c"),
        ("lone", "lone"),
        (None, "a"),
        ("c", None),
    ]
    log_df = make_df(
        spark,
        "lineage_log",
        [{"source_table": src, "target_table": dst} for src, dst in edges],
    )
    upstream_score = 0.15 + 0.85 * 0.15 / 2
    assert_same_rows(
        structure.importance(log_df),
        [("a", 1, upstream_score), ("b", 1, upstream_score), ("c", 0, 0.15)],
    )


def test_table_importance(spark, test_data):
    data_dir = test_data / "sf0.01"
    edges = run_sql(
        data_dir,
        "SELECT DISTINCT target_table, source_table FROM lineage_log WHERE source_table <> target_table",
    ).fetchall()
    rows = jobs.table_importance(spark, str(data_dir)).collect()
    assert {row.table_name: row.score for row in rows} == pytest.approx(
        compute_exact_pagerank(edges), rel=0.005
    )
    assert all(
        row.direct_targets == sum(source == row.table_name for _, source in edges)
        for row in rows
    )
