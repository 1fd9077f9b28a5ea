from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tablewarden.llm import pigeonhole
from tablewarden.llm.components import find_connected_components
from tablewarden.llm.hamming import find_spanning_edges
from tablewarden.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import assert_same_rows, make_df
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    make_texts_df,
    with_conflicting_columns,
)
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    find_hamming_pairs,
    generate_text,
    simhash,
    smallest_reachable,
)


def generate_clustered_values(seed: int) -> list[int]:
    """Generate chains of 64-bit values at small Hamming distances, plus a cluster sharing its upper 32 bits."""
    rng = random.Random(seed)
    values = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(30)),
        *(rng.getrandbits(32) for _ in range(100)),
    ]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(set(values))


def build_search_plan(values: np.ndarray, partitions: int) -> pigeonhole.SearchPlan:
    bits = pigeonhole.to_bit_matrix(values).astype(int)
    partitioning = pigeonhole.partition_bits_by_correlation(
        bits.T @ bits, len(values), partitions
    )
    histograms = [
        np.bincount(pigeonhole.extract_bits(values, bit_positions), minlength=2**16)
        for _, bit_positions in partitioning.pieces()
    ]
    return pigeonhole.SearchPlan(partitioning, np.array(histograms), distance=3)


def test_correlated_bits_share_a_partition():
    random_bits = np.random.default_rng(0).random((2000, 68)) < [0.5] * 4 + [0.1] * 64
    bits = (random_bits[:, np.arange(64) % 4] ^ random_bits[:, 4:]).astype(int)
    partitioning = pigeonhole.partition_bits_by_correlation(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitioning.bits)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


@pytest.mark.parametrize("partitions", [1, 2, 4])
def test_thresholds_minimize_cost_under_pigeonhole_constraint(partitions):
    costs = np.random.default_rng(partitions).random((partitions, 5, 30)).cumsum(axis=1)
    candidates = [
        candidate
        for candidate in product(range(-1, 4), repeat=partitions)
        if sum(candidate) == 3 - partitions + 1
    ]
    for value_index, thresholds in enumerate(
        pigeonhole.find_optimal_thresholds(costs).T
    ):
        total_costs = {
            candidate: costs[range(partitions), np.add(candidate, 1), value_index].sum()
            for candidate in candidates
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_thresholds_skip_partition_where_value_has_hot_key():
    values = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    values[:10_000] >>= np.uint64(16)
    thresholds = pigeonhole.find_optimal_thresholds(
        build_search_plan(values, 4).costs(values[[0, -1]])
    )
    assert sorted(thresholds[:, 0]) == [-1, 0, 0, 1]
    assert list(thresholds[:, 1]) == [0, 0, 0, 0]


def test_partition_count_decreases_as_value_count_grows():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (3, 8, 11)
    ] == [4, 3, 2]


@pytest.mark.parametrize(
    ("distance", "partitions", "cell_rows"), [(3, None, 8), (3, 2, 1024), (5, 3, 16)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, nothing_is_small, distance, partitions, cell_rows
):
    values = [value - 2**63 for value in generate_clustered_values(distance)]
    edges = find_spanning_edges(
        make_df(spark, "value bigint", zip(values)), distance, partitions, cell_rows
    ).collect()
    all_pairs = find_hamming_pairs(dict(zip(values, values, strict=True)), distance)
    assert smallest_reachable(values, edges) == smallest_reachable(values, all_pairs)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    roots = find_connected_components(make_df(spark, "one bigint, other bigint", edges))
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    texts = [generate_text(n % 5, 700) + f" edit{n}" * (n // 5) for n in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords\n",
        "É b c",
        "é b c",
        generate_text(9, 50_000),
    ]
    fingerprints = dict(enumerate(map(simhash, texts)))
    roots = smallest_reachable(fingerprints, find_hamming_pairs(fingerprints, 3))
    edge_case_rows = [(7, texts[7]), (None, texts[7]), (None, "?")]
    documents = make_df(
        spark, "doc_id bigint, text string", [*enumerate(texts), *edge_case_rows]
    )
    expected = [(n, fingerprints[n], roots[n]) for n in [*fingerprints, 7]]
    expected += [(None, fingerprints[7], roots[7]), (None, simhash("?"), None)]
    rows = find_near_duplicate_groups(
        with_conflicting_columns(documents, "fingerprint", "member")
    ).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in rows
        ],
        expected,
    )
    assert any(
        roots[n] != n and fingerprints[roots[n]] != fingerprints[n]
        for n in fingerprints
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, nothing_is_small):
    text = generate_text(1, 900)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (4, other_text),
        (4, other_text),
        (4, "own"),
    ] + 2 * [(None, None)]
    documents = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "member"
    )
    deduplicated = collect_sorted_by_id(drop_near_duplicates(documents))
    assert_same_rows(
        [row[:2] for row in deduplicated],
        [(3, f"{text} more"), (4, other_text), (4, "own"), (None, None)],
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).collect() == []
