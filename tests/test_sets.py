from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tablewarden.operators.sets import find_similar_sets, union_sizes
from tests.helpers import assert_same_rows, make_df


def sets_to_rows(sets: dict) -> list[tuple]:
    return [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]


@pytest.mark.parametrize("large_set", [0, 8, 1_000])
def test_union_sizes(spark, large_set):
    rng = random.Random(5)
    sets = {
        set_id: set(rng.sample(range(50), size))
        for set_id, size in enumerate([45, 20, 20, 12, 9, 5, 3, 1, 1, 0])
    }
    set_ids_by_key = {
        key: rng.sample(sorted(sets), rng.randint(1, 5)) for key in range(120)
    }
    unions = {
        key: set().union(*(sets[set_id] for set_id in set_ids))
        for key, set_ids in set_ids_by_key.items()
    }
    sizes_df = union_sizes(
        make_df(spark, "key int, set int", sets_to_rows(set_ids_by_key)),
        make_df(spark, "set int, element int", sets_to_rows(sets)),
        large_set,
    )
    assert_same_rows(
        sizes_df, [(key, len(union)) for key, union in unions.items() if union]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    rng = random.Random(6)
    weights = [1 / (element + 1) for element in range(30)]
    sets = {
        set_id: set(rng.choices(range(30), weights, k=rng.randint(1, 16)))
        for set_id in range(150)
    }
    sets |= {
        200: sets[7],
        201: sets[7],
        202: {90, 91, 92},
        203: {90, 91, 92},
        204: {90, 91, 92, 93, 94},
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), float(similarity))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 3], 2
        )
        if (similarity := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        >= threshold
    ]
    assert_same_rows(
        find_similar_sets(
            make_df(spark, "set int, element int", sets_to_rows(sets)), threshold, 3
        ),
        expected,
    )
