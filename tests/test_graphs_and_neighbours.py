import random

import numpy as np
import pytest

from hooplake.operators.components import connected_components
from hooplake.operators.neighbours import nearest_neighbours
from hooplake.operators.skew import MAX_GROUP_ROWS_KEY
from hooplake.workspace import create_small_df
from tests.compare import assert_same_rows, rows


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(300), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1200)]
    edges = [*zip(chain, chain[1:]), *star_edges, *star_edges, (5000, 5000)]
    roots = dict(
        rows(
            connected_components(
                create_small_df(spark, edges, "a int, b int"), "a", "b"
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )


def profiles(spark, prefix, points):
    records = [
        (f"{prefix}{i}", point) for i, point in enumerate(points.astype(float).tolist())
    ]
    return create_small_df(spark, records, "id string, profile array<double>")


def brute_force_neighbours(queries, candidates, k):
    for i, point in enumerate(queries):
        ranked = sorted(
            zip(
                np.linalg.norm(candidates - point, axis=1).tolist(),
                (f"c{j}" for j in range(len(candidates))),
            )
        )
        yield from (
            (f"s{i}", rank, candidate_id, distance)
            for rank, (distance, candidate_id) in enumerate(ranked[:k], 1)
        )


RNG = np.random.default_rng(3)
LAYOUTS = {
    "scattered, with far outliers": (
        RNG.standard_cauchy((400, 5)),
        RNG.normal(size=(4000, 5)),
    ),
    "mostly equal profiles": (
        RNG.integers(0, 3, (300, 3)),
        RNG.integers(0, 5, (900, 3)) * RNG.integers(0, 2, (900, 1)),
    ),
    "all seekers in one spot": (np.zeros((1500, 2)), RNG.normal(size=(300, 2))),
    "fewer candidates than wanted": (RNG.normal(size=(5, 2)), RNG.normal(size=(2, 2))),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_nearest_neighbours_matches_brute_force(spark, setting, layout):
    queries, candidates = LAYOUTS[layout]
    with setting(MAX_GROUP_ROWS_KEY, 500):
        actual = rows(
            nearest_neighbours(
                profiles(spark, "s", queries), profiles(spark, "c", candidates), 3
            )
        )
    assert_same_rows(actual, brute_force_neighbours(queries, candidates, 3))
