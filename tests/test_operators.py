"""Tests that compare the generic operators with brute-force results."""

import math
import random
from collections import defaultdict
from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from curbflow.operators.components import connected_components
from curbflow.operators.frames import create_local_df
from curbflow.operators.iteration import solve_fixed_point
from curbflow.operators.merge import accumulated
from curbflow.operators.paths import shortest_paths
from curbflow.operators.quantiles import exact_quantiles, histogram
from curbflow.operators.seasonal import with_seasonal_baseline
from tests.rows import values


@pytest.mark.parametrize("tasks", [1, 8])
def test_connected_components_of_long_chain_star_and_pairs(spark, tasks):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    pairs = list(zip(nodes[900::2], nodes[901::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *pairs,
        *pairs,
    ]

    nodes_by_component = defaultdict(set)
    edges_df = create_local_df(spark, edges, "node bigint, other bigint").repartition(
        tasks
    )
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_shortest_paths_prefer_lower_cost_over_fewer_hops(spark):
    num_nodes = 21
    ring = [(node, (node + 1) % num_nodes, 2) for node in range(num_nodes)]
    edges_df = create_local_df(
        spark,
        [*ring, (0, 1, 5), (0, 15, 31), (3, 3, 1)],
        "source int, target int, cost bigint",
    )
    assert values(shortest_paths(edges_df), "*") == [
        (
            source,
            target,
            2 * ((target - source) % num_nodes),
            (target - source) % num_nodes,
        )
        for source in range(num_nodes)
        for target in range(num_nodes)
        if source != target
    ]


@pytest.mark.parametrize("size, most_steps", [(5, 10), (200, 250)])
def test_fixed_point_solver_converges_whether_or_not_acceleration_helps(
    size, most_steps
):
    transition_matrix = 0.85 * np.roll(np.eye(size), 1, axis=0)
    offset = np.eye(size)[0]
    iterates = []

    def step(x):
        iterates.append(x)
        return transition_matrix @ x + offset

    expected = np.linalg.solve(np.eye(size) - transition_matrix, offset)
    np.testing.assert_allclose(
        solve_fixed_point(step, np.ones(size)), expected, atol=1e-10
    )
    assert len(iterates) <= most_steps


def test_fixed_point_solver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError):
        solve_fixed_point(lambda x: x + 1, np.zeros(2))


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randint(-5, 20) for _ in range(size)) for size in range(1, 42)
    }
    quantiles = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    df = create_local_df(
        spark,
        [(size, value) for size, group in groups.items() for value in group],
        "g int, v int",
    )
    assert values(
        exact_quantiles(histogram(df, ["g"], "v"), ["g"], "v", quantiles),
        "frequency",
        *quantiles
    ) == [
        (size, *(group[math.ceil(q * size) - 1] for q in quantiles.values()))
        for size, group in groups.items()
    ]


def test_seasonal_baseline_treats_missing_weeks_as_zero(spark):
    df = create_local_df(
        spark,
        [("a", date(2023, 1, 2), 4), ("a", date(2023, 1, 16), 1)],
        "s string, d date, n int",
    )
    baseline_df = with_seasonal_baseline(df, ["s"], "d", "n", weeks=2)
    assert values(baseline_df, "day(d)", "n", "usual") == [
        (2, 4, 0),
        (9, 0, 2),
        (16, 1, 2),
        (23, 0, 0.5),
        (30, 0, 0.5),
    ]


def test_partially_applied_load_is_not_double_counted(spark):
    schema = "id int, total double, last_load int"
    existing_df = create_local_df(
        spark,
        [(1, 11.0, 2), (2, 1.0, 1), (3, None, 1), (4, 1.0, 1), (5, 1.0, 1)],
        schema,
    )
    incoming_df = create_local_df(
        spark,
        [(1, 10.0, 2), (2, 10.0, 2), (3, 10.0, 2), (4, None, 2), (6, 10.0, 2)],
        schema,
    )
    assert values(
        accumulated(existing_df, incoming_df, ["id"]), "id", "total", "last_load"
    ) == [
        (1, 11, 2),
        (2, 11, 2),
        (3, 10, 2),
        (4, 1, 2),
        (5, 1, 1),
        (6, 10, 2),
    ]
