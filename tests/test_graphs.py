"""Tests that the join-based algorithms for large graphs match their single-task versions."""

from functools import partial
from random import Random

import pytest

from beltline.graphs import algorithms
from tests.support import assert_same_rows, to_sorted_tuples

# A diamond, a cycle with an outgoing edge, a self-loop, and a node with an edge into the cycle.
LINKS = [(1, 2), (1, 3), (2, 4), (3, 4), (5, 6), (6, 5), (6, 4), (7, 7), (-8, 5)]
LINK_DDL = "source bigint, target bigint, amount double, is_start boolean"
WEIGHTED_LINKS = [(source, target, target / 2, source != 2) for source, target in LINKS]

RULES = [([], [1], 0), ([], [2], 1), ([1, 2], [3], 1), ([3], [4, 1], 1), ([1], [4], 1)]
UNREACHABLE_RULES = [([5], [6], 1), ([6, 1], [5], 1), ([7], [], 1)]

LINES = [
    ([], 1, 60, 0),
    ([1], 1, 0, 90),
    ([1], 2, 30, 0),
    ([2, 3], 2, 0, 40),
    ([2, 3], 3, 9, 10),
]
STARVED_LINES = [([4], 4, 0, 5), ([4], 5, 7, 0)]

CASES = {
    "reachable": (algorithms.reachable, WEIGHTED_LINKS, LINK_DDL),
    "leaf amounts": (
        algorithms.leaf_amounts,
        WEIGHTED_LINKS + WEIGHTED_LINKS[:1],
        LINK_DDL,
    ),
    "page rank": (
        partial(algorithms.page_rank, iterations=3),
        WEIGHTED_LINKS,
        LINK_DDL,
    ),
    "derivation depth": (
        algorithms.derivation_depth,
        RULES + UNREACHABLE_RULES,
        "inputs array<bigint>, outputs array<bigint>, steps int",
    ),
    "throttled supply": (
        partial(algorithms.throttled_supply, iterations=3),
        LINES + STARVED_LINES,
        "inputs array<bigint>, node bigint, produced bigint, consumed bigint",
    ),
    "sharing groups": (
        algorithms.sharing_groups,
        LINKS,
        "member bigint, resource bigint",
    ),
}


@pytest.mark.parametrize(("algorithm", "rows", "ddl"), CASES.values(), ids=CASES)
def test_join_based_and_single_task_results_match(spark, algorithm, rows, ddl):
    keyed_rows = [("large", *row) for row in rows] + [
        ("small", *row) for row in rows[:2]
    ]
    graphs = spark.createDataFrame(keyed_rows, f"name string, {ddl}")
    single_task_rows = to_sorted_tuples(algorithm(graphs, ["name"]))
    assert {row[0] for row in single_task_rows} == {"large", "small"}
    assert_same_rows(algorithm(graphs, ["name"], max_task_rows=2), single_task_rows)


@pytest.mark.parametrize("max_task_rows", [2, 1000], ids=["by joins", "in a task"])
def test_find_cycles_excludes_paths_between_cycles(spark, max_task_rows):
    edges = [("g", *edge) for edge in [*LINKS, (4, 9), (9, 10), (10, 11), (11, 9)]]
    graph = spark.createDataFrame(edges, "name string, source bigint, target bigint")
    assert_same_rows(
        algorithms.find_cycles(graph, ["name"], max_task_rows).drop("name"),
        [(5, 5), (6, 5), (7, 7), (9, 9), (10, 9), (11, 9)],
    )


@pytest.mark.parametrize("max_task_rows", [10, 1000], ids=["by joins", "in a task"])
def test_long_chain_with_random_ids_is_one_connected_component(spark, max_task_rows):
    members = Random(8).sample(range(100, 164), 64)
    edges = [
        ("g", member, n + offset)
        for n, member in enumerate(members)
        for offset in (0, 1)
    ]
    chain = spark.createDataFrame(edges, "name string, member bigint, resource bigint")
    groups = algorithms.sharing_groups(chain, ["name"], max_task_rows)
    sizes = groups.groupBy("group_id", "is_member").count()
    assert to_sorted_tuples(sizes) == [(100, False, 65), (100, True, 64)]
