"""Graph algorithms that process batches of small graphs inside one task.

Each kernel receives the ``rows`` of several graphs and the ``graph`` index of each row. It treats
them as one disconnected graph and returns result columns, including ``graph``.
See ``algorithms`` for what each function computes.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray | pa.Array]
Kernel = Callable[[np.ndarray, pa.StructArray], Columns]


def solve_batches(
    batches: Iterator[pa.RecordBatch],
    kernel: Kernel,
    schema: pa.Schema,
    rows_per_call: int,
) -> Iterator[pa.RecordBatch]:
    """Run ``kernel`` over batches with one graph per row: its keys and its list of ``rows``."""
    for batch in batches:
        chunk_ids = np.cumsum(batch["rows"].value_lengths().to_numpy()) // max(
            rows_per_call, 1
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            graphs = batch.slice(start, length)
            result = kernel(_parent_indices(graphs["rows"]), graphs["rows"].flatten())
            keys = graphs.drop_columns("rows").take(result.pop("graph"))
            result.update(zip(keys.schema.names, keys.columns))
            yield pa.record_batch(result).select(schema.names).cast(schema)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element in the flattened ``lists``."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _index_nodes(*node_refs: tuple[np.ndarray, pa.Array]) -> list[np.ndarray]:
    """Assign dense indices to the distinct ``(graph, id)`` pairs in ascending order.

    Returns each node's graph, each node's id, and then each of ``node_refs`` as node indices.
    """
    ids, id_indices = np.unique(
        np.concatenate([ids for _, ids in node_refs]), return_inverse=True
    )
    base = max(len(ids), 1)
    encoded_pairs = (
        np.concatenate([graph for graph, _ in node_refs]) * base + id_indices
    )
    nodes, node_indices = np.unique(encoded_pairs, return_inverse=True)
    end_offsets = np.cumsum([len(graph) for graph, _ in node_refs])
    return [nodes // base, ids[nodes % base], *np.split(node_indices, end_offsets[:-1])]


def _index_edges(graph: np.ndarray, rows: pa.StructArray) -> list[np.ndarray]:
    return _index_nodes((graph, rows.field("source")), (graph, rows.field("target")))


def _build_adjacency_list(
    source: np.ndarray, target: np.ndarray
) -> dict[int, list[int]]:
    successors = defaultdict(list)
    for src, dst in zip(source.tolist(), target.tolist()):
        successors[src].append(dst)
    return successors


def _depth_first_search(
    successors: dict[int, list[int]], roots: Iterable[int]
) -> dict[int, int]:
    """Map each node to the root it is first reached from, with keys in DFS postorder."""
    root_by_node, visited = {}, set()
    for root in roots:
        stack = [] if root in visited else [(root, iter(successors[root]))]
        while stack:
            node, remaining_children = stack[-1]
            visited.add(node)
            child = next(
                (child for child in remaining_children if child not in visited), None
            )
            if child is None:
                root_by_node[stack.pop()[0]] = root
            else:
                stack.append((child, iter(successors[child])))
    return root_by_node


def _pairs_to_columns(
    node_graph: np.ndarray, ids: np.ndarray, pair_values: dict[int, dict], name: str
) -> Columns:
    """Flatten the nested mapping ``pair_values[source][target]`` into columns."""
    source = np.repeat(
        np.fromiter(pair_values, np.int64), [len(row) for row in pair_values.values()]
    )
    target = np.fromiter(
        (node for row in pair_values.values() for node in row), np.int64
    )
    values = np.array([value for row in pair_values.values() for value in row.values()])
    return {
        "graph": node_graph[source],
        "source": ids[source],
        "target": ids[target],
        name: values,
    }


def reachable(graph: np.ndarray, rows: pa.StructArray) -> Columns:
    """Run a breadth-first search from each start node."""
    node_graph, ids, source, target = _index_edges(graph, rows)
    successors = _build_adjacency_list(source, target)

    def count_hops(start: int) -> dict[int, int]:
        hops, frontier, distance = {}, {start}, 0
        while frontier:
            distance += 1
            frontier = {
                dst for node in frontier for dst in successors[node] if dst not in hops
            }
            hops.update(dict.fromkeys(frontier, distance))
        return hops

    start_nodes = np.unique(source[np.asarray(rows.field("is_start"))]).tolist()
    return _pairs_to_columns(
        node_graph, ids, {start: count_hops(start) for start in start_nodes}, "hops"
    )


def loops(graph: np.ndarray, rows: pa.StructArray) -> Columns:
    """Find nodes on cycles using Kosaraju's strongly connected components algorithm."""
    node_graph, ids, source, target = _index_edges(graph, rows)
    forward_roots = _depth_first_search(
        _build_adjacency_list(source, target), range(len(ids))
    )
    backward_roots = _depth_first_search(
        _build_adjacency_list(target, source), reversed(forward_roots)
    )
    roots = [backward_roots[node] for node in range(len(ids))]
    _, min_node, component = np.unique(roots, return_index=True, return_inverse=True)
    cycle_nodes = np.unique(source[component[source] == component[target]])
    loop_ids = ids[min_node[component[cycle_nodes]]]
    return {
        "graph": node_graph[cycle_nodes],
        "node": ids[cycle_nodes],
        "loop_id": loop_ids,
    }


def leaf_amounts(graph: np.ndarray, rows: pa.StructArray) -> Columns:
    """Expand nodes into leaf amounts in topological order, skipping nodes that reach a cycle."""
    node_graph, ids, source, target = _index_edges(graph, rows)
    children = defaultdict(Counter)
    for src, dst, amount in zip(
        source.tolist(), target.tolist(), rows.field("amount").tolist()
    ):
        children[src][dst] += amount
    sorter = TopologicalSorter(children)
    with suppress(CycleError):
        sorter.prepare()
    leaves = defaultdict(Counter)
    while ready := sorter.get_ready():
        for node in ready:
            for child, amount in children[node].items():
                for leaf, amount_per_unit in leaves.get(child, {child: 1.0}).items():
                    leaves[node][leaf] += amount * amount_per_unit
        sorter.done(*ready)
    return _pairs_to_columns(node_graph, ids, leaves, "amount")


def page_rank(
    graph: np.ndarray, rows: pa.StructArray, iterations: int, damping: float
) -> Columns:
    """Compute PageRank by power iteration."""
    node_graph, ids, source, target = _index_edges(graph, rows)
    graph_size = np.bincount(node_graph)[node_graph]
    out_degree = np.bincount(source, minlength=len(ids))
    score = 1 / graph_size
    for _ in range(iterations):
        contributions = np.bincount(
            target, score[source] / out_degree[source], len(ids)
        )
        dangling_share = (
            np.bincount(node_graph, score * (out_degree == 0))[node_graph] / graph_size
        )
        score = (1 - damping) / graph_size + damping * (contributions + dangling_share)
    return {"graph": node_graph, "node": ids, "score": score}


def derivation_depth(graph: np.ndarray, rows: pa.StructArray) -> Columns:
    """Apply all rules repeatedly until the minimum depths converge."""
    inputs = rows.field("inputs")
    outputs = rows.field("outputs")
    input_rule = _parent_indices(inputs)
    output_rule = _parent_indices(outputs)
    node_graph, ids, input_node, output_node = _index_nodes(
        (graph[input_rule], inputs.flatten()), (graph[output_rule], outputs.flatten())
    )
    steps = rows.field("steps").to_numpy()
    depth = np.full(len(ids), np.inf)
    previous_depth = None
    while not np.array_equal(depth, previous_depth):
        previous_depth = depth.copy()
        max_input_depth = np.zeros(len(rows))
        np.maximum.at(max_input_depth, input_rule, depth[input_node])
        np.minimum.at(depth, output_node, (max_input_depth + steps)[output_rule])
    return {
        "graph": node_graph,
        "node": ids,
        "depth": pa.array(depth, mask=np.isinf(depth)),
    }


def throttled_supply(
    graph: np.ndarray, rows: pa.StructArray, iterations: int
) -> Columns:
    """Propagate shortages by alternately updating supply and machine utilization."""
    inputs = rows.field("inputs")
    consumer_row = _parent_indices(inputs)
    node_graph, ids, node, input_node = _index_nodes(
        (graph, rows.field("node")), (graph[consumer_row], inputs.flatten())
    )
    produced = rows.field("produced").to_numpy()
    demand = np.bincount(node, rows.field("consumed"), len(ids))
    supply = capacity = np.bincount(node, produced, len(ids))
    for _ in range(iterations):
        utilization = np.ones(len(rows))
        np.minimum.at(
            utilization, consumer_row, supply[input_node] / demand[input_node]
        )
        supply = np.bincount(node, utilization * produced, len(ids))
    columns = {"graph": node_graph, "node": ids, "capacity": capacity, "supply": supply}
    return {name: values[capacity > 0] for name, values in columns.items()}


def sharing_groups(graph: np.ndarray, rows: pa.StructArray) -> Columns:
    """Find connected components using vectorized union-find with path compression."""
    member_graph, member_ids, member = _index_nodes((graph, rows.field("member")))
    resource_graph, resource_ids, resource = _index_nodes(
        (graph, rows.field("resource"))
    )
    min_member = np.full(len(resource_ids), len(member_ids))
    np.minimum.at(min_member, resource, member)
    root = np.arange(len(member_ids))
    neighbour = min_member[resource]
    while not np.array_equal(
        member_root := root[member], neighbour_root := root[neighbour]
    ):
        np.minimum.at(
            root,
            np.maximum(member_root, neighbour_root),
            np.minimum(member_root, neighbour_root),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return {
        "graph": np.concatenate([member_graph, resource_graph]),
        "node": np.concatenate([member_ids, resource_ids]),
        "is_member": np.repeat([True, False], [len(member_ids), len(resource_ids)]),
        "group_id": member_ids[np.concatenate([root, root[min_member]])],
    }
