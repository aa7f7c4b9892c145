"""Longest simple paths in one small graph. Runs inside a task."""

from collections.abc import Iterable, Mapping
from functools import cache


def longest_chains(links: Mapping[int, Iterable[int] | None]) -> dict[int, int]:
    """Return the edge count of the longest simple path from each key of ``links``.

    Paths visit only keys of ``links``. A visited node needs tracking only while it is still
    reachable, so nodes outside cycles are computed once and paths are searched only within cycles.
    """
    successors = {
        node: links.keys() & (targets or ()) for node, targets in links.items()
    }

    @cache
    def find_reachable(start: int) -> frozenset[int]:
        visited, frontier = set(), {start}
        while (
            frontier := {target for node in frontier for target in successors[node]}
            - visited
        ):
            visited |= frontier
        return frozenset(visited)

    @cache
    def longest_path_length(node: int, visited: frozenset[int]) -> int:
        visited |= {node}
        unvisited = successors[node] - visited
        return max(
            (
                1 + longest_path_length(child, visited & find_reachable(child))
                for child in unvisited
            ),
            default=0,
        )

    # Process downstream nodes first to keep the recursion shallow.
    bottom_up_order = sorted(links, key=lambda node: len(find_reachable(node)))
    return {node: longest_path_length(node, frozenset()) for node in bottom_up_order}
