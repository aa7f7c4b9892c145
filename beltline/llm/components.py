"""Distributed connected components, used to turn duplicate pairs into duplicate groups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, count, posexplode

from beltline.llm.arrays import unpack_list_array
from beltline.llm.lookups import join_aggregate
from beltline.sources.storage import MaterializationScope

EDGES_DDL = "high long, low long"


def connected_components(edges: DataFrame, scope: MaterializationScope) -> DataFrame:
    """Map each node in ``edges`` to the smallest node in its connected component.

    Input and output have the columns ``high`` and ``low``; input endpoints may be in either
    order. The smallest node of a component never appears as ``high`` in the output.

    Alternates large-star steps (Kiveris et al., 2014) with partition-local contraction, which
    replaces the small-star step. A contracted batch has one edge per ``high``, so no node
    collects more edges than there are batches. High-degree nodes only appear as ``low``, in a join.
    """
    stars = scope.keep(
        _contract_partitions(edges.select("high", array("low").alias("lows")))
    )
    while not _has_converged(stars):
        min_neighbours = stars.groupBy("high").agg(F.min("low")).toDF("low", "lower")
        adjacency = (
            join_aggregate(stars, min_neighbours, "low", "left")
            .groupBy("high")
            .agg(collect_set(coalesce("lower", "low")).alias("lows"))
        )
        stars = scope.keep(_contract_partitions(adjacency), replacing=stars)
    return stars


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, as ``high`` and ``low`` arrays."""
    nodes, inverse = np.unique(np.concatenate((src, dst)), return_inverse=True)
    left = inverse[: len(src)]
    right = inverse[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def _contract_partitions(adjacency: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows, offsets = unpack_list_array(batch["lows"])
            highs = np.repeat(batch["high"].to_numpy(), np.diff(offsets))
            yield pa.record_batch(
                list(spanning_edges(highs, lows.to_numpy())), ["high", "low"]
            )

    return adjacency.mapInArrow(contract, EDGES_DDL)


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node that appears as ``high`` has exactly one edge."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
