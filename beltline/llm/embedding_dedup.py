"""Detect near-duplicate embeddings with a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, so similar vectors have similar
signatures. Each vector is added to the posting lists of its top few pivots. Within a list,
vectors that share enough pivots are candidates, which are verified by exact cosine similarity.

Identical vectors are deduplicated first. Lists larger than one tile are split into tiles that
are compared pairwise. Each vector pair is processed in only one of its shared lists, so tasks
can return edge counts and spanning edges instead of all pairs.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from beltline.llm.arrays import (
    to_list_array,
    to_struct_array,
    unpack_list_array,
    parent_indices,
)
from beltline.llm.components import connected_components, spanning_edges
from beltline.llm.lookups import join_aggregate
from beltline.sources.storage import MaterializationScope, materialize

# Number of values a task multiplies per batch.
VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class EmbeddingDedup:
    """Matches same-label vectors whose float64 cosine similarity is at least ``threshold``.

    Pivots come from a sample of at most ``max_pivots`` vectors. A signature has ``described``
    pivots, and candidates must share ``min_shared``. There is a posting list for every set of
    ``key_pivots`` pivots, and a vector is indexed under all such subsets of its ``filed``
    nearest pivots. Above roughly 100 million vectors per label, ``key_pivots=2`` with
    ``filed=8`` keeps the lists short at the same recall. There are no false positives; with the
    defaults, recall is about 98% for pairs right at the threshold and higher for closer pairs.
    """

    threshold: float = 0.93
    max_pivots: int = 2048
    described: int = 16
    min_shared: int = 4
    filed: int = 5
    key_pivots: int = 1
    tile_vectors: int = 512

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

        The input has ``vec_id``, ``embedding`` and ``label``. The component id is the smallest
        id in the connected component, and that vector is kept. A vector never matches if its
        label or id is null, or if it is null, empty, zero or has a null or non-finite element.
        Vectors of different dimensions do not match. Rows with the same id are treated as one
        vector and get the same result; if they differ, one is chosen by hash. Empty input gives
        empty output, and other columns are ignored.
        """
        df = embeddings.select(col("vec_id").cast("long"), "embedding", "label")
        with MaterializationScope(df.sparkSession) as scope:
            valid = _filter_valid_vectors(df)
            id_digests = valid.groupBy("vec_id").agg(F.min("digest").alias("digest"))
            exact_groups = scope.keep(
                id_digests.groupBy("digest").agg(
                    F.min("vec_id").alias("node"), count("*").alias("copies")
                )
            )
            nodes = scope.keep(
                valid.dropDuplicates(["digest"]).join(exact_groups, "digest")
            )
            signatures = scope.keep(
                self._described(nodes, self._pivots(nodes)), replacing=nodes
            )
            matches = scope.keep(self._search(signatures))

            degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
            components = connected_components(
                matches.selectExpr("node AS high", "low"), scope
            )
            results = (
                exact_groups.join(degrees, "node", "left")
                .join(components.toDF("node", "low"), "node", "left")
                .join(id_digests, "digest")
            )
            return materialize(
                df.select("vec_id")
                .join(results, "vec_id", "left")
                .selectExpr(
                    "vec_id",
                    "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
                    "coalesce(low, node, vec_id) AS component_id",
                )
                .withColumn("kept", expr("vec_id <=> component_id"))
            )

    def _pivots(self, nodes: DataFrame) -> np.ndarray:
        """Sample unit vectors as pivots, dropping any that are too close to an earlier pivot.

        Noise determines the order of nearly identical pivots, which would give the members of a
        large near-duplicate group different signatures.
        """
        sample = (
            nodes.orderBy(xxhash64("node")).limit(self.max_pivots).select("embedding")
        )
        values, offsets = unpack_list_array(sample.toArrow()["embedding"])
        unit_vectors = _to_unit_vectors(
            values.to_numpy(), offsets, np.diff(offsets).max(initial=1)
        )
        is_close = unit_vectors @ unit_vectors.T >= 2 * self.threshold - 1
        is_pivot = np.ones(len(unit_vectors), bool)
        for idx in range(len(unit_vectors)):
            is_pivot[idx] = not (is_close[idx, :idx] & is_pivot[:idx]).any()
        return unit_vectors[is_pivot]

    def _described(self, nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
        """Add each vector's ordered ``nearest`` pivots and its posting list keys (``lists``)."""
        signature_size = min(self.described, len(pivots))
        top_k = min(self.filed, signature_size)
        subsets = np.array(
            [*combinations(range(top_k), min(self.key_pivots, top_k))], np.int64
        )
        radix_weights = len(pivots) ** np.arange(subsets.shape[1])

        def compute_signatures(vectors: pa.Array) -> pa.Array:
            values, offsets = unpack_list_array(vectors)
            distance = (
                -_to_unit_vectors(values.to_numpy(), offsets, pivots.shape[1])
                @ pivots.T
            )
            nearest = np.argpartition(distance, signature_size - 1)[:, :signature_size]
            order = np.argsort(np.take_along_axis(distance, nearest, axis=1))
            nearest = np.take_along_axis(nearest, order, axis=1)
            keys = np.sort(nearest[:, :top_k])[:, subsets] @ radix_weights
            return to_struct_array(
                nearest=_matrix_to_list_array(nearest.astype(np.int32)),
                lists=_matrix_to_list_array(keys),
            )

        @arrow_udf("nearest array<int>, lists array<long>")
        def signature_udf(vectors: pa.Array) -> pa.Array:
            step = max(1, VALUES_PER_BATCH // len(pivots))
            batches = (
                vectors[start : start + step] for start in range(0, len(vectors), step)
            )
            return pa.concat_arrays([compute_signatures(batch) for batch in batches])

        return nodes.withColumn("description", signature_udf("embedding")).select(
            "node", "copies", "label", "embedding", "description.*"
        )

    def _search(self, signatures: DataFrame) -> DataFrame:
        """Return ``node``, its match count (``links``) and a connected ``low`` per tile pair."""
        list_key = ["label", "width", "list"]
        postings = signatures.select(
            "*", size("embedding").alias("width"), explode("lists").alias("list")
        )
        list_sizes = postings.groupBy(list_key).count().filter("count > 1")
        num_tiles = ceil(col("count") / self.tile_vectors)
        tiled = (
            join_aggregate(postings, list_sizes, list_key)
            .withColumn("own", pmod(xxhash64("node", "list"), num_tiles))
            .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
            .withColumn("tiles", array_sort(array("own", "partner")))
            .drop("count")
        )

        def search_tiles(table: pa.Table) -> pa.Table:
            left, right = self._candidates(table)
            is_match = (
                _cosine_similarities(_to_matrix(table["embedding"]), left, right)
                >= self.threshold
            )
            return _summarize_matches(table, left[is_match], right[is_match])

        return tiled.groupBy(*list_key, "tiles").applyInArrow(
            search_tiles, "node long, links long, low long"
        )

    def _candidates(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs within or across tiles that share enough pivots and no lower list key."""
        tile = table["own"].to_numpy()
        partner = table["partner"].to_numpy()
        left = np.flatnonzero(tile <= partner)
        right = np.flatnonzero(tile >= partner)
        nearest = _to_matrix(table["nearest"])
        list_keys = _to_matrix(table["lists"])
        has_min_shared = _count_shared_entries(nearest, left, right) >= min(
            self.min_shared, nearest.shape[1]
        )
        mask = has_min_shared & (
            _count_shared_entries(
                list_keys, left, right, below=table["list"][0].as_py()
            )
            == 0
        )
        left_idx, right_idx = np.nonzero(
            np.triu(mask, 1) if tile[0] == partner[0] else mask
        )
        return left[left_idx], right[right_idx]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep the vectors eligible for matching and add a 128-bit ``digest`` of label and values."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    hashes = (xxhash64(lit(seed), "label", "embedding") for seed in range(2))
    return df.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    ).withColumn("digest", array(*hashes))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two in float64 so squares don't overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _to_unit_vectors(values: np.ndarray, offsets: np.ndarray, dim: int) -> np.ndarray:
    """Return unit vectors of size ``dim``; extra elements wrap around and are summed."""
    row_indices = parent_indices(offsets)
    vectors = np.zeros((len(offsets) - 1, dim))
    flat_indices = (
        row_indices * dim + (np.arange(len(values)) - offsets[row_indices]) % dim
    )
    np.add.at(vectors.reshape(-1), flat_indices, values.astype(np.float64))
    vectors = _rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _count_shared_entries(
    entries: np.ndarray, left: np.ndarray, right: np.ndarray, below: float = np.inf
) -> np.ndarray:
    """Count the ``entries`` less than ``below`` that each left row shares with each right row."""
    distinct, inverse = np.unique(entries, return_inverse=True)
    incidence = np.zeros((len(distinct), len(right)), np.uint8)
    incidence[inverse[right], np.arange(len(right))[:, None]] = 1
    incidence[distinct >= below] = 0
    return sum(incidence[column] for column in inverse[left].T)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    dot_products = np.empty(len(left))
    step = max(1, VALUES_PER_BATCH // vectors.shape[1])
    for start in range(0, len(left), step):
        batch = slice(start, start + step)
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return dot_products / (norms[left] * norms[right])


def _summarize_matches(
    table: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return one row per matched vector, counting its neighbours and their exact duplicates."""
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    degree = np.zeros(len(nodes), np.int64)
    lows = nodes.copy()
    np.add.at(degree, left, copies[right])
    np.add.at(degree, right, copies[left])
    high, low = spanning_edges(nodes[left], nodes[right])
    order = np.argsort(nodes)
    lows[order[np.searchsorted(nodes, high, sorter=order)]] = low
    return pa.table(
        {
            "node": nodes[degree > 0],
            "links": degree[degree > 0],
            "low": lows[degree > 0],
        }
    )
