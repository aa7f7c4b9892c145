"""Exact Jaccard self-join over a bounded number of sets, using a tree of token bitmaps."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from beltline.llm.arrays import lengths_to_offsets, parent_indices

# Maximum number of 64-bit bitmap words compared per chunk.
MAX_WORDS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of the tree. Node ``i`` has children ``2i`` and ``2i + 1``."""

    bitmaps: np.ndarray  # bitwise OR of the set bitmaps in each subtree
    least: (
        np.ndarray
    )  # minimum set size and minimum group ID in each subtree, as two columns
    most: np.ndarray  # the corresponding maximums

    def parents(self) -> Self:
        """Build the parent level by merging sibling nodes."""
        left = np.arange(0, len(self.bitmaps), 2)
        right = np.minimum(left + 1, len(self.bitmaps) - 1)
        return TreeLevel(
            self.bitmaps[left] | self.bitmaps[right],
            np.minimum(self.least[left], self.least[right]),
            np.maximum(self.most[left], self.most[right]),
        )

    def promising(self, pairs: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Keep the node ``pairs`` whose subtrees could hold similar sets from different groups."""
        pairs = pairs[
            :, self.least[pairs, 1].min(axis=0) != self.most[pairs, 1].max(axis=0)
        ]
        max_overlap = self.most[pairs, 0].min(axis=0)
        chunk_size = max(1, MAX_WORDS_PER_CHUNK // self.bitmaps.shape[1])
        for start in range(0, len(max_overlap), chunk_size):
            chunk = slice(start, start + chunk_size)
            intersection = self.bitmaps[pairs[0, chunk]] & self.bitmaps[pairs[1, chunk]]
            shared_counts = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
            max_overlap[chunk] = np.minimum(max_overlap[chunk], shared_counts)
        min_union = (
            np.maximum(self.least[pairs, 0], max_overlap).sum(axis=0) - max_overlap
        )
        return pairs[
            :, max_overlap * threshold.denominator >= min_union * threshold.numerator
        ]


def find_similar_pairs(
    tokens: np.ndarray, offsets: np.ndarray, groups: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Find pairs of sets from different ``groups`` with Jaccard similarity >= ``threshold``.

    The sets are concatenated in ``tokens`` and must be non-empty. The result has two rows of set
    indices. The tree is joined with itself level by level, pruning a node pair when the upper
    bound on its overlap, derived from its bitmaps and set sizes, is too small. Every token shared
    by two sets has its own bit, so the bound is exact at the leaves.
    """
    order, bitmaps = _build_leaves(tokens, offsets)
    leaf_stats = np.column_stack((np.diff(offsets), groups))[order]
    levels = [TreeLevel(bitmaps, leaf_stats, leaf_stats)]
    while len(levels[-1].bitmaps) > 1:
        levels.append(levels[-1].parents())

    pairs = levels.pop().promising(np.zeros((2, 1), np.int64), threshold)
    for level in reversed(levels):
        pairs = (2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]).reshape(
            2, -1
        )
        is_valid = (pairs[0] <= pairs[1]) & (pairs[1] < len(level.bitmaps))
        pairs = level.promising(pairs[:, is_valid], threshold)
    return order[pairs]


def _build_leaves(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that clusters similar sets, and their bitmaps in that order."""
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    token_to_bit = lengths_to_offsets(token_counts > 1)
    is_shared = token_counts[token_ids] > 1
    set_ids = parent_indices(offsets)[is_shared]
    bits = token_to_bit[token_ids[is_shared]]

    bitmaps = np.zeros((len(offsets) - 1, token_to_bit[-1] // 64 + 1), np.uint64)
    bitmasks = np.uint64(1) << (bits % 64).view(np.uint64)
    np.add.at(bitmaps.reshape(-1), set_ids * bitmaps.shape[1] + bits // 64, bitmasks)
    first_bit = np.full(len(bitmaps), token_to_bit[-1])
    np.minimum.at(first_bit, set_ids, bits)
    order = np.lexsort((np.diff(offsets), first_bit))
    return order, bitmaps[order]
