"""Tests for word splitting, hashing and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beltline.llm.arrays import stable_sort, window_hashes, window_hashes_at
from beltline.llm.components import EDGES_DDL, connected_components
from beltline.llm.texts import slice_by_bytes, split_words
from beltline.sources.storage import MaterializationScope
from tests.llm.corpus import create_df
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉé\0 \n\x0b\xa0", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    matches_by_row = [
        list(re.finditer(rb"[^ \t-\r]+", (text or "").encode().lower()))
        for text in texts
    ]
    expected = [match for matches in matches_by_row for match in matches]
    assert words.owners.tolist() == [
        row for row, matches in enumerate(matches_by_row) for _ in matches
    ]
    assert words.starts.tolist() == [match.start() for match in expected]
    pairs = {(match[0], word_hash) for match, word_hash in zip(expected, words.hashes)}
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_stable_sort_handles_hashes_differing_only_in_low_bits(values):
    hashes, order = stable_sort(np.array(values, np.uint64))
    assert hashes.tolist() == sorted(values)
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 93)))
def test_window_hashes_at_positions_match_full_computation(positions):
    symbols = np.arange(100, dtype=np.uint64)
    positions = np.array(positions, np.int64)
    assert np.array_equal(
        window_hashes_at(symbols, 7, positions), window_hashes(symbols, 7)[positions]
    )


def test_slices_cover_all_rows_without_splitting_any():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "f"])
    assert slice_by_bytes(texts, 10) == [slice(0, 3), slice(3, 6)]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7, 7),
    ]
    random.Random(2).shuffle(edges)
    with MaterializationScope(spark) as scope:
        actual_df = connected_components(
            create_df(spark, edges, EDGES_DDL, partitions=8), scope
        )
        expected_star = [(node, 1000) for node in (*range(1001, 1200), 2000)]
        assert_same_rows(
            actual_df, [*((node, 0) for node in range(1, 300)), *expected_star]
        )
