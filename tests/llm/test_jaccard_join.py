"""Tests for the signature tree and the Jaccard join against a brute-force reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beltline.llm import queries
from beltline.llm.arrays import lengths_to_offsets
from beltline.llm.jaccard_join import JaccardJoin
from beltline.llm.queries_sql import JACCARD_GROUPS_SQL
from beltline.llm.signature_tree import find_similar_pairs
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 5)), min_size=1
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_signature_tree_finds_exactly_the_similar_pairs_across_groups(
    members, threshold
):
    sets, groups = zip(*members)
    tokens = np.array([token for token_set in sets for token in token_set])
    pairs = find_similar_pairs(
        tokens, lengths_to_offsets([*map(len, sets)]), np.array(groups), threshold
    )
    assert sorted(map(sorted, pairs.T.tolist())) == [
        [a, b]
        for a, b in combinations(range(len(sets)), 2)
        if groups[a] != groups[b]
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def brute_force_join(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        width = join.shingle_words
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        is_similar = left and len(left & right) >= join.threshold * len(left | right)
        if is_similar and None not in (a, b):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(3, Fraction(9, 10), tile_documents=6, sketch_bits=8)],
    ids=["defaults", "tiny tiles"],
)
def test_groups_match_brute_force(spark, join):
    base = words(150, "base")
    chain_words = words(400, "chain")
    cluster = [apply_random_edits(base, i % 6, i) for i in range(120)]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 4)]
    # Shingle overlaps of 36/40 and 32/40 fall exactly on the two thresholds.
    borderline = [words(42, "x")[:n] for n in (38, 42)] + [
        words(44, "y")[:n] for n in (36, 44)
    ]
    short = [
        ["One"],
        ["one"],
        ["one", "two"],
        ["one\ntwo"],
        ["É"],
        ["é"],
        ["a"] * 9,
        ["a"] * 5,
    ]
    texts = [" ".join(text) for text in cluster + chain + borderline + short]
    rows = [(i * 37 % len(texts) - 5, text) for i, text in enumerate(texts)]
    rows += [
        row
        for row in edge_case_rows() + edge_case_rows(8000)
        if len(row[1] or "") < 9999
    ]
    assert_same_rows(
        join.groups(create_documents_df(spark, rows)), brute_force_join(rows, join)
    )


def test_many_near_duplicates_form_one_group(spark):
    base = generate_text(100, "crowd")
    rows = [(doc_id, f"{base} tail{doc_id}") for doc_id in range(3000)]
    groups_df = JaccardJoin().groups(create_documents_df(spark, rows))
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 3000)])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = edge_case_rows(0)
    docs = create_documents_df(
        spark, [*rows, (50, rows[7][1] + " more"), (51, ""), (None, rows[7][1])]
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [*dict.fromkeys(rows), (51, ""), (None, rows[7][1])]
    assert_same_rows(deduplicated_df, create_documents_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert (
        JaccardJoin().keep_one_per_group(create_documents_df(spark, [])).collect() == []
    )


def test_query_matches_reference_sql(spark, folder, duck):
    actual_df = queries.jaccard_groups(spark, folder)
    assert {dtype for _, dtype in actual_df.dtypes} == {"bigint"}
    assert_same_rows(actual_df, duck.sql(JACCARD_GROUPS_SQL).to_arrow_table())
