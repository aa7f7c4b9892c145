"""Tests for benchmark decontamination and its recall, using a reference edit-distance DP."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beltline.llm import queries
from beltline.llm.cgk_index import CgkIndex, find_best_match
from beltline.llm.decontamination import Decontamination
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    create_df,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_dicts

BENCHMARK_DDL = "item_id long, text string"


def reference_best_match(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 4))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize(
    "share, least_recall", [(0, 1), (0.1, 0.98), (0.2, 0.92), (0.4, 0)]
)
def test_meets_recall_target_without_false_positives(share, least_recall):
    items = [words(3 + n % 70 + 200 * (n % 50 == 0), n) for n in range(300)]
    texts = [
        words(n % 9, -n - 1)
        + apply_random_edits(item, int(share * len(item)), n)
        + words(n % 4, n + 0.5)
        for n, item in enumerate(items)
    ]
    index = CgkIndex(pa.array(map(" ".join, items)), max_edit_rate=0.2, recall=0.97)
    actual = set(index.search(pa.array(map(" ".join, texts))))
    reference_matches = [
        (n, n, *reference_best_match(item, texts[n])) for n, item in enumerate(items)
    ]
    expected = {
        match
        for match, item in zip(reference_matches, items)
        if match[2] <= len(item) // 5
    }
    assert actual <= expected and len(actual) >= least_recall * len(expected)


def test_match_never_spans_two_texts():
    item = words(30, "item")
    index = CgkIndex(pa.array([" ".join(item)]), 0.2, 0.97)
    assert (
        list(index.search(pa.array([" ".join(item[:15]), None, " ".join(item[15:])])))
        == []
    )


@pytest.mark.parametrize(
    "block_bytes", [10_000, 150], ids=["one block", "several blocks"]
)
def test_drops_contaminated_documents_and_keeps_edge_case_rows(spark, block_bytes):
    first = generate_text(20, "first")
    second = generate_text(30, "second")
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, "?!"),
        (None, generate_text(9, "third")),
    ]
    decontamination = Decontamination(
        create_df(spark, items, BENCHMARK_DDL), block_bytes=block_bytes
    )
    reformatted = "!! ".join(second.upper().split())
    contaminated_rows = [
        (1, f"{generate_text(50_000, 1)} {reformatted} {first}"),
        (None, first),
        (2, generate_text(9, "third")),
    ]
    docs = create_documents_df(spark, [*edge_case_rows(), *contaminated_rows])
    assert_same_rows(
        decontamination.keep_clean(docs), create_documents_df(spark, edge_case_rows())
    )
    matches = collect_dicts(decontamination.matches(docs))
    assert len(matches) == len(edge_case_rows()) + len(contaminated_rows)
    assert_same_rows(
        [
            (row["doc_id"], *match.values())
            for row in matches
            for match in row["matches"]
        ],
        [(1, 1, 0, 50_050), (1, 2, 0, 50_030), (None, 1, 0, 20), (2, None, 0, 9)],
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = create_documents_df(spark, edge_case_rows())
    benchmark_df = create_df(spark, [(1, "some item")], BENCHMARK_DDL)
    assert_same_rows(Decontamination(benchmark_df.limit(0)).keep_clean(docs), docs)
    assert Decontamination(benchmark_df).matches(docs.limit(0)).collect() == []


def test_query_finds_verbatim_items_in_sample(spark, folder, duck):
    overlap_df = queries.benchmark_overlap(spark, folder)
    pairs_df = overlap_df.selectExpr("doc_id", "explode(matches.item_id)")
    verbatim_sql = "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    expected = set(duck.sql(verbatim_sql).fetchall())
    actual = set(map(tuple, pairs_df.collect()))
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)
