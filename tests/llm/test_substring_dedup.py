"""Test chaining against a quadratic DP reference, and passage removal on injected duplicates."""

import random
from collections.abc import Iterable
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beltline.llm import queries, substring_dedup
from beltline.llm.chaining import (
    GAP_COST,
    align,
    find_collinear_chains,
    extract_passages,
)
from beltline.llm.seed_holders import SharedSeedSearch
from beltline.llm.substring_dedup import SubstringDedup, _join_excerpts
from beltline.llm.texts import split_words
from beltline.sources.storage import MaterializationScope
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    frame,
    stage_totals,
    temporary_setting,
)


def gap(earlier, later) -> tuple[int, int]:
    return later[0] - earlier[0] - earlier[2], later[1] - earlier[1] - earlier[2]


def repeated_words(rows: Iterable[tuple[int, str]]) -> set[tuple[int, int]]:
    """Brute-force the (doc_id, position) of each word in a 50-gram also found in a lower doc_id."""
    seen, repeated = set(), set()
    for doc_id, text in sorted(rows):
        doc_words = text.encode().lower().split()
        ngram_hashes = [
            hash(tuple(doc_words[start : start + 50]))
            for start in range(len(doc_words) - 49)
        ]
        for start in (
            start for start, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen
        ):
            repeated.update((doc_id, start + offset) for offset in range(50))
        seen.update(ngram_hashes)
    return repeated


def removed_words(result_df) -> set[tuple[int, int]]:
    return {
        (row["doc_id"], span["first_word"] + offset)
        for row in collect_dicts(result_df)
        for span in row["removed"]
        for offset in range(span["n_words"])
    }


def replace_words(passage: list[str], positions: Iterable[int]) -> list[str]:
    """Return ``passage`` with the words at ``positions`` replaced by synthetic words."""
    positions = set(positions)
    return [
        f"{word}-{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def seed_positions(text: list[str]) -> dict[int, int]:
    """Map each seed of ``text`` to its start position."""
    batch = pa.record_batch({"doc_id": [0], "text": [" ".join(text)]})
    return {
        row["seed"]: row["start"] for row in SubstringDedup()._winnow(batch).to_pylist()
    }


def chains_to_align(
    text: list[str], source: list[str], chains: list, min_words: int
) -> list:
    """Return the ``chains`` between two texts that are candidates for alignment."""
    excerpt = split_words(pa.array([" ".join(source)])).hashes.astype("<u4").tobytes()
    fields = {
        "first": pa.int64(),
        "excerpt": pa.binary(),
        "links": pa.array([chains]).type,
    }
    evidence = pa.array(
        [None, [(0, excerpt, chains)], None], pa.list_(pa.struct(fields))
    )
    texts = split_words(pa.array([" ".join(text)] * 3))
    return substring_dedup._unpack_chains(evidence, texts, min_words)[1]


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)), min_size=1
    )
)
def test_first_chain_is_optimal_and_each_match_is_used_once(matches):
    best_scores = {}
    for match in sorted(matches):
        gaps = {prev: gap(prev, match) for prev in best_scores}
        candidate_scores = [
            best_scores[prev] - GAP_COST * sum(g)
            for prev, g in gaps.items()
            if min(g) >= 0
        ]
        best_scores[match] = match[2] + max([0, *candidate_scores])
    chains = find_collinear_chains(list(matches))
    gaps = [gap(*pair) for pair in zip(chains[0], chains[0][1:])]
    assert all(min(gap_sizes) >= 0 for gap_sizes in gaps)
    assert sum(m[2] for m in chains[0]) - GAP_COST * sum(map(sum, gaps)) == max(
        best_scores.values()
    )
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


def test_passage_is_extracted_despite_sparse_trailing_matches():
    sparse_matches = [(start, start, 3) for start in range(70, 200, 13)]
    assert extract_passages([(0, 0, 60), *sparse_matches], 50, 0.9) == [(0, 60)]


def test_matching_words_between_nearby_edits_count_toward_similarity():
    source = list(range(50))
    text = [
        -1 if word in range(10, 40, 6) or word in range(12, 40, 6) else word
        for word in source
    ]
    assert extract_passages(align(text, source, [(0, 0, 5)]), 50, 0.8) == [(0, 50)]
    assert extract_passages(align(text, source, [(0, 0, 5)]), 50, 0.81) == []


def test_shared_phrase_is_aligned_only_if_extendable_to_a_passage():
    source = words(200, "source")
    text = replace_words(
        source, [*range(49, 100), *range(108, 150, 6), *range(150, 200)]
    )
    candidates = chains_to_align(text, source, [[[20, 20, 5]], [[101, 101, 5]]], 50)
    assert [(chain.links, chain.reach) for chain in candidates] == [
        ([[101, 101, 5]], (100, 150))
    ]


@pytest.mark.parametrize("vocabulary", [2, 5, 30, 1000])
def test_alignment_stays_within_chain_bounds(vocabulary):
    rng = random.Random(vocabulary)
    for trial in range(30):
        source = [f"w{rng.randrange(vocabulary)}" for _ in range(150)]
        text, source = (
            apply_random_edits(source, trial * 2, trial),
            source[: rng.randint(10, 150)],
        )
        starts = product(range(len(text) - 2), range(len(source) - 2))
        links = [[x, y, 3] for x, y in starts if text[x : x + 3] == source[y : y + 3]]
        # Links from another document with the same id may not match, or may even be out of bounds.
        unrelated_links = [
            [rng.randrange(170), rng.randrange(170), 3] for _ in range(3)
        ]
        links = sorted(rng.sample(links, min(len(links), 8)) + unrelated_links)
        chains = [[link] for link in links]
        chains += [
            list(pair) for pair in combinations(links, 2) if min(gap(*pair)) >= 0
        ]
        candidates = chains_to_align(text, source, chains, 1)
        bounds_by_chain = {str(chain.links): chain.reach for chain in candidates}
        for chain in chains:
            start, end = bounds_by_chain.get(str(chain), (0, 0))
            assert all(
                start <= x and x + size <= end
                for x, _, size in align(text, source, chain)
            )


def test_chaining_and_shared_seed_search_use_one_seed_lookup(spark):
    text = words(20_000, "copied")
    docs = create_documents_df(spark, [(doc_id, " ".join(text)) for doc_id in range(3)])
    with stage_totals(spark, read="inputRecords") as totals:
        removed = removed_words(SubstringDedup().apply(docs))
    assert removed == set(product([1, 2], range(len(text))))
    # One lookup reads the seeds of the three texts twice: to find their sources, and to join them.
    assert totals["read"] < 3 * 3 * len(seed_positions(text))


def test_chaining_is_unchanged_when_document_seeds_span_arrow_batches(spark):
    passage = words(400, "passage")
    texts = [passage, replace_words(passage, range(20, 390, 30)), passage[100:]]
    docs = create_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    dedup = SubstringDedup()
    candidates_df = dedup._leads(
        dedup._occurrences(dedup._seeds(docs.select("doc_id", "text")))
    )
    expected = sorted(map(str, candidates_df.collect()))
    with temporary_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        assert sorted(map(str, candidates_df.select("*").collect())) == expected != []


def test_seed_row_count_of_periodic_text_is_independent_of_length(spark):
    # Synthetic texts that repeat a single word.
    docs = create_documents_df(spark, [(0, "la " * 100), (1, "la " * 5000)])
    seeds = collect_dicts(SubstringDedup()._seeds(docs.select("doc_id", "text")))
    # Each text has one row for seeds with a full context window, and one for those near its end.
    assert sorted(row["doc_id"] for row in seeds) == [0, 0, 1, 1]
    positions = [
        (row["doc_id"], row["start"] + offset)
        for row in seeds
        for offset in range(row["repeats"])
    ]
    assert sorted(positions) == [*product([0], range(96)), *product([1], range(4996))]


def test_excerpt_shared_by_many_documents_is_materialized_once(spark):
    source = words(64, "source")
    doc_ids = range(1, 101)
    texts_df = frame(spark, [(0, " ".join(source))], "doc_id long, text string")
    ddl = "doc_id long, source_id long, links array<array<int>>, first long, last long"
    chains_df = frame(
        spark, [(doc_id, 0, [[0, 20, 5]], 16, 48) for doc_id in doc_ids], ddl
    )
    with stage_totals(spark, written="outputRecords") as totals, MaterializationScope(
        spark
    ) as scope:
        joined_df = _join_excerpts(chains_df, texts_df, scope)
    excerpt = (
        split_words(pa.array([" ".join(source[16:48])])).hashes.astype("<u4").tobytes()
    )
    assert {
        row["doc_id"]: row["excerpt"] for row in collect_dicts(joined_df)
    } == dict.fromkeys(doc_ids, excerpt)
    # Besides each document's chains, only one excerpt request and one excerpt are written.
    assert totals["written"] == len(doc_ids) + 2


def test_removes_injected_duplicate_passages(spark):
    passage = words(120, "a")
    other_passage = words(80, "b")
    min_passage = words(50, "c")
    fuzzy_copy = passage[:5] + apply_random_edits(passage[5:-5], 6, 0) + passage[-5:]
    sparse_copy = [
        word if pos % 30 < 18 else f"z{pos}" for pos, word in enumerate(passage)
    ]
    filler = {seed: words(30, seed) for seed in range(20)}
    cases = {
        0: (min_passage[:30] + filler[0] + min_passage[25:],) * 2,
        1: (filler[1] + passage + filler[2] + other_passage + filler[3] + min_passage,)
        * 2,
        2: (filler[4] + passage + filler[5], filler[4] + filler[5]),
        3: (filler[6] + fuzzy_copy + filler[7], filler[6] + filler[7]),
        4: (
            [word.replace("k", "K") for word in other_passage] + filler[8] + passage,
            filler[8],
        ),
        5: (filler[9] + min_passage + filler[10], filler[9] + filler[10]),
        6: (filler[11] + min_passage[:49] + filler[12],) * 2,
        7: (passage + filler[13] + other_passage, filler[13]),
        8: (other_passage + other_passage, []),
        9: (sparse_copy,) * 2,
        10: (words(60, "inner") * 3,) * 2,
        11: (["la"] * 3000,) * 2,
        12: (filler[14] + ["la"] * 2000, filler[14]),
    }
    cases |= {
        n: ([f"top{n}", *other_passage, f"end{n}"], [f"top{n}", f"end{n}"])
        for n in range(50, 350)
    }
    docs = create_documents_df(
        spark, [(n, " ".join(before)) for n, (before, _) in cases.items()]
    )
    rows_by_id = {
        row["doc_id"]: row for row in collect_dicts(SubstringDedup().apply(docs))
    }
    assert {n: row["text"] for n, row in rows_by_id.items()} == {
        n: " ".join(after) for n, (_, after) in cases.items()
    }
    assert rows_by_id[2]["removed"] == [{"first_word": 30, "n_words": 120}]


def test_duplicate_is_fully_removed_despite_earlier_partial_matches(spark):
    shadowed, recurring, texts = words(50, "hidden"), words(50, "recurring"), []
    texts += [shadowed[:49], shadowed[1:], shadowed, shadowed]
    texts += [[*recurring[:49], "and", *recurring[1:], "then", *recurring], recurring]
    rng = random.Random(0)
    for group_id in range(40):
        passage = words(75, group_id)
        for size in sorted(rng.randint(39, 60) for _ in range(12)):
            start = rng.randint(0, 75 - size)
            filler = words(40, f"own {len(texts)}")
            texts.append(filler[:20] + passage[start : start + size] + filler[20:])
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    expected = repeated_words(rows)
    assert {(doc_id, pos) for doc_id in (3, 5) for pos in range(50)} <= expected

    duplicate_id_row = (3, generate_text(50, "namesake"))
    result_df = SubstringDedup().apply(
        create_documents_df(spark, [*rows, duplicate_id_row])
    )
    assert removed_words(result_df) == expected
    assert duplicate_id_row in result_df.select("doc_id", "text").collect()


def test_one_shared_seed_is_enough_to_remove_near_duplicate(spark):
    rng, rows, expected = random.Random(0), [], set()
    for size, num_edits in [
        (50, 10),
        (55, 5),
        (60, 3),
        (60, 6),
        (60, 9),
        (80, 8),
        (80, 16),
    ] * 30:
        passage = words(size, len(rows))
        copy = replace_words(passage, rng.sample(range(3, size - 3, 4), num_edits))
        # Include the copy twice so that two chains point to the same source position.
        text = copy + words(30, f"between {len(rows)}") + copy
        rows += [(len(rows), " ".join(passage)), (len(rows) + 1, " ".join(text))]
        if seed_positions(passage).keys() & seed_positions(copy):
            expected |= {
                (len(rows) - 1, pos + offset)
                for pos in range(size)
                for offset in (0, size + 30)
            }
    assert len({doc_id for doc_id, _ in expected}) > 150
    assert not expected - removed_words(
        SubstringDedup().apply(create_documents_df(spark, rows))
    )


@pytest.mark.parametrize("options", [{}, {"tile_rows": 4}])
def test_near_duplicate_is_detected_despite_fragments_in_earlier_documents(
    spark, options
):
    texts, copy_ids = [], []
    for group_id in range(30):
        passage = words(80, group_id)
        fragments = [
            [passage[:48], passage[32:]],
            [passage[:60], passage[40:]],
            [passage[start : start + 30] for start in range(0, 51, 5)],
        ][group_id % 3]
        earlier_texts = [*fragments, passage]
        if group_id % 5 == 4:
            padded_texts = [
                text + words(20, (group_id, i)) for i, text in enumerate(earlier_texts)
            ]
            earlier_texts = [[word for text in padded_texts for word in text]]
        texts += [*earlier_texts, replace_words(passage, [25, 55])]
        copy_ids.append(len(texts) - 1)
    docs = create_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    removed_by_id = {
        row["doc_id"]: row["removed"]
        for row in collect_dicts(SubstringDedup(**options).apply(docs))
    }
    assert [
        n for n in copy_ids if removed_by_id[n] != [{"first_word": 0, "n_words": 80}]
    ] == []
    assert not any(removed_by_id[n] for n, text in enumerate(texts) if len(text) < 80)


@pytest.mark.parametrize("phrase", [["la"], ["ha", "ho"], ["one", "two", "three"]])
def test_periodic_run_is_encoded_in_few_rows_covering_all_offsets(phrase):
    search = SharedSeedSearch(50, 0.8, 5, 16_384)
    text = phrase * (180 // len(phrase))
    offsets = [start - search.reach for start in range(0, len(text) - 4, len(phrase))]
    occurrences = [
        {"source_id": 0, "cell": 0, "seeds": 1, "offset": offset} for offset in offsets
    ]
    batch = pa.record_batch(
        {"doc_id": [1], "text": [" ".join(text)], "places": [occurrences]}
    )
    contexts = search._surroundings(batch).to_pylist()
    assert len(contexts) == 3
    assert offsets == [
        offset + repeat * context["period"]
        for context in contexts
        for offset in context["offsets"]
        for repeat in range(context["repeats"])
    ]


def test_periodic_runs_are_aligned_at_every_offset(spark):
    # Synthetic periodic texts whose duplicate passages start in the middle of a run.
    texts = [["la"] * x + ["di"] * y for x, y in [(16, 16), (21, 31), (40, 21)]]
    texts += [
        ["ha", "ho"] * x + ["he", "hi"] * y for x, y in [(8, 8), (11, 16), (20, 11)]
    ]
    expected = {
        (doc_id, pos)
        for (_, source), (doc_id, text) in combinations(enumerate(texts), 2)
        for x, y in product(range(len(text) - 4), range(len(source) - 4))
        if text[x : x + 5] == source[y : y + 5]
        for span in extract_passages(align(text, source, [(x, y, 5)]), 50, 0.8)
        for pos in range(*span)
    }
    assert {doc_id for doc_id, _ in expected} == {2, 5}
    docs = create_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    assert removed_words(SubstringDedup().apply(docs)) == expected


def test_edge_case_rows_are_unchanged(spark):
    docs = create_documents_df(
        spark,
        [
            *edge_case_rows(),
            (None, generate_text(70, "twice")),
            (9008, generate_text(90, "same id")),
        ],
    )
    result_df = SubstringDedup().apply(docs)
    assert result_df.columns == [*docs.columns, "removed"]
    assert_same_rows(result_df.drop("removed"), docs)
    assert SubstringDedup().apply(create_documents_df(spark, [])).collect() == []


def test_query_removes_all_exact_duplicates_and_affects_few_other_documents(
    spark, folder, duck
):
    repeated = repeated_words(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    removed = removed_words(queries.repeated_passages(spark, folder))
    assert repeated <= removed
    assert len({doc_id for doc_id, _ in removed}) <= 1.2 * len(
        {doc_id for doc_id, _ in repeated}
    )
