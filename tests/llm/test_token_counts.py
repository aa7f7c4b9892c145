"""Test token counts against exhaustive search and a reference unigram tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from beltline.llm import queries
from beltline.llm.token_counts import (
    COST_SCALE,
    UnigramModel,
    count_tokens,
    load_sentencepiece_log_probs,
)
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import assert_same_rows, collect_dicts


def enumerate_segmentations(
    word: str, costs: dict[str, int], unknown_cost: int
) -> list[tuple[int, int]]:
    if not word:
        return [(0, 0)]
    prefixes = [
        (len(piece), cost, 1) for piece, cost in costs.items() if word.startswith(piece)
    ]
    return [
        (cost + suffix_cost, n_tokens + suffix_tokens)
        for size, cost, n_tokens in [
            *prefixes,
            (1, unknown_cost, len(word[0].encode())),
        ]
        for suffix_cost, suffix_tokens in enumerate_segmentations(
            word[size:], costs, unknown_cost
        )
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(1, 4), min_size=1
    ),
    st.lists(st.text("abé😀", max_size=7)),
)
def test_trie_finds_min_cost_segmentation_with_fewest_tokens(pieces, pretokens):
    model = UnigramModel.of({piece: -cost for piece, cost in pieces.items()})
    costs = {piece: cost * COST_SCALE for piece, cost in pieces.items()}
    token_counts, total_costs = model.segment(pretokens)
    expected = [
        min(enumerate_segmentations(word, costs, model.unknown_cost))
        for word in pretokens
    ]
    assert list(zip(total_costs, token_counts)) == expected


def test_counts_match_tokenizers_library(spark, folder, duck):
    log_probs = load_sentencepiece_log_probs(
        queries.tokenizer_file("piece_bpe_32k.model")
    )
    min_log_prob = min(log_probs.values())
    byte_fallback = [(f"<0x{byte:02X}>", min_log_prob) for byte in range(256)]
    reference = Tokenizer(
        models.Unigram(
            [("<unk>", min_log_prob), *byte_fallback, *log_probs.items()], 0, True
        )
    )
    reference.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()]
    )
    texts = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    expected = [(doc_id, len(reference.encode(text))) for doc_id, text in texts]
    assert_same_rows(
        queries.token_counts(spark, folder).select("doc_id", "n_tokens"), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    model = UnigramModel.of({"▁": -1.0, "x": -2.0, "▁x": -2.5, "yy": -1.0})
    counts = collect_dicts(
        count_tokens(create_documents_df(spark, edge_case_rows(0)), model)
    )
    assert [row["doc_id"] for row in counts] == [
        doc_id for doc_id, _ in edge_case_rows(0)
    ]
    assert [row["n_tokens"] for row in counts[:7]] == [0, 0, 0, 1, 2, 15, 1501]
    assert [row["n_pretokens"] for row in counts] == [
        0,
        0,
        0,
        1,
        1,
        2,
        1,
        60_000,
        70,
        70,
        70,
    ]
    assert counts[3]["log_prob"] == pytest.approx(-2.5)
    assert count_tokens(create_documents_df(spark, []), model).collect() == []
