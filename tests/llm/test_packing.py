"""Tests for tokenization against direct tokenizer output and packing against sequential best fit."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from beltline.llm import queries
from beltline.llm.packing import assemble_sequences, pack_best_fit
from beltline.llm.tokenizing import tokenize_into_pieces
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    create_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts


def reference_pieces(
    rows: list[tuple], tokenizer_path: str, max_length: int, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_tightly_packed(packed_rows: list[dict], capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        len(sequence_lengths)
        <= 1.01 * best_fit_decreasing([r["length"] for r in packed_rows], capacity) + 1
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    edge_case_texts = [
        "7 a7 77. x?! ß, 7's \u0301. ...!",
        "It's  ΟΔΟΣ é ́x İ\x1c\x85y",
    ]
    edge_case_texts += ["a<|endoftext|>b", "a " * 7]
    rows = [*edge_case_rows(), *enumerate(edge_case_texts)]
    tokenizer_path = queries.tokenizer_file(name)
    actual_df = tokenize_into_pieces(
        create_documents_df(spark, rows), tokenizer_path, 8, end_id=7
    ).filter("piece < 99")
    assert_same_rows(
        actual_df,
        [
            piece
            for piece in reference_pieces(rows, tokenizer_path, 8, 7)
            if piece[1] < 99
        ],
    )


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(0).choices(range(1, 101), k=2000),
        [30] * 1000 + random.Random(1).choices(range(10, 60), k=2000),
        [51] * 20 + [1] * 3000,
    ],
    ids=["uniform", "a third equal", "wide gaps and tiny pieces"],
)
def test_packing_is_as_tight_as_sequential_best_fit(spark, lengths):
    pieces_df = create_df(
        spark, enumerate(lengths), "number long, length int", partitions=4
    )
    packed_rows = collect_dicts(pack_best_fit(pieces_df, 100))
    assert sorted((row["number"], row["length"]) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert_tightly_packed(packed_rows, 100)


def test_packing_state_carries_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lengths = [(60,)] * 300 + [(55,)] * 50 + [(40,)] * 900
    assert_tightly_packed(
        collect_dicts(pack_best_fit(create_df(session, lengths, "length int"), 100)),
        100,
    )


def test_assigns_piece_to_fullest_sequence_that_fits(spark):
    rows = [(size, bytes([size]) * size) for size in (6, 7, 8, 3)]
    packed_df = pack_best_fit(
        create_df(spark, rows, "length int, token_ids binary"), 10
    )
    expected = [
        (0, b"\10" * 8, [0]),
        (1, b"\7" * 7 + b"\3" * 3, [0, 7]),
        (2, b"\6" * 6, [0]),
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_handles_edge_case_pieces_and_empty_input(spark):
    rows = [(None, "old"), (0, "old"), (5, None), (5, None)]
    pieces_df = with_conflicting_columns(
        create_df(spark, rows, "length int, offset string")
    )
    packed_df = pack_best_fit(pieces_df, 10)
    assert packed_df.columns == [
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    expected = [(None, None, None), (0, None, None), (5, 0, 0), (5, 0, 5)]
    assert_same_rows(packed_df.select("length", "sequence_id", "offset"), expected)
    assert queries.packing_plan(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        pack_best_fit(create_df(spark, [(11,)], "length int"), 10)


def test_query_packs_every_piece_in_sample(spark, folder, duck):
    rows = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    pieces = reference_pieces(
        rows, queries.tokenizer_file("word_bpe_49k.json"), 2048, 0
    )
    packed_df = queries.packed_pieces(spark, folder)
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_tightly_packed(collect_dicts(packed_df), 2048)
