"""Tests for language identification on synthetic languages and held-out documents."""

import pyarrow as pa
import pytest

from beltline.llm import queries
from beltline.llm.language_id import NgramFilters
from tests.llm.corpus import create_documents_df, edge_case_rows, words
from tests.support import collect_dicts

# Enough synthetic languages that the language bitmask needs more than one byte.
SYLLABLES = {
    f"l{i}": " ".join(consonant + vowel for vowel in "aeiou")
    for i, consonant in enumerate("bdfgkmprж語")
}


def generate_language_text(lang: str, num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def training(spark):
    rows = [(0, generate_language_text(lang, 2000, 0), lang) for lang in SYLLABLES]
    mixed_language_row = (
        1,
        f"{generate_language_text('l3', 9000, 1)} {generate_language_text('l0', 200, 1)}",
        "l3",
    )
    return create_documents_df(
        spark,
        [
            *rows,
            mixed_language_row,
            mixed_language_row,
            (2, None, "l1"),
            (None, "zzz", None),
        ],
    )


def test_identifies_each_language_and_handles_edge_case_rows(spark, training):
    model = NgramFilters().fit(training)
    texts = [
        generate_language_text(lang, 3, "unseen").upper() for lang in SYLLABLES
    ] + ["12 + 3 😀", "zzz"]
    predictions = collect_dicts(
        model.predict(
            create_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
        )
    )
    expected = [*SYLLABLES, "und", "l3", "und", "und", "und", "l3", "und"]
    assert [row["lang_pred"] for row in predictions[: len(expected)]] == expected
    assert len(predictions) == len(texts) + len(edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_hits_are_corrected_for_false_positives(training):
    undersized_model = NgramFilters(orders=(5,), slot_bits=8, hashes=1).fit(training)
    unknown_text = " ".join(words(20_000, 0, "x y z w q c h j v t"))
    assert undersized_model.false_positive_rates.max() > 0.4
    assert abs(undersized_model.hits(pa.array([unknown_text]))).max() < 0.02 * len(
        unknown_text
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = NgramFilters().fit(create_documents_df(spark, []))
    assert model.predict(create_documents_df(spark, [(1, "word")])).collect() == [
        (1, "und", 0)
    ]


def test_held_out_accuracy_on_sample(spark, folder):
    predictions_df = queries.languages(spark, folder).filter("held_out")
    rows = collect_dicts(
        predictions_df.join(queries.table(spark, folder, "documents"), "doc_id")
    )
    assert sum(row["lang_pred"] == row["lang"] for row in rows) >= 0.96 * len(rows) > 0
