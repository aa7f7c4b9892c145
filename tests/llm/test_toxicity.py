"""Test the CNN toxicity classifier and its thresholds, using synthetic words as insults."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from beltline.llm import queries
from beltline.llm.text_cnn import TextCnn, train
from beltline.llm.toxicity import ToxicityFilter, calibrate_thresholds
from tests.llm.corpus import (
    create_documents_df,
    create_df,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_dicts

LABELS_DDL = "doc_id long, toxic int"


def example(number: int) -> tuple[str, int]:
    is_toxic = number % 5 == 0
    insult = f"Grzwq{number}!" if is_toxic else ""
    return (
        f"{generate_text(number % 90, number)} {insult} {generate_text(20, -number)}",
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def fitted(spark) -> ToxicityFilter:
    docs = create_documents_df(
        spark, [*((n, example(n)[0], "xx") for n in range(400)), *edge_case_rows()]
    )
    labels = [(n, example(n)[1]) for n in range(400)] * 2 + [
        (None, 1),
        (3, None),
        (9000, 0),
    ]
    return ToxicityFilter.fit(
        docs, create_df(spark, labels, LABELS_DDL), max_examples=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(6, 3), (2, 4, 3), (4,), (4,), (1,)]
    network = TextCnn(np.arange(5), *(rng.normal(0, 0.5, shape) for shape in shapes))
    rows = rng.integers(1, 6, (2, 13))
    bounds = np.array([0, 5, 12])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        activations = network.responses(network.vectors(rows))
        _, scores = network.head(
            np.maximum.reduceat(activations, bounds[:-1], axis=1).T
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(rows, bounds, labels)
    ):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_score_is_independent_of_other_texts_in_batch():
    texts, labels = zip(*map(example, range(100)))
    network = train(pa.array(texts), np.array(labels))
    test_texts = ["grzwq1", "", None, "kamo grzwq2", "kamo"]
    unbatched_scores = [
        network.scores(pa.array([text], pa.string()))[0] for text in test_texts
    ]
    assert network.scores(pa.array(test_texts)) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_detects_unseen_variants_at_any_position_and_keeps_edge_case_rows(
    spark, fitted
):
    rows = [*((n, example(n)[0], "xx") for n in range(400, 500)), *edge_case_rows()]
    docs = create_documents_df(
        spark, [*rows, (1, generate_text(50_000, 1) + " GRZWQs")]
    )
    clean_docs = create_documents_df(
        spark, [row for row in rows if not (len(row) == 3 and example(row[0])[1])]
    )
    assert_same_rows(fitted.keep_clean(docs), clean_docs)
    scores = collect_dicts(fitted.scores(docs))
    assert len(scores) == len(rows) + 1 and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert list(fitted.thresholds) == ["xx"]


def test_language_affects_threshold_but_not_score(spark, fitted):
    strict_filter = replace(fitted, thresholds={"aa": 0.0})
    docs = create_documents_df(
        spark, [(1, "kamo", "aa"), (2, "kamo", "bb"), (3, "kamo", None)]
    )
    scores = collect_dicts(strict_filter.scores(docs))
    assert [row["rejected"] for row in scores] == [True, False, False]
    assert len({round(row["score"], 6) for row in scores}) == 1


def test_calibration_picks_optimal_threshold_closest_to_default_per_language(spark):
    def build_rows(lang, clean_score, toxic_score, count=3):
        return [(lang, 0, clean_score), (lang, 1, toxic_score)] * count

    scored_rows = [
        *build_rows("high", 0.615, 0.9),
        *build_rows("low", 0.01, 0.125),
        *build_rows("wide", 0.0, 1.0),
    ]
    scored_rows += [*build_rows("rare", 0.7, 0.8, count=2), *build_rows(None, 0.7, 0.8)]
    thresholds = calibrate_thresholds(
        create_df(spark, scored_rows, "lang string, toxic int, score double"), 3
    )
    assert thresholds == {"high": 0.62, "low": 0.12, "wide": 0.3}


@pytest.mark.parametrize(
    "rows, labels", [([], []), (edge_case_rows(0), [(0, 0), (3, 0)])]
)
def test_keeps_all_rows_when_fitted_without_toxic_examples(spark, rows, labels):
    docs = create_documents_df(spark, rows)
    untrained_filter = ToxicityFilter.fit(docs, create_df(spark, labels, LABELS_DDL))
    assert untrained_filter.keep_clean(docs).count() == len(rows)


def test_held_out_f1_score_on_sample_data(spark, sample):
    folder = sample("sf0.1").folder
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    rows = collect_dicts(
        held_out_df.join(queries.table(spark, folder, "labels"), "doc_id")
    )
    true_positives = sum(row["predicted"] * row["toxic"] for row in rows)
    assert (
        2 * true_positives / sum(row["predicted"] + row["toxic"] for row in rows)
        >= 0.88
    )
