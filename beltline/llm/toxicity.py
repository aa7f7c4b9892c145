"""Score and filter out toxic documents with a convolutional classifier.

The network is trained on a bounded sample of the labelled documents, using only their text.
The remaining labelled documents are used to calibrate per-language thresholds. Scoring and
filtering take a single scan, with no shuffle.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

from beltline.llm.text_cnn import TextCnn, TrainingConfig, train
from beltline.operators.joins import broadcast_if_small
from beltline.sources.storage import MaterializationScope

DEFAULT_THRESHOLD = 0.3
# Hold out one in N labelled documents from training, so that some remain for calibration.
HOLDOUT_MODULUS = 8
THRESHOLD_STEPS = 100
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class ToxicityFilter:
    """A toxicity classifier with per-language rejection thresholds."""

    network: TextCnn
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 12_000,
        max_bytes: int = 40_000_000,
        min_calibration_examples: int = 20,
        training_config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Fit a filter on the ``docs`` (``doc_id``, ``text``, ``lang``) that have ``labels``.

        The network is trained on at most ``max_examples`` untruncated texts totalling at most
        ``max_bytes``, sampled by id hash. A language gets the threshold that maximizes F1 if its
        remaining documents include at least ``min_calibration_examples`` of each class (toxic
        and clean). Ties go to the threshold closest to ``DEFAULT_THRESHOLD``, which is also the
        fallback for all other languages, including null.

        Labels with a null ``doc_id`` or ``toxic`` are ignored, and a document is toxic if any of
        its labels is positive. Without toxic examples, nothing is ever rejected.
        """
        doc_labels = (
            labels.select("doc_id", col("toxic").cast("int"))
            .dropna()
            .groupBy("doc_id")
            .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        )
        sample_key = xxhash64("doc_id")
        is_holdout = pmod(F.hash("doc_id"), HOLDOUT_MODULUS) == 0
        docs = docs.select("doc_id", "text", "lang")
        with MaterializationScope(docs.sparkSession) as scope:
            doc_labels = scope.keep(
                doc_labels.withColumns({"turn": sample_key, "reserved": is_holdout})
            )
            sampled_labels = (
                doc_labels.filter("NOT reserved").orderBy("turn").limit(max_examples)
            )
            sample = scope.keep(
                _deduplicate_examples(docs.join(broadcast(sampled_labels), "doc_id"))
            )
            examples = (
                _limit_sample_size(sample, max_examples, max_bytes)
                .orderBy("turn")
                .toArrow()
            )
            max_sample_key = int(
                examples["turn"].to_numpy().max(initial=np.iinfo(np.int64).min)
            )
            network = train(
                examples["text"], examples["toxic"].to_numpy(), training_config
            )

            calibration_labels = doc_labels.filter(
                col("reserved") | (col("turn") > max_sample_key)
            )
            calibration_docs = docs.join(
                broadcast_if_small(calibration_labels.select("doc_id", "toxic")),
                "doc_id",
            )
            scored_docs = calibration_docs.select(
                "lang", "toxic", _score_toxicity(network).alias("score")
            )
            return cls(
                network, calibrate_thresholds(scored_docs, min_calibration_examples)
            )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``threshold`` and ``rejected`` for each row.

        A score at or above the threshold is rejected. Null and empty texts are scored as having
        no words, and long texts are not truncated. Null ids and duplicate rows are preserved,
        empty input produces empty output, and other columns are ignored.
        """
        return docs.select(
            "doc_id",
            _score_toxicity(self.network).alias("score"),
            self._threshold().alias("threshold"),
        ).withColumn("rejected", col("score") >= col("threshold"))

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``scores`` does not reject, keeping all columns."""
        return docs.filter(_score_toxicity(self.network) < self._threshold())

    def _threshold(self) -> Column:
        entries = [lit(item) for entry in self.thresholds.items() for item in entry]
        lang_threshold = try_element_at(
            create_map(*entries).cast("map<string, double>"), "lang"
        )
        return coalesce(lang_threshold, lit(DEFAULT_THRESHOLD))


def calibrate_thresholds(scored_docs: DataFrame, min_examples: int) -> dict[str, float]:
    """Return the threshold that maximizes F1 for each ``lang``, given ``score`` and ``toxic``."""
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    histogram = (
        scored_docs.filter("lang IS NOT NULL")
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.sum("toxic").alias("toxic"), count("*").alias("rows"))
    )
    threshold_stats = (
        histogram.withColumn(
            "cut", explode(expr(f"sequence(1, {THRESHOLD_STEPS - 1})"))
        )
        .groupBy("lang", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            expr("sum(IF(step >= cut, toxic, 0))").alias("caught"),
            expr("sum(IF(step >= cut, rows, 0))").alias("rejected"),
            F.sum("toxic").alias("toxic"),
            expr("sum(rows - toxic)").alias("clean"),
        )
        .filter(least("toxic", "clean") >= max(1, min_examples))
    )
    f1 = 2 * col("caught") / (col("rejected") + col("toxic"))
    sort_key = struct(f1, -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    best_thresholds = threshold_stats.groupBy("lang").agg(max_by("threshold", sort_key))
    thresholds = dict(
        best_thresholds.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} common values, so it is no language code"
        )
    return thresholds


def _score_toxicity(network: TextCnn) -> Column:
    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    return toxicity_udf("text")


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Deduplicate by text, so rare words in a heavily duplicated text do not look predictive."""
    return labelled_docs.groupBy(coalesce("text", lit("")).alias("text")).agg(
        F.max("toxic").alias("toxic"), F.min("turn").alias("turn")
    )


def _limit_sample_size(
    sample: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return the first examples by sampling key (``turn``) that fit the row and byte limits.

    The cutoff is computed from text sizes only.
    """
    with_sizes = sample.withColumns(
        {"bytes": octet_length("text"), "digest": xxhash64("text")}
    )
    sort_cols = ["turn", "digest"]
    candidates = (
        with_sizes.filter(col("bytes") <= max_bytes)
        .orderBy(sort_cols)
        .limit(max_examples)
    )
    running_totals = candidates.select(
        *sort_cols, F.sum("bytes").over(Window.orderBy(sort_cols)).alias("total")
    )
    within_limit = broadcast(running_totals.filter(col("total") <= max_bytes))
    return with_sizes.join(within_limit, sort_cols, "semi").select(
        "text", "toxic", "turn"
    )
