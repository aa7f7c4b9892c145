"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the
corpus tables. All stages but the last preserve their input columns. See the operators'
docstrings for how nulls, empty texts and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from beltline.llm.decontamination import Decontamination
from beltline.llm.jaccard_join import JaccardJoin
from beltline.llm.queries import packing_plan, table, toxicity_filter
from beltline.llm.substring_dedup import SubstringDedup
from beltline.llm.texts import spare_name
from beltline.sources.storage import MaterializationScope, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return toxicity_filter(docs, table(spark, sf_dir, "labels")).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin().keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents emptied as a result.

    ``n_chars`` is recomputed for documents whose text changes.
    """
    spans_col = spare_name("spans")
    has_removed_spans = size(spans_col) > 0
    return (
        SubstringDedup()
        .apply(docs, spans_col)
        .filter(~has_removed_spans | (col("text") != ""))
        .withColumn(
            "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
        )
        .drop(spans_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontamination(table(spark, sf_dir, "benchmark")).keep_clean(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a training sequence and an offset."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with MaterializationScope(spark) as scope:
        for _, stage in filter_stages:
            docs = scope.keep(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))
