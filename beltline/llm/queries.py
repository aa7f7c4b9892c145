"""Predefined corpus queries. Each takes a SparkSession and the folder of the corpus tables."""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from beltline.llm.decontamination import Decontamination
from beltline.llm.embedding_dedup import EmbeddingDedup
from beltline.llm.jaccard_join import JaccardJoin
from beltline.llm.language_id import NgramFilters
from beltline.llm.license_templates import BASE_TEMPLATES
from beltline.llm.licenses import scan_licenses
from beltline.llm.packing import pack_best_fit
from beltline.llm.substring_dedup import SubstringDedup
from beltline.llm.token_counts import (
    UnigramModel,
    count_tokens,
    load_sentencepiece_log_probs,
)
from beltline.llm.tokenizing import tokenize_into_pieces
from beltline.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from beltline.llm.warc import read_warc, write_warc
from beltline.sources.storage import create_scratch_folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using a unigram model with a 32,000-piece vocabulary."""
    log_probs = load_sentencepiece_log_probs(
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(table(spark, folder, "documents"), UnigramModel.of(log_probs))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of 0.93 or more."""
    return EmbeddingDedup(threshold=0.93).groups(table(spark, folder, "embeddings"))


def toxicity_filter(docs: DataFrame, labels: DataFrame) -> ToxicityFilter:
    """Fit a toxicity filter, holding out the labels of 25% of the documents for evaluation."""
    return ToxicityFilter.fit(docs, labels.filter(~_in_fold(2, of=4)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = table(spark, folder, "documents")
    return (
        toxicity_filter(docs, table(spark, folder, "labels"))
        .scores(docs)
        .select(
            "doc_id",
            _in_fold(2, of=4).alias("held_out"),
            "score",
            (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
            "threshold",
            "rejected",
        )
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return each piece's sequence assignment and token id checksum."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with_checksum = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_best_fit(with_checksum, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing."""
    return packing_plan(table(spark, folder, "documents"), tokenizer_dir)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    n_removed_words = aggregate(
        "removed.n_words", lit(0).cast("long"), lambda acc, n: acc + n
    )
    return (
        SubstringDedup()
        .apply(docs)
        .select(
            "doc_id",
            size("removed").alias("n_passages"),
            n_removed_words.alias("n_removed_words"),
            "removed",
            "text",
        )
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 3-word shingles have a Jaccard similarity of 0.9 or more."""
    join = JaccardJoin(shingle_words=3, threshold=Fraction(9, 10))
    return join.groups(table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses in each document, also reporting base template matches separately."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(BASE_TEMPLATES))
    return scan_licenses(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of the words."""
    detector = Decontamination(table(spark, folder, "benchmark"))
    return detector.matches(table(spark, folder, "documents")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        "matches",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    predictions = NgramFilters().fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archives = write_warc(
        table(spark, folder, "pages"), create_scratch_folder(spark, "warc")
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_warc(archives, columns)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
