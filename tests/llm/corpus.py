"""Synthetic documents for the corpus tests, with words built from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests import support

SYLLABLES = "ka mo ri tu ne sa lo vi pe zu é"

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "matches",
        "words",
        "size",
        "count",
        "digest",
        "salt",
        "seed",
        "low",
        "id",
    ),
    *("payload", "threshold", "chains", "start", "place", "a.b"),
)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str, partitions: int = 2
) -> DataFrame:
    return support.frame(spark, rows, ddl).coalesce(partitions)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text[, language]) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("x").alias(name) for name in CONFLICTING_COLUMNS))


def words(count: int, seed: object, syllables: str = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(2, 6))) for _ in range(count)]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(original: list[str], num_edits: int, seed: object) -> list[str]:
    """Copy ``original`` with random insertions, deletions and substitutions at distinct positions."""
    rng = random.Random(str(seed))
    edited = list(original)
    for position in sorted(rng.sample(range(len(original)), num_edits), reverse=True):
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        edited[position : position + num_removed] = [
            f"new{rng.getrandbits(32)}"
        ] * num_added
    return edited


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, tiny and very long texts, a null id, and a duplicate."""
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        "\0",
        "日本語 😀",
        "y" * 3000,
        generate_text(60_000, "long"),
    ]
    rows = list(enumerate([*texts, generate_text(70, "twice")], first_id))
    return [*rows, rows[-1], (None, generate_text(70, "no id"))]
