"""Tests for embedding near-duplicate detection against a brute-force reference."""

import duckdb
import numpy as np
import pytest

from beltline.llm import queries
from beltline.llm.embedding_dedup import EmbeddingDedup
from beltline.llm.queries_sql import EMBEDDING_DUPLICATES_SQL
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_dicts

DDL = "vec_id long, embedding array<float>, label int"


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random vectors with exactly the given cosine similarity to the unit ``vectors``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + (1 - cosine**2) ** 0.5 * normalize(orthogonal)


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(embeddings_df):
    connection = duckdb.connect()
    connection.register("embeddings", embeddings_df.toArrow())
    return connection.sql(EMBEDDING_DUPLICATES_SQL).to_arrow_table()


@pytest.mark.parametrize(
    "search", [EmbeddingDedup(), EmbeddingDedup(key_pivots=2, filed=8)]
)
def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, search):
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(3000, 64)))
    above = vectors_at_cosine(base[:400], 0.9301, rng)
    below = vectors_at_cosine(base[400:600], 0.9299, rng)
    vectors = np.vstack([base, above, below]) * rng.uniform(0.1, 9, (3600, 1))
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    duplicates = collect_dicts(
        search.groups(create_df(spark, rows, DDL)).filter("NOT kept")
    )
    assert all(row["component_id"] == row["vec_id"] - 3000 < 400 for row in duplicates)
    assert all(row["n_links"] == 1 for row in duplicates)
    assert len(duplicates) >= 0.95 * 400


def test_large_cluster_chain_and_edge_case_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(200, 16)))
    cluster = vectors_at_cosine(np.repeat(base[:1], 150, axis=0), 0.99, rng)
    chain = [
        [np.cos(angle), np.sin(angle), *[0] * 14] for angle in np.arange(0, 3, 0.25)
    ]
    vectors = [*base.tolist(), *cluster.tolist(), *[cluster[0].tolist()] * 40, *chain]
    rows = [(vec_id, vector, vec_id % 50 == 0) for vec_id, vector in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [3e38, 3e38],
        [1e-40] * 2,
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows = [(vec_id, vector, int(label)) for vec_id, vector, label in rows]
    embeddings_df = create_df(
        spark, [*rows, (2000, vectors[0], None), (2001, vectors[0], None)], DDL
    )
    actual_df = EmbeddingDedup(tile_vectors=32).groups(
        with_conflicting_columns(embeddings_df)
    )
    assert_same_rows(actual_df, brute_force_duplicates(embeddings_df))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (5, [1.0, 2.0], 0),
        (5, [1.0, 2.0], 0),
        (3, [1.0, 2.1], 0),
        (None, [1.0, 2.0], 0),
    ]
    expected = [
        (5, 1, 3, False),
        (5, 1, 3, False),
        (3, 1, 3, True),
        (None, 0, None, True),
    ]
    assert_same_rows(EmbeddingDedup().groups(create_df(spark, rows, DDL)), expected)
    assert EmbeddingDedup().groups(create_df(spark, [], DDL)).collect() == []


def test_query_matches_reference_sql(spark, folder, duck):
    actual_df = queries.embedding_duplicates(spark, folder)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(actual_df, duck.sql(EMBEDDING_DUPLICATES_SQL).to_arrow_table())
