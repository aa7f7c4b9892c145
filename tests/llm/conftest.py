"""Fixtures that expose the sample corpus to Spark and DuckDB."""

import duckdb
import pytest


@pytest.fixture(scope="session")
def folder(sample) -> str:
    return sample("sf0.01").folder


@pytest.fixture(scope="session")
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection
