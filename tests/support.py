"""Helpers for sharing input tables between Spark and DuckDB and comparing their results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beltline.sources.tables import SCHEMAS, TableFolder

Rows = DataFrame | pa.Table | Iterable[tuple]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write ``rows`` to Parquet with the schema of ``table``, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


class IncrementalSource:
    """Streaming input tables that are populated one Parquet part file at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.tables = TableFolder(spark, str(folder))
        self.parts = 0

    def add(self, table: str, rows: list[dict]) -> DataFrame:
        self.parts += 1
        write_rows(Path(self.tables.path(table)) / f"{self.parts}.parquet", table, rows)
        return self.tables.stream(table)


class World:
    """A folder of input tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.tables = TableFolder(spark, self.folder)
        self.duck = duckdb.connect()
        self.duck.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self.duck.read_parquet(self.tables.path(name)).create_view(name)

    @classmethod
    def write(
        cls, spark: SparkSession, folder: Path, tables: Mapping[str, list[dict]]
    ) -> "World":
        for name in SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
        return cls(spark, folder)

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return query(self.spark, self.folder)

    def sql(self, statement: str) -> pa.Table:
        return self.duck.sql(statement).to_arrow_table()

    def rows(self, statement: str) -> list[dict]:
        return self.sql(statement).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as tuples in a canonical order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            repr(non_floats),
            [round(value, 6) for value in row if isinstance(value, float)],
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _normalize_value(value: object) -> object:
    return value.isoformat() if hasattr(value, "isoformat") else value


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a small tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_same_types(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and types match, ignoring numeric width since SQL widens types."""

    def normalize_type(field: pa.Field) -> str:
        if pa.types.is_integer(field.type) or getattr(field.type, "scale", None) == 0:
            return "integer"
        return (
            "float"
            if pa.types.is_floating(field.type)
            else str(field.type).split("[")[0]
        )

    actual_types = [
        (field.name, normalize_type(field)) for field in to_arrow_schema(actual.schema)
    ]
    assert actual_types == [
        (field.name, normalize_type(field)) for field in expected.schema
    ]


def track_row_counts(spark: SparkSession) -> AbstractContextManager[Counter]:
    """Count the rows ``read`` and ``written`` by the Spark jobs in a ``with`` block."""
    return stage_totals(spark, read="inputRecords", written="outputRecords")


@contextmanager
def stage_totals(spark: SparkSession, **metrics: str) -> Iterator[Counter]:
    """Sum stage ``metrics`` over the Spark jobs in a ``with`` block, keyed by the given names."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.dagScheduler().nextStageId()

    totals = Counter()
    first_stage_id = get_next_stage_id()
    yield totals
    for stage in map(
        spark_context.statusStore().lastStageAttempt,
        range(first_stage_id, get_next_stage_id()),
    ):
        totals.update(
            {name: getattr(stage, metric)() for name, metric in metrics.items()}
        )


def data_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one Spark SQL config value for the actions inside a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
