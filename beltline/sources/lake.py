"""Partitioned Parquet tables registered in the Spark catalog."""

import atexit
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_count,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from beltline.operators.joins import join_null_safe, union_all
from beltline.session import setting
from beltline.sources import storage

# Preserves values that are unsafe in a folder name; their rows go to the null partition.
EXACT_PARTITION_VALUE = "exact_partition_value"

# Maximum number of partition values in one scan's IN filter; longer lists use several scans.
MAX_LISTED_PARTITIONS = 10_000

# Number of hash shards for stored rows. Must not change once data has been written.
DEFAULT_SHARDS = 16

# Default query for a table's public view.
SELECT_ALL_SQL = "SELECT * FROM stored"

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_MAX_NAME_BYTES = 255
# Characters that are percent-encoded, taking three bytes each, in partition folder names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""


def select_columns_sql(columns: Iterable[str]) -> str:
    """Build a view query that exposes only ``columns``."""
    return f"SELECT {', '.join(columns)} FROM stored"


def folder_safe(column: str) -> Column:
    """Return the value of ``column`` if it round-trips as a partition folder name, else null."""
    value = col(column)
    name_bytes = (
        len(column)
        + 1
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
    )
    is_invalid = value.isin("", "__HIVE_DEFAULT_PARTITION__") | value.contains("\0")
    return when((name_bytes <= _MAX_NAME_BYTES) & ~is_invalid, value)


def compute_shard_id(game_col: str, shards: int = DEFAULT_SHARDS) -> Column:
    """Hash a game to a stable shard ID, for tables too small to need a partition per game."""
    return pmod(xxhash64(game_col), lit(shards)).cast("int")


def sync_catalog(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_col: str
) -> None:
    """Register ``path`` as the table ``name``, including its existing partitions.

    An existing table is validated without rediscovering its partitions. It is rejected if it was
    registered differently, since overwriting one of its partitions could empty all the others.
    """
    location = storage.qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        _check_registration(spark, name, location, schema)
    else:
        _prepare_table_registration(spark, name, path)
        spark.sql(
            f"""
            CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({partition_col}) LOCATION :location
            """,
            {"name": name, "location": location},
        )
        if not storage.is_empty_folder(spark, path):
            spark.catalog.recoverPartitions(name)


def register_folder(spark: SparkSession, name: str, path: str, ddl: str) -> None:
    """Expose the streaming file sink at ``path``, partitioned by ``day``, as the view ``name``."""
    if not spark.catalog.tableExists(f"{name}_files"):
        _prepare_table_registration(spark, name, path)
        spark.sql(
            f"CREATE TABLE {name}_files ({ddl}, day date) USING parquet LOCATION :location",
            {"location": storage.qualify_path(spark, path)},
        )
        spark.sql(f"CREATE VIEW {name} AS SELECT * EXCEPT (day) FROM {name}_files")


def _prepare_table_registration(spark: SparkSession, name: str, path: str) -> None:
    storage.make_folder(spark, path)
    if database := name.rpartition(".")[0]:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})


def _check_registration(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    describe_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    metadata = json.loads(describe_df.first()[0])
    options = {
        key.lower(): value
        for key, value in metadata.get("storage_properties", {}).items()
    }
    if (
        options.get("partitionoverwritemode") != "dynamic"
        or metadata.get("location") != location
    ):
        raise ValueError(
            f"{name} already exists and is not the lake table at {location}"
        )
    if {column["name"] for column in metadata["columns"]} != set(schema.names):
        raise ValueError(
            f"{name} already exists with other columns than {schema.names}"
        )


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a scratch table and its side tables from the catalog, which may outlive their files."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None and active_session.sparkContext is spark.sparkContext:
        for table in spark.sql(f"SHOW TABLES LIKE '{name}*'").collect():
            object_type = "TABLE" if table.tableName.endswith("_files") else "VIEW"
            spark.sql(
                f"DROP {object_type} IDENTIFIER(:name)", {"name": table.tableName}
            )


class LakeTable:
    """A catalog table with one ``<partition_col>=<value>`` folder per partition.

    The files are registered as ``<name>_files``. ``name`` is a view defined by ``view_sql``, which
    reads the rows from the CTE ``stored`` and can hide a job's internal metadata. Each file is
    sorted by the ``sorted_by`` columns, so filters on them can skip most of its data.

    Only one job may write at a time. Spark commits partitions after all tasks succeed, but not
    atomically, so a crash during the commit can lose a partition. Replacement data is therefore
    staged in ``<path>_pending`` first, which lets the next writer finish the overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        ddl: str,
        partition_col: str,
        view_sql: str = SELECT_ALL_SQL,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_col = partition_col
        self._sorted_by = sorted_by
        self._files = f"{name}_files"
        self._pending = f"{path}_pending"
        schema = StructType.fromDDL(ddl)
        self.columns = schema.fieldNames()
        self._partitioned_by_text = schema[partition_col].dataType == StringType()
        if self._partitioned_by_text:
            schema.add(EXACT_PARTITION_VALUE, StringType())

        view_exists = spark.catalog.tableExists(name)
        if view_exists and not spark.catalog.tableExists(self._files):
            raise ValueError(f"{name} already exists and is not a lake table")
        sync_catalog(spark, self._files, path, schema, partition_col)
        if not view_exists:
            spark.sql(
                f"CREATE VIEW {name} AS WITH stored AS ({self._rows_sql()}) {view_sql}"
            )

    def read(self) -> DataFrame:
        """Read all stored rows and columns."""
        return self.spark.sql(self._rows_sql())

    def list_files(self) -> None:
        """Warm the session's file listing cache for this table, using one task per core.

        Otherwise the first query after a write lists files with one task per partition. Planning
        a partition filter is enough to trigger the listing, so no file is opened.
        """
        query = f"SELECT * FROM {self._files} WHERE {self.partition_col} IS NOT NULL"
        with setting(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            self.spark.sparkContext.defaultParallelism,
        ):
            self.spark.sql(f"EXPLAIN {query}")

    def is_empty(self) -> bool:
        """Recover failed writes, then check whether the table folder is empty. Writer only."""
        self._recover()
        return storage.is_empty_folder(self.spark, self.path)

    def stream_appended(self) -> DataFrame:
        """Read the table as a stream. Only valid for append-only tables."""
        schema = self.spark.table(self._files).schema
        return self._restore(self.spark.readStream.schema(schema).parquet(self.path))

    def rows_beside(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``batch_df`` affects. Writer only.

        This collects the partition values to the driver, as Spark also does when committing them.
        """
        affected_partitions = [] if self.is_empty() else self._folders_of(batch_df)
        stored_df = self.spark.table(self._files)
        partition_value = col(self.partition_col)
        chunks = batched(
            (value for value in affected_partitions if value is not None),
            MAX_LISTED_PARTITIONS,
        )
        predicates = [partition_value.isin(*values) for values in chunks]
        if None in affected_partitions:
            predicates.append(partition_value.isNull())
        return self._restore(
            union_all(map(stored_df.where, predicates or [lit(False)]))
        )

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        """Append ``df`` without modifying existing files.

        Set ``grouped`` to skip the shuffle when rows are already clustered by partition.
        """
        self._recover()
        with storage.attempt(self.spark, self._pending):
            if grouped:
                self._insert(self._filed(df), overwrite=False)
            else:
                self._write(df, overwrite=False)

    def replace_partitions(self, df: DataFrame, expendable: bool = False) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Set ``expendable`` to skip the staging copy when ``df`` can be recomputed without the data
        being overwritten.
        """
        needs_staging = not (self.is_empty() or expendable)
        with storage.attempt(self.spark, self._pending) as attempt_folder:
            if needs_staging:
                df = storage.save_attempt_backup(
                    df.select(self.columns), attempt_folder
                )
            self._write(df, overwrite=True)

    def replace_values(self, df: DataFrame, values: DataFrame | None = None) -> None:
        """Replace all stored rows for the partition column values present in ``df``.

        Unlike ``replace_partitions``, this preserves other values that share the null partition.
        ``values`` may list further values beyond those in ``df``; their rows are deleted.
        """
        target_values_df = (
            (df if values is None else values).select(self.partition_col).distinct()
        )
        null_partition_df = target_values_df.filter(self.folder_value().isNull())
        retained_df = join_null_safe(
            self.rows_beside(null_partition_df),
            null_partition_df,
            [self.partition_col],
            "anti",
        )
        merged_df = df.select(self.columns).unionByName(retained_df)
        partitions_to_clear = (
            ()
            if values is None
            else self._folders_of(values) - self._folders_of(merged_df)
        )
        self.replace_partitions(merged_df)
        nulls_sql = ", ".join(
            ["NULL"] * (len(self.columns) + self._partitioned_by_text - 1)
        )
        for value in partitions_to_clear:
            target = f"{self._files} PARTITION ({self.partition_col} = :value)"
            self.spark.sql(
                f"INSERT OVERWRITE {target} SELECT {nulls_sql} LIMIT 0",
                {"value": value},
            )

    def folder_value(self) -> Column:
        """Return the expression for a row's physical partition value."""
        return (folder_safe if self._partitioned_by_text else col)(self.partition_col)

    def _folders_of(self, df: DataFrame) -> set:
        return {
            value for (value,) in df.select(self.folder_value()).distinct().collect()
        }

    def _recover(self) -> None:
        """Register partitions left by failed writes and replay their staged overwrites."""
        for staged_df in storage.iter_failed_attempts(self.spark, self._pending):
            self.spark.catalog.recoverPartitions(self._files)
            if staged_df is not None:
                self._write(staged_df, overwrite=True)

    def _rows_sql(self) -> str:
        """Build the read query, scanning the null partition separately to preserve pruning."""
        column = self.partition_col
        base_sql = f"SELECT {', '.join(f'`{name}`' for name in self.columns)} FROM {self._files}"
        if not self._partitioned_by_text:
            return base_sql
        exact_value_sql = base_sql.replace(f"`{column}`", EXACT_PARTITION_VALUE)
        return f"{base_sql} WHERE {column} IS NOT NULL UNION ALL {exact_value_sql} WHERE {column} IS NULL"

    def _restore(self, stored_df: DataFrame) -> DataFrame:
        if self._partitioned_by_text:
            exact_value = coalesce(self.partition_col, EXACT_PARTITION_VALUE)
            stored_df = stored_df.withColumn(self.partition_col, exact_value)
        return stored_df.select(self.columns)

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        self._insert(self._filed(df).hint("rebalance", self.partition_col), overwrite)

    def _filed(self, df: DataFrame) -> DataFrame:
        partition_value = self.folder_value()
        columns = [col(name) for name in self.columns if name != self.partition_col]
        if self._partitioned_by_text:
            columns.append(
                when(partition_value.isNull(), col(self.partition_col)).alias(
                    EXACT_PARTITION_VALUE
                )
            )
        return df.select(*columns, partition_value.alias(self.partition_col))

    def _insert(self, filed: DataFrame, overwrite: bool) -> None:
        if self._sorted_by:
            filed = filed.sortWithinPartitions(self.partition_col, *self._sorted_by)
        filed.write.insertInto(self._files, overwrite)
        # A micro-batch writes through its own session, which leaves this session's cache stale.
        self.spark.catalog.refreshTable(self._files)


@dataclass(frozen=True)
class Destination:
    """The output location for a job's main table, side tables and checkpoint.

    The main table is registered as ``name`` and stored in ``<folder>/table``. A side table such
    as ``rejects`` is registered as ``<name>_rejects`` and stored in ``<folder>/rejects/table``.
    """

    spark: SparkSession
    name: str
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Destination":
        """Create an empty temporary destination that is removed when the application exits."""
        name = f"{label}_{uuid4().hex[:12]}"
        atexit.register(_unregister_table, spark, name)
        return cls(spark, name, storage.create_scratch_folder(spark, label))

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the job's streaming query."""
        return f"{self.folder}/checkpoint"

    def child(self, suffix: str) -> "Destination":
        """Return the destination for a side table or for one stage of a multi-stage job."""
        return Destination(
            self.spark, f"{self.name}_{suffix}", f"{self.folder}/{suffix}"
        )

    def pin(self, **settings: int) -> None:
        """Persist settings that affect stored data, and reject different values on later runs."""
        for key, value in settings.items():
            folder = f"{self.folder}/settings/{key}"
            for pinned_path in storage.list_subfolders(self.spark, folder):
                if (pinned_value := pinned_path.rpartition("/")[2]) != str(value):
                    raise ValueError(
                        f"{self.name} was made with {key}={pinned_value}, not {value}"
                    )
            storage.make_folder(self.spark, f"{folder}/{value}")

    def table(
        self,
        ddl: str,
        partition_col: str,
        view_sql: str = SELECT_ALL_SQL,
        sorted_by: Sequence[str] = (),
    ) -> LakeTable:
        """Open the destination's table, creating it if this is the first run."""
        path = f"{self.folder}/table"
        return LakeTable(
            self.spark, self.name, path, ddl, partition_col, view_sql, sorted_by
        )

    def read(self) -> DataFrame:
        """Read the table or view registered under the destination's name."""
        return self.spark.table(self.name)


def write_partitioned(
    df: DataFrame, destination: Destination, partition_col: str
) -> LakeTable:
    """Write ``df`` as a catalog table; a rerun overwrites only the partitions it produces."""
    table = destination.table(df.schema.toNullable().toDDL(), partition_col)
    table.replace_partitions(df)
    return table
