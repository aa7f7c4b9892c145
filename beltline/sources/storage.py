"""File system helpers and materialization of intermediate results on shared cluster storage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` exists. Supports any file system that Spark can access."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    """Check whether the folder ``path`` is empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return not file_system.listStatusIterator(hadoop_path).hasNext()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the immediate subfolders of ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().toString() for entry in entries if entry.isDirectory()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which all executors must share.

    Falls back to the SparkContext's checkpoint directory. Only a local session may leave both
    unset, in which case a temporary folder is created.
    """
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if folder:
        return folder
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="beltline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    path = f"{get_shared_folder(spark).rstrip('/')}/beltline-{label}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to shared storage.

    The result survives executor loss. Parquet also gives Spark accurate size statistics for
    broadcast decisions and enables column pruning in later steps.
    """
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_owned_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


class MaterializationScope:
    """Context manager that materializes a job's intermediate results and deletes them on exit.

    Results are written as in ``materialize``, but to a folder owned by the scope. The job's output
    must not depend on them, so pass it through ``materialize`` before leaving the scope.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._copies: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        self._folder = create_scratch_folder(self._spark, "steps")
        return self

    def __exit__(self, *_: object) -> None:
        _delete_owned_path(self._spark, self._folder)

    def keep(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows``, then release the superseded result ``replacing``, if given."""
        path = f"{self._folder}/{uuid4().hex}"
        materialized_df = _write_and_reload(rows, path)
        self._copies.append((materialized_df, path))
        self.release(replacing)
        return materialized_df

    def release(self, df: DataFrame | None) -> None:
        """Delete a result of ``keep`` before the scope exits. No-op for any other value."""
        for materialized_df, path in self._copies:
            if materialized_df is df:
                _delete_owned_path(self._spark, path)
        self._copies = [entry for entry in self._copies if entry[0] is not df]


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark can delete unused shuffle files before the next large shuffle.

    The ContextCleaner only detects them after a GC, which it otherwise forces every 30 minutes.
    """
    spark._jvm.System.gc()


def get_max_sequence_number(spark: SparkSession, folder: str) -> int:
    """Return the highest sequence number among the subfolder names in ``folder``, or 0 if none."""
    return max(
        (int(path.rpartition("/")[2]) for path in list_subfolders(spark, folder)),
        default=0,
    )


def allocate_sequence_number(spark: SparkSession, folder: str) -> int:
    """Reserve and return the next sequence number by creating its marker subfolder."""
    sequence_number = get_max_sequence_number(spark, folder) + 1
    make_folder(spark, f"{folder}/{sequence_number}")
    return sequence_number


@contextmanager
def attempt(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new subfolder of ``folder`` that is deleted only if the ``with`` block succeeds."""
    path = f"{folder}/{uuid4().hex}"
    make_folder(spark, path)
    yield path
    # Delete the completion marker first so a partially deleted backup never looks complete.
    _delete_owned_path(spark, f"{path}/complete")
    _delete_owned_path(spark, path)


def save_attempt_backup(rows: DataFrame, attempt_folder: str) -> DataFrame:
    """Back up ``rows`` in ``attempt_folder`` so they can be recovered if the attempt fails."""
    backup_df = _write_and_reload(rows, f"{attempt_folder}/rows")
    make_folder(rows.sparkSession, f"{attempt_folder}/complete")
    return backup_df


def iter_failed_attempts(
    spark: SparkSession, folder: str
) -> Iterator[DataFrame | None]:
    """Yield each unrecovered attempt's backup in ``folder``, or None if missing or incomplete.

    When the caller advances past an attempt, it gets a ``settled`` marker and is left in place.
    """
    for path in list_subfolders(spark, folder):
        if not exists(spark, f"{path}/settled"):
            yield (
                spark.read.parquet(f"{path}/rows")
                if exists(spark, f"{path}/complete")
                else None
            )
            make_folder(spark, f"{path}/settled")
