"""Incremental discovery of input files that a batch job has not processed yet."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beltline.operators.joins import union_all
from beltline.sources import storage
from beltline.sources.tables import SCHEMAS, TableFolder, Tables, as_pattern


@contextmanager
def arrivals(
    tables: Tables, table_names: Sequence[str], manifest_path: str
) -> Iterator[tuple[Tables, list[DataFrame]]]:
    """Yield the current tables and the rows from their new or modified files.

    The files are recorded in the manifest at ``manifest_path`` when the ``with`` block succeeds.
    If ``tables`` is not a ``TableFolder``, all rows are treated as new.
    """
    if not isinstance(tables, TableFolder):
        yield tables, [tables[name] for name in table_names]
        return
    spark = tables.spark
    files_df = union_all(
        spark.read.load(tables.path(name), "binaryFile").select(
            lit(name).alias("name"), "path", "length", "modificationTime"
        )
        for name in table_names
    )
    if storage.exists(spark, manifest_path):
        files_df = files_df.join(
            spark.read.schema(files_df.schema).parquet(manifest_path),
            files_df.columns,
            "anti",
        )
    # This collects the paths to the driver, as Spark also does when planning a scan.
    new_files = files_df.toArrow()
    paths_by_table = (
        new_files.group_by("name").aggregate([("path", "list")]).to_pydict()
    )
    new_dfs = [
        spark.read.schema(SCHEMAS[name]).parquet(*map(as_pattern, paths))
        for name, paths in zip(paths_by_table["name"], paths_by_table["path_list"])
    ]
    # Reopen the tables after listing so they include every file recorded in the manifest.
    yield TableFolder(spark, tables.folder), new_dfs
    if new_dfs:
        spark.createDataFrame(new_files).coalesce(1).write.mode("append").parquet(
            manifest_path
        )
