"""Base classes and helpers shared by the streaming jobs.

Late records are always processed, so there are no watermarks. Keyed state lives in Spark's state
store, and a micro-batch reads and writes only the keys it contains. Tables that must be
partitioned by game act as their own state; a batch rewrites only the affected games. Replaying a
batch is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from beltline.sources.lake import Destination, register_folder
from beltline.sources.revisions import RevisionTable


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` inside a ``with`` block. Lost blocks are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def start_query(
    writer: DataStreamWriter, checkpoint: str, name: str, every: str | None = None
) -> StreamingQuery:
    """Start a named query that resumes from ``checkpoint``.

    If ``every`` is a trigger interval such as ``30 seconds``, the query runs until stopped.
    Otherwise it processes the available data and terminates.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(queryName=name)
    )


def run_micro_batches(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``sink`` with each micro-batch and its ID, at least once; see ``start_query``.

    For an aggregated stream, each batch contains only the updated groups.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(sink)
    return start_query(writer, checkpoint, name, every)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one destination."""

    def __init__(self, destination: Destination):
        self.destination = destination

    @abstractmethod
    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming ``stream_df`` from the last checkpoint; see ``start_query``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class MergingJob(StreamJob):
    """A job that merges each micro-batch into its tables."""

    # Whether ``merge`` evaluates its batch more than once, which makes caching it worthwhile.
    rereads_batch = True

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as decoding, to produce the rows to merge."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared batch. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if self.rereads_batch else nullcontext():
                self.merge(batch_df, batch_id)

        checkpoint = self.destination.checkpoint
        name = self.destination.name
        return run_micro_batches(
            self.prepare(stream_df), process_batch, checkpoint, name, every
        )

    def read(self) -> DataFrame:
        return self.destination.read()


class UpdatingJob(MergingJob):
    """A job whose prepared stream emits the updated row for each changed key."""

    rereads_batch = False
    revisions: RevisionTable

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.revisions.record(batch_df, batch_id)


class AppendingJob(StreamJob):
    """A job that appends rows to a directory exactly once, partitioned by ``day``."""

    DDL: str

    def __init__(self, destination: Destination):
        super().__init__(destination)
        self.path = f"{destination.folder}/rows"
        register_folder(destination.spark, destination.name, self.path, self.DDL)

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Return the stream of rows to append, with the ``DDL`` columns plus ``day``."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        output_df = self.prepare(stream_df).to(
            StructType.fromDDL(f"{self.DDL}, day date")
        )
        writer = output_df.writeStream.format("parquet").partitionBy("day")
        writer = writer.options(path=self.path, compression="zstd")
        return start_query(
            writer, self.destination.checkpoint, self.destination.name, every
        )

    def read(self) -> DataFrame:
        self.destination.spark.catalog.refreshTable(f"{self.destination.name}_files")
        return self.destination.read()
