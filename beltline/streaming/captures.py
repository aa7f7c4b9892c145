"""Streaming jobs that process game state captures."""

import zlib
from collections import ChainMap
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupStateTimeout

from beltline.capacity.captures import (
    CAPTURE_KEY,
    FLOW_TABLES,
    MACHINES_PER_TASK,
    dealt_by_capture,
    live_machines,
)
from beltline.capacity.flows import machine_flows, is_output_flow
from beltline.functions.numbers import null_to_zero, total
from beltline.functions.times import utc_day
from beltline.operators.skew import even_task_count
from beltline.records import SNAPSHOT_GAP_TICKS
from beltline.sources import storage
from beltline.sources.lake import DEFAULT_SHARDS, Destination
from beltline.sources.revisions import RevisionTable
from beltline.sources.tables import Tables
from beltline.streaming.job import AppendingJob, MergingJob, cached
from beltline.streaming.keyed_state import record_highs, throttle


class CaptureThrottle(AppendingJob):
    """Emits a capture when its tick is at least ``gap`` above its game's last emitted tick.

    This high-water mark never decreases, so after an older save is loaded the game emits nothing
    until it has passed the mark again.
    """

    DDL = "game_id string, tick bigint, captured_at timestamp, kept_no bigint"

    def __init__(self, destination: Destination, gap: int = SNAPSHOT_GAP_TICKS):
        super().__init__(destination)
        destination.pin(gap=gap)
        self.gap = gap

    def prepare(self, df: DataFrame) -> DataFrame:
        captures = df.select(*CAPTURE_KEY, unix_micros("captured_at").alias("arrived"))
        order_kwargs = {"keys": ["game_id"], "arrival": ["arrived", "tick"]}
        return (
            captures.mapInPandas(
                partial(record_highs, value="tick", **order_kwargs), captures.schema
            )
            .groupBy("game_id")
            .applyInPandasWithState(
                partial(throttle, gap=self.gap, **order_kwargs),
                f"{captures.schema.toDDL()}, kept_no bigint",
                "mark bigint, kept_so_far bigint",
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .withColumn("captured_at", timestamp_micros("arrived"))
            .withColumn("day", utc_day("captured_at"))
        )


class CaptureHashes:
    """The captures in a batch, each represented by ``code``, a short hash of its game and tick."""

    CODES = 1 << 20
    # A longer IN list gives little Parquet data skipping, and is slow to plan and send to tasks.
    MAX_LISTED = 1000

    def __init__(self, hashes_df: DataFrame):
        self._codes = hashes_df.select("code")
        self._listed = [
            hash_code for (hash_code,) in self._codes.take(self.MAX_LISTED + 1)
        ] or [0]

    @classmethod
    def code(cls) -> Column:
        """Return the hash expression for a row's capture key."""
        return pmod(F.hash(*CAPTURE_KEY), cls.CODES)

    def pick(self, df: DataFrame, shards: int | None = None) -> DataFrame:
        """Filter ``df`` to these hashes. Pass ``shards`` to allow ``shard`` partition pruning."""
        if len(self._listed) > self.MAX_LISTED:
            return df.join(broadcast(self._codes), "code", "semi")
        in_lists = {"code": self._listed}
        if shards:
            in_lists["shard"] = {hash_code % shards for hash_code in self._listed}
        predicates = (
            f"{name} IN ({', '.join(map(str, values))})"
            for name, values in in_lists.items()
        )
        return df.where(" AND ".join(predicates))


class CaptureLookup:
    """A persistent copy of a capture table, optimized for looking up a few captures at a time.

    Rows are sorted by ``code``, a short hash of the capture key, which also assigns them to one of
    ``shards`` partitions. Small row groups and pages let Parquet skip nearly all of a file.
    """

    LAYOUT = {
        "parquet.block.row.count.limit": 8192,
        "parquet.page.row.count.limit": 512,
    }

    def __init__(self, df: DataFrame, folder: str, shards: int):
        spark = df.sparkSession
        self._shards = shards
        hash_code = CaptureHashes.code()
        hashed_df = df.withColumns({"code": hash_code, "shard": hash_code % shards})
        # Reuse the copy as long as the input file list and shard count are unchanged.
        versions_path = (
            f"{folder}/{shards}-{zlib.crc32(str(sorted(df.inputFiles())).encode())}"
        )
        path = (
            f"{versions_path}/{storage.get_max_sequence_number(spark, versions_path)}"
        )
        if not storage.exists(spark, f"{path}/_SUCCESS"):
            path = f"{versions_path}/{storage.allocate_sequence_number(spark, versions_path)}"
            sorted_df = hashed_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "code"
            )
            sorted_df.write.options(**self.LAYOUT).parquet(
                path, "append", partitionBy="shard"
            )
        self._copy = spark.read.schema(hashed_df.schema).parquet(path)

    def fetch(self, capture_hashes: CaptureHashes) -> DataFrame:
        """Return the rows matching ``capture_hashes``, including any hash collisions."""
        return capture_hashes.pick(self._copy, self._shards).drop("code", "shard")


class FamilyCapacity(MergingJob):
    """Incrementally aggregates capacity and demand per capture and machine family.

    Each batch stores deltas to the totals, and the view sums them. Each delta also records its
    machine slots as bitmasks in ``counted``, so later batches can skip duplicates. ``context``
    holds the other capture tables and the catalogs, which must be complete. A small batch reads
    only the rows for its own captures from those capture tables and from the deltas.
    """

    KEY = [*CAPTURE_KEY, "family"]
    FIGURES = ("live_machines", "flows", "capacity", "demand")
    # Grouping key for the slots of a machine pool that share one 64-bit mask.
    BLOCK = [*KEY, "planet_id", "block"]
    # Larger batches are materialized as Parquet, so each family reads only its own columns.
    # Smaller ones are re-read. Neither is cached, since most of a row's columns are null.
    SMALL_BATCH_ROWS = 10_000
    rereads_batch = False

    def __init__(
        self, destination: Destination, context: Tables, shards: int = DEFAULT_SHARDS
    ):
        super().__init__(destination)
        self.context = context
        self.lookups = {
            name: CaptureLookup(
                context[name], f"{destination.folder}/lookups/{name}", shards
            )
            for name in FLOW_TABLES
            if name != "machines"
        }
        metrics_ddl = ", ".join(f"{name} bigint" for name in self.FIGURES)
        sums_sql = ", ".join(f"sum({name}) AS {name}" for name in self.FIGURES)
        self.additions = RevisionTable(
            destination,
            f"""
            game_id string, tick bigint, family string, batch_id bigint, {metrics_ddl}, code int,
            counted array<struct<planet_id bigint, block bigint, slots bigint>>
            """,
            [*self.KEY, "batch_id"],
            f"SELECT {', '.join(self.KEY)}, {sums_sql} FROM latest GROUP BY ALL",
            sorted_by=["code"],
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        bitmask_cols = {
            "block": expr("slot DIV 64"),
            "bit": expr("shiftleft(1L, int(slot % 64))"),
        }
        return live_machines(df).withColumns(bitmask_cols)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.MaterializationScope(batch_df.sparkSession) as scope:
            is_small = batch_df.offset(self.SMALL_BATCH_ROWS).isEmpty()
            self._add(batch_df if is_small else scope.keep(batch_df), batch_id)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        hash_code = CaptureHashes.code()
        with cached(batch_df.groupBy(hash_code.alias("code")).count()) as row_counts:
            num_tasks = even_task_count(
                row_counts, ["code"], MACHINES_PER_TASK, weight="count"
            )
            capture_hashes = CaptureHashes(row_counts)
            batch_tables = {
                name: lookup.fetch(capture_hashes)
                for name, lookup in self.lookups.items()
            }
            batch_tables["machines"] = self._uncounted(
                batch_df, batch_id, capture_hashes
            )
            deltas = self._totals(
                dealt_by_capture(ChainMap(batch_tables, self.context), num_tasks)
            )
            metadata_cols = {"batch_id": lit(batch_id), "code": hash_code}
            self.additions.record(deltas.withColumns(metadata_cols), batch_id)

    def _uncounted(
        self, batch_df: DataFrame, batch_id: int, capture_hashes: CaptureHashes
    ) -> DataFrame:
        """Drop machines counted by earlier batches. A replayed batch gets the same result."""
        if self.additions.table.is_empty():
            return batch_df
        counted_slots = (
            capture_hashes.pick(self.additions.table.read())
            .where(col("batch_id") < batch_id)
            .select(*self.KEY, inline("counted"))
            .groupBy(self.BLOCK)
            .agg(bit_or("slots").alias("slots"))
        )
        is_new = null_to_zero("slots").bitwiseAND(col("bit")) == 0
        return (
            batch_df.join(counted_slots, self.BLOCK, "left").where(is_new).drop("slots")
        )

    def _totals(self, tables: Tables) -> DataFrame:
        """Aggregate metrics and ``counted`` slot masks over the distinct machines in ``tables``."""
        rates = (
            machine_flows(tables)
            .groupBy(self.KEY)
            .agg(
                count("*").alias("flows"),
                total("rate", is_output_flow()).alias("capacity"),
                total("rate", ~is_output_flow()).alias("demand"),
            )
        )
        slot_masks = (
            tables["machines"].groupBy(self.BLOCK).agg(bit_or("bit").alias("slots"))
        )
        machine_counts = slot_masks.groupBy(self.KEY).agg(
            F.sum(bit_count("slots")).alias("live_machines"),
            sort_array(collect_list(struct("planet_id", "block", "slots"))).alias(
                "counted"
            ),
        )
        return machine_counts.join(rates, self.KEY, "left").fillna(
            0, list(self.FIGURES)
        )
