"""Shared keys, filters and partitioning helpers for game state captures.

Capture rows may be delivered twice. Rows sharing a key are exact duplicates, so any can be kept.
"""

from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    struct,
)

from beltline.operators.joins import MAX_BROADCAST_ROWS
from beltline.operators.skew import bounded_scans, even_task_count
from beltline.session import REQUIRE_ALL_CLUSTER_KEYS_CONF
from beltline.sources.storage import materialize
from beltline.sources.tables import Tables

CAPTURE_KEY = ["game_id", "tick"]
SITE_KEY = [*CAPTURE_KEY, "planet_id"]
MACHINE_KEY = [*SITE_KEY, "family", "slot"]

# Per-capture tables needed to compute machine flows.
FLOW_TABLES = ("machines", "game_states", "planets", "veins", "entities")
SNAPSHOT_TABLES = (*FLOW_TABLES, "item_stats")

# Sized so a task can run all lookups and aggregations for its captures without spilling.
MACHINES_PER_TASK = 300_000

# Join keys of the small lookup tables used by most machine families.
_LOOKUP_TABLE_KEYS = {"game_states": CAPTURE_KEY, "planets": SITE_KEY}
# Column metadata on ``tick``: the keys on which the table is already deduplicated.
_UNIQUE_BY = "unique_by"
# Column metadata on ``tick``: the partition count of the captures joined to this lookup table.
_LOOKUP_SOURCE = "looked_up_in"


def is_live() -> Column:
    """Check whether a pool slot is occupied. Slot 0 is reserved, and freed slots lose their ID."""
    return (col("slot") >= 1) & col("machine_id").eqNullSafe(col("slot"))


def in_family(*families: str) -> Column:
    """Check whether a machine belongs to one of ``families``."""
    return col("family").isin(*families)


def live_machines(machines: DataFrame, *families: str) -> DataFrame:
    """Return the occupied slots, optionally filtered to ``families``."""
    live = machines.filter(is_live())
    return live.filter(in_family(*families)) if families else live


def filter_crafters(machines: DataFrame) -> DataFrame:
    """Return live assemblers that have a recipe and live labs that produce items."""
    has_recipe = in_family("assembler") & (col("recipe_id") != 0)
    return live_machines(machines).filter(
        has_recipe | (in_family("lab") & col("matrix_mode"))
    )


def filter_collectors(machines: DataFrame) -> DataFrame:
    """Return live stations that collect gas."""
    return live_machines(machines, "station").filter("is_collector")


def distinct_valid_ids(ids: Column | str) -> Column:
    """Deduplicate an ID array and drop the null and 0 sentinels. A null array becomes empty."""
    valid_ids = array_except(ids, expr("array(0L, NULL)"))
    return coalesce(valid_ids, array().cast("array<bigint>"))


def deduplicate_machines(machines: DataFrame) -> DataFrame:
    """Drop duplicate machine rows."""
    return machines.distinct()


def build_lookup(
    table: DataFrame, keys: Sequence[str], *values: Column | str
) -> DataFrame:
    """Select one row of ``values`` per key, so joining to the result cannot fan out."""
    lookup = table.select(*keys, *values)
    is_unique = "tick" in keys and table.schema["tick"].metadata.get(
        _UNIQUE_BY
    ) == list(keys)
    return lookup if is_unique else lookup.dropDuplicates(list(keys))


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    *values: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a deduplicated lookup of ``values`` from ``table`` (``left`` or ``inner``).

    By default, Spark shuffles both sides of a join on all join keys, even if they are already
    partitioned by capture. A window avoids that shuffle, so it replaces the join when
    ``dealt_by_capture`` has tagged ``table`` with a partition count.
    """
    num_partitions = table.schema["tick"].metadata.get(_LOOKUP_SOURCE)
    if num_partitions is None:
        return df.join(build_lookup(table, keys, *values), keys, how)
    lookup = table.select(*keys, struct(*values).alias("_entry")).dropna(subset=keys)
    # Sorts compare the leading key fastest, and tick has higher cardinality than game_id.
    key_window = Window.partitionBy(*dict.fromkeys(["tick", *keys]))
    return (
        df.unionByName(
            lookup.repartition(num_partitions, *CAPTURE_KEY), allowMissingColumns=True
        )
        .withColumn("_found", first("_entry", ignorenulls=True).over(key_window))
        .filter(
            col("_entry").isNull() & (col("_found").isNotNull() | lit(how == "left"))
        )
        .select(*df.columns, "_found.*")
    )


def _prepare_lookup_table(table: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate, materialize and tag ``table`` so ``build_lookup`` can skip deduplication."""
    return materialize(table.dropDuplicates(keys)).withMetadata(
        "tick", {_UNIQUE_BY: keys}
    )


def count_rows_per_capture(machines: DataFrame) -> DataFrame:
    """Count each capture's rows as ``machine_rows``, including free slots and duplicates."""
    return machines.groupBy(CAPTURE_KEY).agg(count("*").alias("machine_rows"))


def repartition_by_capture(
    tables: Tables,
    table_names: Sequence[str] = FLOW_TABLES,
    row_counts: DataFrame | None = None,
) -> Tables:
    """Repartition ``tables`` by capture once, for reuse by downstream lookups and aggregations.

    The largest table, ``machines``, determines the partition count. If any capture is too large,
    repartitioning is skipped and each step shuffles on its own finer-grained key.
    Game states and planets are materialized with one row per capture and per planet, respectively.
    Pass the result of ``count_rows_per_capture`` as ``row_counts`` to avoid recounting machines.
    """
    lookups = {
        name: _prepare_lookup_table(tables[name], keys)
        for name, keys in _LOOKUP_TABLE_KEYS.items()
    }
    sizing_df, weight_col = (
        (tables["machines"], None)
        if row_counts is None
        else (row_counts, "machine_rows")
    )
    tasks = even_task_count(sizing_df, CAPTURE_KEY, MACHINES_PER_TASK, weight_col)
    return dealt_by_capture(ChainMap(lookups, tables), tasks, table_names)


def dealt_by_capture(
    tables: Tables, tasks: int | None, table_names: Sequence[str] = FLOW_TABLES
) -> Tables:
    """Co-partition ``tables`` by capture into ``tasks`` partitions; no-op if ``tasks`` is None."""
    if tasks is None:
        return tables
    requires_all_keys = (
        tables["machines"].sparkSession.conf.get(REQUIRE_ALL_CLUSTER_KEYS_CONF)
        == "true"
    )
    overrides = {}
    for name in table_names:
        metadata = tables[name].schema["tick"].metadata
        if requires_all_keys and name not in ("machines", "game_states", "captures"):
            overrides[name] = tables[name].withMetadata(
                "tick", metadata | {_LOOKUP_SOURCE: tasks}
            )
        elif _UNIQUE_BY not in metadata:
            overrides[name] = tables[name].repartition(tasks, *CAPTURE_KEY)
    return ChainMap(overrides, tables)


def build_with_bounded_scans(
    tables: Tables, build_fn: Callable[[Tables], DataFrame]
) -> DataFrame:
    """Apply ``build_fn`` to ``tables`` with scan tasks small enough to shuffle without spilling.

    File splits are only planned when a job runs, so the result is materialized here for a large
    inventory. For a small inventory it stays lazy.
    """
    with bounded_scans(tables["machines"]) as is_large:
        result = build_fn(tables)
        return materialize(result) if is_large else result


def get_latest_captures(df: DataFrame) -> DataFrame:
    """Return the latest tick for each game in ``df``."""
    return df.groupBy("game_id").agg(F.max("tick").alias("tick"))


def filter_to_captures(
    tables: Tables, captures: DataFrame, table_names: Sequence[str] = FLOW_TABLES
) -> Tables:
    """Pre-filter the tables in ``table_names`` to ``captures``, leaving the others unchanged."""
    filtered = {
        name: tables[name].join(captures, CAPTURE_KEY, "semi") for name in table_names
    }
    return ChainMap(filtered, tables)


def filter_and_repartition_by_capture(
    tables: Tables,
    captures: DataFrame,
    table_names: Sequence[str],
    row_counts: DataFrame | None = None,
) -> Tables:
    """Apply ``repartition_by_capture``, keeping only the machines in ``captures``.

    If ``captures`` is small enough to broadcast, it filters every scan. Otherwise it is inner-joined
    after repartitioning: Spark would push a semi join below the repartition, shuffling rows twice.
    """
    capture_keys = captures.select(CAPTURE_KEY)
    if capture_keys.count() <= MAX_BROADCAST_ROWS:
        capture_keys = broadcast(capture_keys)
        if row_counts is not None:
            row_counts = row_counts.join(capture_keys, CAPTURE_KEY, "semi")
        return repartition_by_capture(
            filter_to_captures(tables, capture_keys, table_names),
            table_names,
            row_counts,
        )
    # Co-partition the captures too; a different partition count could reshuffle the machines.
    tables = ChainMap({"captures": capture_keys}, tables)
    partitioned = repartition_by_capture(tables, [*table_names, "captures"], row_counts)
    machines = partitioned["machines"].join(
        partitioned["captures"].distinct().hint("shuffle_hash"), CAPTURE_KEY
    )
    return ChainMap({"machines": machines}, partitioned)


def filter_to_latest_capture(tables: Tables) -> Tables:
    """Filter ``tables`` to each game's latest tick in ``machines``.

    The remaining machines are a small subset, so they are materialized to avoid a scan per family.
    """
    latest = filter_to_captures(
        tables, materialize(get_latest_captures(tables["machines"]))
    )
    return ChainMap(
        {"machines": materialize(live_machines(latest["machines"]))}, latest
    )
