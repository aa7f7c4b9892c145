"""Build snapshots: flows aggregated per planet and item, enriched with names and measured rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get

from beltline.capacity.captures import (
    SITE_KEY,
    SNAPSHOT_TABLES,
    build_lookup,
    filter_and_repartition_by_capture,
    repartition_by_capture,
    join_lookup,
)
from beltline.capacity.flows import machine_flows, is_output_flow
from beltline.functions.metric_records import record_key
from beltline.functions.numbers import null_to_zero, total
from beltline.operators.validation import enforce_contract, filter_rejected
from beltline.records import (
    GAME_COL,
    RECORD_KEY_COL,
    SNAPSHOT_COLUMNS,
    TICK_COL,
    UNKNOWN_PRODUCT,
)
from beltline.sources.tables import Tables

SITE_ITEM_KEY = [*SITE_KEY, "item_id"]

# Index of each measured rate in an item's counter array.
COUNTER_POSITIONS = {"production_actual": 1, "consumption_actual": 8}


def rollup_capacity(flows: DataFrame) -> DataFrame:
    """Aggregate capacity, demand, and producer and consumer counts per capture, planet and item."""
    return flows.groupBy(SITE_ITEM_KEY).agg(
        total("rate", is_output_flow()).alias("production_theoretical"),
        total("rate", ~is_output_flow()).alias("consumption_theoretical"),
        count_if(is_output_flow()).alias("producers"),
        count_if(~is_output_flow()).alias("consumers"),
    )


def _counter_columns() -> list[Column]:
    return [
        null_to_zero(get("total", position).try_cast("int")).alias(name)
        for name, position in COUNTER_POSITIONS.items()
    ]


def measured_rates(item_stats: DataFrame) -> DataFrame:
    """Return measured production and consumption; 0 if a counter is missing or overflows int32."""
    return build_lookup(item_stats, SITE_ITEM_KEY, *_counter_columns())


def attach_actuals(rollup: DataFrame, item_stats: DataFrame) -> DataFrame:
    """Add the measured rates, defaulting to 0 for items without counters."""
    joined = join_lookup(rollup, item_stats, SITE_ITEM_KEY, *_counter_columns())
    return joined.fillna(0, list(COUNTER_POSITIONS))


def attach_product_name(df: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Add the name of each ``item_id`` as ``product``, defaulting to ``UNKNOWN_PRODUCT``."""
    product_names = item_catalog.select("item_id", col("item_name").alias("product"))
    return df.join(product_names, "item_id", "left").fillna(
        UNKNOWN_PRODUCT, ["product"]
    )


def attach_location(rollup: DataFrame, planets: DataFrame) -> DataFrame:
    """Add the ``planet`` and ``star`` names, dropping rows whose planet is not in the capture."""
    location_cols = col("planet_name").alias("planet"), col("star_name").alias("star")
    return join_lookup(rollup, planets, SITE_KEY, *location_cols, how="inner")


def production_snapshot(
    tables: Tables,
    captures: DataFrame | None = None,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Build metric records for ``captures`` (default: all). Names are joined after aggregation.

    Pass an existing ``count_rows_per_capture`` result as ``row_counts`` to save a scan.
    """
    if captures is None:
        tables = repartition_by_capture(tables, SNAPSHOT_TABLES, row_counts)
    else:
        tables = filter_and_repartition_by_capture(
            tables, captures, SNAPSHOT_TABLES, row_counts
        )
    rollup = rollup_capacity(machine_flows(tables))
    metric_cols = [column for column in rollup.columns if column not in SITE_ITEM_KEY]
    enriched = attach_actuals(rollup, tables["item_stats"])
    enriched = attach_location(enriched, tables["planets"])
    enriched = attach_product_name(enriched, tables["item_catalog"])
    return (
        enriched.withColumnsRenamed({"game_id": GAME_COL, "tick": TICK_COL})
        .withColumns({column: col(column).try_cast("int") for column in metric_cols})
        .withColumn(RECORD_KEY_COL, record_key("product", "planet", GAME_COL))
        .select(SNAPSHOT_COLUMNS)
    )


def find_constraint_violations(snapshot: DataFrame) -> DataFrame:
    """Count records the history table would reject, per game, planet and violated constraint.

    Players can give planets names that are too long, after which their metrics are not ingested.
    """
    return (
        filter_rejected(enforce_contract(snapshot))
        .groupBy(GAME_COL, "planet", "reason", "field_name")
        .agg(
            count("*").alias("records"),
            F.min(TICK_COL).alias("first_tick"),
            F.max(TICK_COL).alias("last_tick"),
        )
    )


def unreported_actuals(tables: Tables) -> DataFrame:
    """Return nonzero measured rates that snapshots omit because no machine flow matches them."""
    tables = repartition_by_capture(tables, SNAPSHOT_TABLES)
    actuals = measured_rates(tables["item_stats"]).filter(
        (col("production_actual") != 0) | (col("consumption_actual") != 0)
    )
    flow_keys = machine_flows(tables).select(SITE_ITEM_KEY).distinct()
    unmatched = attach_product_name(
        actuals.join(flow_keys, SITE_ITEM_KEY, "anti"), tables["item_catalog"]
    )
    return unmatched.select(*SITE_ITEM_KEY, "product", *COUNTER_POSITIONS)
