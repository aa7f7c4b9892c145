"""Miner products, mining rates and belt capacity limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, size, when

from beltline.capacity.captures import (
    CAPTURE_KEY,
    MACHINE_KEY,
    SITE_KEY,
    deduplicate_machines,
    live_machines,
    build_lookup,
    join_lookup,
)
from beltline.functions import rates
from beltline.functions.numbers import null_to_zero, round_rate
from beltline.sources.tables import Tables


def resolve_miner_product(
    machines: DataFrame, veins: DataFrame, planets: DataFrame
) -> DataFrame:
    """Return live miners that have a product, with ``item_id``, ``vein_id`` and ``vein_amount``.

    Pumps extract the planet's liquid. Other miners use their own ``product_id``, falling back to
    the product of their current vein.
    """
    vein_index = col("current_vein_index")
    current_vein = when(null_to_zero("vein_count") == 0, 0).when(
        vein_index.between(0, size("vein_ids") - 1),
        null_to_zero(get("vein_ids", vein_index)),
    )
    miners = live_machines(machines, "miner").select(
        *MACHINE_KEY,
        "miner_type",
        "product_id",
        null_to_zero("entity_id").alias("entity_id"),
        "vein_count",
        "mining_period",
        "speed",
        current_vein.alias("vein_id"),
    )
    vein_cols = col("product_id").alias("vein_product"), col("amount").alias(
        "vein_amount"
    )
    item_id = (
        when(col("miner_type") == "Water", col("water_item_id"))
        .when(col("product_id") != 0, col("product_id"))
        .otherwise(col("vein_product"))
    )
    miners_with_planet = join_lookup(
        deduplicate_machines(miners), planets, SITE_KEY, "water_item_id"
    )
    return (
        join_lookup(miners_with_planet, veins, [*SITE_KEY, "vein_id"], *vein_cols)
        .withColumn("item_id", item_id)
        .filter(col("item_id") != 0)
        .drop("product_id", "vein_product", "water_item_id")
    )


def flag_advanced_miners(miners: DataFrame, entities: DataFrame) -> DataFrame:
    """Add ``is_advanced``, true for ore miners that are also stations and so need no belt."""
    entity_key = [*SITE_KEY, "entity_id"]
    station_entities = entities.filter((col("station_id") > 0) & (col("miner_id") > 0))
    is_advanced = col("miner_type").eqNullSafe("Vein") & col("has_station").isNotNull()
    return (
        join_lookup(
            miners, station_entities, entity_key, lit(True).alias("has_station")
        )
        .withColumn("is_advanced", is_advanced)
        .drop("has_station")
    )


def get_working_miners(tables: Tables) -> DataFrame:
    """Return miners that have a product, enriched with planet, vein and entity data."""
    miners = resolve_miner_product(
        tables["machines"], tables["veins"], tables["planets"]
    )
    return flag_advanced_miners(miners, tables["entities"])


def with_mining_rates(miners: DataFrame, game_states: DataFrame) -> DataFrame:
    """Add each working miner's belt-capped ``rate`` and uncapped ``free_rate``."""
    speeds = build_lookup(
        game_states, CAPTURE_KEY, "mining_speed_scale", "oil_speed_multiplier"
    )
    raw_rate = col("raw_rate")
    return (
        miners.join(speeds, CAPTURE_KEY, "left")
        .withColumn("raw_rate", rates.mining_rate())
        .withColumns(
            {
                "rate": round_rate(rates.cap_belt_rate(raw_rate, col("is_advanced"))),
                "free_rate": round_rate(raw_rate),
            }
        )
        .drop("raw_rate")
    )


def belt_cap_losses(miners: DataFrame, game_states: DataFrame) -> DataFrame:
    """Compute the mining capacity lost to belt limits per capture, planet and item."""
    lost_rate = col("free_rate").cast("bigint") - col("rate")
    return (
        with_mining_rates(miners, game_states)
        .select(*SITE_KEY, "item_id", "rate", lost_rate.alias("lost"))
        .groupBy(*SITE_KEY, "item_id")
        .agg(
            count("lost").alias("miners"),
            count_if(col("lost") > 0).alias("limited_miners"),
            F.sum(when(col("lost").isNotNull(), col("rate"))).alias("delivered"),
            F.sum("lost").alias("lost"),
        )
        .filter(col("limited_miners") > 0)
    )
