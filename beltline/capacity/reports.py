"""Reports on captures: machine pools, vein depletion, research and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    nullif,
    try_divide,
    when,
)

from beltline.capacity.bonuses import (
    TIER_BONUS_INDEXES,
    get_capture_bonuses,
    lookup_bonuses,
    unlocked_tech_ids,
)
from beltline.capacity.captures import (
    CAPTURE_KEY,
    MACHINE_KEY,
    SITE_KEY,
    filter_to_captures,
    is_live,
    get_latest_captures,
    live_machines,
    build_lookup,
    distinct_valid_ids,
)
from beltline.capacity.flows import crafter_flows, is_output_flow
from beltline.functions.numbers import null_to_zero, total, integer_divide
from beltline.operators.joins import union_all
from beltline.operators.medians import exact_median
from beltline.operators.sequences import compare_consecutive_versions
from beltline.records import TICKS_PER_MINUTE
from beltline.sources.storage import materialize
from beltline.sources.tables import Tables


def pool_occupancy(machines: DataFrame) -> DataFrame:
    """Return the live machine count, free slot count and highest live slot for each pool.

    Slots are pre-aggregated into 64-bit bitmasks, which deduplicates rows and shuffles one
    row per mask instead of one per slot.
    """
    pool_key = [*SITE_KEY, "family"]
    slot = col("slot")
    slot_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), (slot % 64).cast("int")
    )
    return (
        machines.filter(slot >= 1)
        .groupBy(*pool_key, integer_divide(slot, 64))
        .agg(
            bit_count(bit_or(when(is_live(), slot_bit))).alias("live"),
            bit_count(bit_or(when(~is_live(), slot_bit))).alias("free"),
            F.max(when(is_live(), slot)).alias("top"),
        )
        .groupBy(pool_key)
        .agg(
            total("live").alias("live_machines"),
            total("free").alias("free_slots"),
            F.max("top").alias("top_live_slot"),
        )
    )


def machine_churn(machines: DataFrame) -> DataFrame:
    """Count machines built, removed or assigned a new recipe since each game's previous capture."""
    slot_versions = compare_consecutive_versions(
        machines,
        key="game_id",
        tick="tick",
        identity=["planet_id", "family", "slot"],
        value=null_to_zero("recipe_id"),
        present=is_live(),
    )
    current_recipe = col("value_now")
    previous_recipe = col("value_before")
    return (
        slot_versions.filter(~current_recipe.eqNullSafe(previous_recipe))
        .groupBy(*CAPTURE_KEY, "family", "previous_tick")
        .agg(
            count_if(previous_recipe.isNull()).alias("built"),
            count_if(current_recipe.isNull()).alias("removed"),
            count_if(current_recipe != previous_recipe).alias("retooled"),
        )
    )


def bonus_upgrade_gain(tables: Tables) -> DataFrame:
    """Compare current and top-tier crafting capacity and demand at each game's latest capture."""
    captures = materialize(get_latest_captures(tables["game_states"]))
    latest = filter_to_captures(tables, captures, ("machines", "game_states"))
    top_tier = captures.withColumn("bonus_index", lit(TIER_BONUS_INDEXES[0]))
    baseline = crafter_flows(latest["machines"], get_capture_bonuses(latest))
    upgraded = crafter_flows(
        latest["machines"], lookup_bonuses(top_tier, tables["bonus_table"])
    )
    return (
        baseline.unionByName(
            upgraded.withColumnRenamed("rate", "top_rate"), allowMissingColumns=True
        )
        .groupBy(*CAPTURE_KEY, "item_id")
        .agg(
            total("rate", is_output_flow()).alias("capacity_now"),
            total("rate", ~is_output_flow()).alias("demand_now"),
            total("top_rate", is_output_flow()).alias("capacity_top"),
            total("top_rate", ~is_output_flow()).alias("demand_top"),
        )
    )


def vein_depletion(veins: DataFrame) -> DataFrame:
    """Estimate each vein's depletion rate and remaining time from its first and last readings."""
    vein_key = ["game_id", "planet_id", "vein_id"]
    tick = col("tick")
    last_amount = max_by("amount", tick)
    last_product = max_by("product_id", when(col("product_id") != 0, tick))
    mined_per_minute = try_divide(col("mined") * TICKS_PER_MINUTE, "ticks")
    return (
        veins.filter(col("vein_id") > 0)
        .groupBy(vein_key)
        .agg(
            null_to_zero(last_product).alias("item_id"),
            last_amount.alias("amount_left"),
            (min_by("amount", tick).cast("bigint") - last_amount).alias("mined"),
            (F.max(tick) - F.min(tick)).alias("ticks"),
            F.min(when(col("amount") <= 0, tick)).alias("empty_tick"),
        )
        .select(
            *vein_key,
            "item_id",
            "amount_left",
            "mined",
            mined_per_minute.alias("per_minute"),
            when(mined_per_minute > 0, col("amount_left") / mined_per_minute).alias(
                "minutes_left"
            ),
            "empty_tick",
        )
    )


def tech_unlock_times(game_states: DataFrame, techs: DataFrame) -> DataFrame:
    """Count games that unlocked each technology, with the earliest and median observed tick."""
    first_ticks = game_states.groupBy("game_id").agg(F.min("tick").alias("first_tick"))
    unlocks = materialize(
        game_states.select(*CAPTURE_KEY, explode(unlocked_tech_ids()).alias("tech_id"))
        .groupBy("game_id", "tech_id")
        .agg(F.min("tick").alias("tick"))
        .join(first_ticks, "game_id")
        .select("tech_id", nullif("tick", "first_tick").alias("observed_tick"))
    )
    counts = unlocks.groupBy("tech_id").agg(
        count("*").alias("games_unlocked"),
        count("observed_tick").alias("games_observed"),
        F.min("observed_tick").alias("earliest_tick"),
    )
    medians = exact_median(unlocks, ["tech_id"], "observed_tick")
    return (
        techs.select("tech_id")
        .join(counts, "tech_id", "left")
        .join(
            medians.select("tech_id", col("median").alias("median_tick")),
            "tech_id",
            "left",
        )
        .fillna(0, ["games_unlocked", "games_observed"])
    )


def capture_integrity_audit(tables: Tables) -> DataFrame:
    """Count live machines with dangling references, per capture and problem type."""
    machines = tables["machines"]
    miners = live_machines(machines, "miner")
    labs = live_machines(machines, "lab")
    # Machines on a planet share capture and planet keys, so check those references once per planet.
    site_counts = (
        build_lookup(live_machines(machines), MACHINE_KEY).groupBy(SITE_KEY).count()
    )
    vein_refs = miners.select(
        *MACHINE_KEY, explode(distinct_valid_ids("vein_ids")).alias("vein_id")
    )

    def find_orphans(df: DataFrame, parent_table: str, keys: list[str]) -> DataFrame:
        orphans = df.filter(col(keys[-1]) != 0).join(tables[parent_table], keys, "anti")
        return build_lookup(orphans, MACHINE_KEY).withColumn("count", lit(1))

    problems = {
        "no_game_state": site_counts.join(tables["game_states"], CAPTURE_KEY, "anti"),
        "no_planet": site_counts.join(tables["planets"], SITE_KEY, "anti"),
        "no_vein": find_orphans(vein_refs, "veins", [*SITE_KEY, "vein_id"]),
        "no_entity": find_orphans(miners, "entities", [*SITE_KEY, "entity_id"]),
        "no_tech": find_orphans(labs, "techs", ["tech_id"]),
    }
    problem_dfs = (
        df.select(*CAPTURE_KEY, lit(problem).alias("problem"), "count")
        for problem, df in problems.items()
    )
    return (
        union_all(problem_dfs)
        .groupBy(*CAPTURE_KEY, "problem")
        .agg(F.sum("count").alias("affected_machines"))
    )
