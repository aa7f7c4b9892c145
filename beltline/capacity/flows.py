"""Compute flows: one machine's production or consumption of one item, in whole items per minute.

Every flow function returns ``FLOW_COLUMNS``. Rates are rounded per flow, before aggregation, and
flows whose rate cannot be computed are kept with a null rate. Families that need the same lookups
share a scan, and each scan reads only the columns they need.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from beltline.capacity.bonuses import get_capture_bonuses
from beltline.capacity.captures import (
    CAPTURE_KEY,
    MACHINE_KEY,
    SITE_KEY,
    filter_collectors,
    filter_crafters,
    deduplicate_machines,
    in_family,
    live_machines,
    build_lookup,
    join_lookup,
)
from beltline.capacity.miners import with_mining_rates, get_working_miners
from beltline.functions import rates
from beltline.functions.numbers import f32, null_to_zero, round_rate
from beltline.operators.joins import union_all
from beltline.sources.tables import Tables

FLOW_COLUMNS = [*MACHINE_KEY, "item_id", "direction", "rate"]
PRODUCE = "produce"
CONSUME = "consume"


def is_output_flow() -> Column:
    """Check whether a flow is an output rather than an input."""
    return col("direction") == PRODUCE


def _flow_columns(
    item_col: Column | str, direction: Column | str, raw_rate: Column
) -> list[Column]:
    return [
        null_to_zero(item_col).alias("item_id"),
        lit(direction).alias("direction"),
        round_rate(raw_rate).alias("rate"),
    ]


def miner_flows(miners: DataFrame, game_states: DataFrame) -> DataFrame:
    """Return each working miner's output flow, capped at belt capacity."""
    miner_rates = with_mining_rates(miners, game_states)
    return miner_rates.withColumn("direction", lit(PRODUCE)).select(FLOW_COLUMNS)


def crafter_flows(machines: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Return one flow per recipe entry for each assembler and item-producing lab."""
    recipes = filter_crafters(machines).select(
        *MACHINE_KEY,
        "time_spend",
        "speed",
        "speed_override",
        "force_acc_mode",
        coalesce("requires", array()).alias("requires"),
        coalesce("products", array()).alias("products"),
        "require_counts",
        "product_counts",
    )
    cycles = when(in_family("lab"), rates.lab_cycles()).otherwise(
        rates.assembler_cycles()
    )
    recipe_items = (
        deduplicate_machines(recipes)
        .join(bonuses, CAPTURE_KEY, "left")
        .withColumn("cycles", cycles)
        .select(
            "*", posexplode(concat("requires", "products")).alias("position", "item")
        )
    )
    position = col("position")
    num_inputs = size("requires")
    direction = when(position < num_inputs, CONSUME).otherwise(PRODUCE)
    quantity = when(position < num_inputs, get("require_counts", position)).otherwise(
        get("product_counts", position - num_inputs)
    )
    return recipe_items.select(
        *MACHINE_KEY, *_flow_columns("item", direction, col("cycles") * f32(quantity))
    )


def assembler_flows(machines: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Return the input and output flows of assemblers."""
    return crafter_flows(machines.filter(in_family("assembler")), bonuses)


def lab_matrix_flows(machines: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Return the input and output flows of item-producing labs."""
    return crafter_flows(machines.filter(in_family("lab")), bonuses)


def join_research(
    machines: DataFrame, techs: DataFrame, game_states: DataFrame
) -> DataFrame:
    """Join labs researching a known technology to its required items and research progress."""
    is_researching = col("research_mode") & ~col("matrix_mode").eqNullSafe(True)
    labs = live_machines(machines, "lab").filter(is_researching & (col("tech_id") > 0))
    position = array_position(col("tech_states.tech_id"), col("tech_id")) - 1
    tech_state = get("tech_states", position.cast("int"))
    return (
        deduplicate_machines(labs.select(*MACHINE_KEY, "tech_id"))
        .join(
            build_lookup(game_states, CAPTURE_KEY, "tech_speed", "tech_states"),
            CAPTURE_KEY,
            "left",
        )
        .withColumns(
            {name: tech_state[name] for name in ("hash_needed", "level_hash_needed")}
        )
        .drop("tech_states")
        .join(techs.select("tech_id", "item_ids", "item_points"), "tech_id")
    )


def lab_research_flows(research_labs: DataFrame) -> DataFrame:
    """Return the input flows of the labs from ``join_research``."""
    items = research_labs.select("*", posexplode("item_ids").alias("position", "item"))
    rate = rates.research_rate(get("item_points", "position"))
    return items.select(*MACHINE_KEY, *_flow_columns("item", CONSUME, rate))


def collector_flows(
    machines: DataFrame, planets: DataFrame, game_states: DataFrame
) -> DataFrame:
    """Return the output flows of gas-collecting stations."""
    stations = filter_collectors(machines).select(
        *MACHINE_KEY, "collection_ids", "collection_per_tick"
    )
    gases = (
        join_lookup(
            deduplicate_machines(stations),
            planets,
            SITE_KEY,
            "gas_total_heat",
            "collectors_work_cost",
        )
        .join(
            build_lookup(game_states, CAPTURE_KEY, "mining_speed_scale"),
            CAPTURE_KEY,
            "left",
        )
        .select("*", posexplode("collection_ids").alias("position", "item"))
    )
    rate = rates.collection_rate(get("collection_per_tick", "position"))
    return gases.select(*MACHINE_KEY, *_flow_columns("item", PRODUCE, rate))


@dataclass(frozen=True)
class _FlowRule:
    """A rule that emits a flow for each machine in a family whose row matches a condition."""

    family: str
    condition: Column
    item: str
    direction: str
    raw_rate: Column


def _fractionator_rules() -> list[_FlowRule]:
    return [
        _FlowRule(
            "fractionator",
            col(item_col) != 0,
            item_col,
            direction,
            rates.fractionation_rate(),
        )
        for item_col, direction in (("fluid_id", CONSUME), ("product_id", PRODUCE))
    ]


def _launch_rule(family: str) -> _FlowRule:
    return _FlowRule(family, lit(True), "bullet_id", CONSUME, rates.launch_rate())


def _launcher_rules() -> list[_FlowRule]:
    return [_launch_rule("ejector"), _launch_rule("silo")]


def _fuel_rule() -> _FlowRule:
    burns_fuel = (
        (col("fuel_id") > 0)
        & (col("fuel_heat") > 0)
        & (null_to_zero("product_id") == 0)
    )
    rate = rates.energy_rate("use_fuel_per_tick", "fuel_heat")
    return _FlowRule("power", burns_fuel, "fuel_id", CONSUME, rate)


def _has_product() -> Column:
    return (col("product_id") != 0) & (col("product_heat") != 0)


def _product_rule() -> _FlowRule:
    rate = rates.energy_rate("capacity_current_tick", "product_heat")
    return _FlowRule("power", _has_product(), "product_id", PRODUCE, rate)


def _catalyst_rule() -> _FlowRule:
    uses_catalyst = _has_product() & (col("catalyst_id") > 0)
    return _FlowRule(
        "power", uses_catalyst, "catalyst_id", CONSUME, f32(rates.CATALYST_PER_MINUTE)
    )


def _power_rules() -> list[_FlowRule]:
    return [_fuel_rule(), _product_rule(), _catalyst_rule()]


def _apply_flow_rules(machines: DataFrame, *rules: _FlowRule) -> DataFrame:
    """Build flows from ``rules``, which must emit at most one flow per machine and direction."""
    candidates = (
        when(
            in_family(rule.family) & rule.condition,
            struct(*_flow_columns(rule.item, rule.direction, rule.raw_rate)),
        )
        for rule in rules
    )
    live = live_machines(machines, *sorted({rule.family for rule in rules}))
    flows = live.select(*MACHINE_KEY, inline(array(*candidates)))
    return deduplicate_machines(flows.filter(col("direction").isNotNull()))


def fractionator_flows(machines: DataFrame) -> DataFrame:
    """Return the fluid input and product output flows of fractionators."""
    return _apply_flow_rules(machines, *_fractionator_rules())


def ejector_flows(machines: DataFrame) -> DataFrame:
    """Return the input flows for items launched by ejectors."""
    return _apply_flow_rules(machines, _launch_rule("ejector"))


def silo_flows(machines: DataFrame) -> DataFrame:
    """Return the input flows for items launched by silos."""
    return _apply_flow_rules(machines, _launch_rule("silo"))


def launcher_flows(machines: DataFrame) -> DataFrame:
    """Return the input flows for items launched by ejectors and silos."""
    return _apply_flow_rules(machines, *_launcher_rules())


def generator_fuel_flows(machines: DataFrame) -> DataFrame:
    """Return the fuel input flows of generators."""
    return _apply_flow_rules(machines, _fuel_rule())


def generator_product_flows(machines: DataFrame) -> DataFrame:
    """Return the output flows of generators that convert received energy into items."""
    return _apply_flow_rules(machines, _product_rule())


def generator_catalyst_flows(machines: DataFrame) -> DataFrame:
    """Return item-producing generators' catalyst flows, which round to 0 but count as consumers."""
    return _apply_flow_rules(machines, _catalyst_rule())


def power_flows(machines: DataFrame) -> DataFrame:
    """Return the fuel, product and catalyst flows of generators."""
    return _apply_flow_rules(machines, *_power_rules())


def union_flows(*flows: DataFrame) -> DataFrame:
    """Union the given flows, keeping duplicates."""
    return union_all(flows)


def machine_flows(tables: Tables) -> DataFrame:
    """Return the flows of all machine families."""
    machines = tables["machines"]
    game_states = tables["game_states"]
    rules = [*_fractionator_rules(), *_launcher_rules(), *_power_rules()]
    return union_flows(
        miner_flows(get_working_miners(tables), game_states),
        crafter_flows(machines, get_capture_bonuses(tables)),
        lab_research_flows(join_research(machines, tables["techs"], game_states)),
        collector_flows(machines, tables["planets"], game_states),
        _apply_flow_rules(machines, *rules),
    )
