"""Recipe graph analysis: depth, cycles, raw material costs, criticality and shortage propagation.

Machines are first deduplicated to their distinct recipes, so the graph algorithms run on a much
smaller dataset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from beltline.capacity.captures import (
    CAPTURE_KEY,
    MACHINE_KEY,
    filter_to_latest_capture,
    filter_collectors,
    filter_crafters,
    in_family,
    get_latest_captures,
    distinct_valid_ids,
)
from beltline.capacity.flows import machine_flows, is_output_flow
from beltline.capacity.miners import resolve_miner_product
from beltline.functions.numbers import total
from beltline.graphs import algorithms
from beltline.operators.ranking import top_per_key
from beltline.sources.storage import materialize
from beltline.sources.tables import Tables

_GAME_KEY = ["game_id"]


def recipe_links(machines_df: DataFrame) -> DataFrame:
    """Return each game's distinct edges from recipe input (``source``) to output (``target``)."""
    return (
        filter_crafters(machines_df)
        .select("game_id", "requires", "products")
        .distinct()
        .withColumn("source", explode(distinct_valid_ids("requires")))
        .select(
            "game_id", "source", explode(distinct_valid_ids("products")).alias("target")
        )
        .distinct()
    )


def has_complete_recipe() -> Column:
    """Check that a recipe has inputs and outputs, all with valid item IDs and positive counts."""

    def is_complete(ids_col: str, counts_col: str) -> Column:
        valid_ids = F.filter(
            ids_col,
            lambda item, position: (item != 0) & (get(counts_col, position) > 0),
        )
        return (size(ids_col) > 0) & (size(valid_ids) == size(ids_col))

    return is_complete("requires", "require_counts") & is_complete(
        "products", "product_counts"
    )


def item_balances(flows_df: DataFrame) -> DataFrame:
    """Compute each game's capacity minus demand per item, across all its planets."""
    balance = total("rate", is_output_flow()) - total("rate", ~is_output_flow())
    return flows_df.groupBy(*CAPTURE_KEY, "item_id").agg(balance.alias("balance"))


def supply_chain_depth(tables: Tables) -> DataFrame:
    """Count crafting steps from a game's mines to each item, per capture; null if unreachable."""
    machines_df = tables["machines"]
    no_inputs = array().cast("array<bigint>")

    def build_rules(
        df: DataFrame, inputs: Column, outputs: Column, steps: int
    ) -> DataFrame:
        return df.select(
            *CAPTURE_KEY,
            inputs.alias("inputs"),
            outputs.alias("outputs"),
            lit(steps).alias("steps")
        )

    miners_df = resolve_miner_product(machines_df, tables["veins"], tables["planets"])
    distinct_rules_df = (
        build_rules(miners_df, no_inputs, array("item_id"), 0)
        .union(
            build_rules(
                filter_collectors(machines_df), no_inputs, col("collection_ids"), 0
            )
        )
        .union(
            build_rules(
                filter_crafters(machines_df), col("requires"), col("products"), 1
            )
        )
        .distinct()
        .withColumns({name: distinct_valid_ids(name) for name in ("inputs", "outputs")})
    )
    return algorithms.derivation_depth(
        distinct_rules_df, CAPTURE_KEY
    ).withColumnRenamed("node", "item_id")


def shortage_impact(tables: Tables) -> DataFrame:
    """Return all items downstream of an item in deficit, at each game's latest capture."""
    latest_tables = filter_to_latest_capture(tables)
    shortages_df = materialize(
        item_balances(machine_flows(latest_tables))
        .filter(col("balance") < 0)
        .select(
            "game_id",
            col("item_id").alias("source"),
            (-col("balance")).alias("deficit"),
        )
    )
    join_keys = ["game_id", "source"]
    edges_df = recipe_links(latest_tables["machines"]).join(
        shortages_df, join_keys, "left"
    )
    return (
        algorithms.reachable(
            edges_df.withColumn("is_start", col("deficit").isNotNull()), _GAME_KEY
        )
        .filter(col("source") != col("target"))
        .join(shortages_df, join_keys)
        .withColumnsRenamed({"source": "short_item_id", "target": "affected_item_id"})
    )


def recipe_loops(machines_df: DataFrame) -> DataFrame:
    """Return the items in recipe cycles, with each cycle's lowest item ID and size."""
    loop_key = ["game_id", "loop_id"]
    members_df = materialize(
        algorithms.find_cycles(recipe_links(machines_df), _GAME_KEY)
    )
    sizes_df = members_df.groupBy(loop_key).agg(count("*").alias("loop_size"))
    return members_df.join(sizes_df, loop_key).select(
        "game_id", col("node").alias("item_id"), "loop_id", "loop_size"
    )


def raw_material_cost(machines_df: DataFrame) -> DataFrame:
    """Compute the raw inputs per unit of each item assembled at a game's latest capture.

    Each item uses the first recipe that lists it as the main product. By-products and bonuses are
    ignored.
    """
    latest_df = machines_df.join(
        materialize(get_latest_captures(machines_df)), CAPTURE_KEY, "semi"
    )
    assemblers_df = filter_crafters(latest_df).filter(
        in_family("assembler") & has_complete_recipe()
    )
    recipes_df = top_per_key(
        assemblers_df.withColumn("source", get("products", 0)),
        ["game_id", "source"],
        ["recipe_id", "planet_id", "slot"],
        count=1,
    )
    amount = get("require_counts", "position") / get("product_counts", 0)
    edges_df = recipes_df.select(
        "*", posexplode("requires").alias("position", "target")
    )
    return algorithms.leaf_amounts(
        edges_df.withColumn("amount", amount), _GAME_KEY
    ).withColumnsRenamed(
        {"source": "item_id", "target": "raw_item_id", "amount": "units"}
    )


def item_criticality(machines_df: DataFrame) -> DataFrame:
    """Run PageRank on edges from products to their inputs, so that basic items score highest."""
    reversed_edges_df = recipe_links(machines_df).select(
        "game_id", col("target").alias("source"), col("source").alias("target")
    )
    return algorithms.page_rank(reversed_edges_df, _GAME_KEY).withColumnRenamed(
        "node", "item_id"
    )


def sustainable_production(tables: Tables, iterations: int = 10) -> DataFrame:
    """Compute capacity at each game's latest capture, before and after shortages propagate."""
    flows_df = machine_flows(filter_to_latest_capture(tables)).filter(
        "item_id != 0 AND rate > 0"
    )
    inputs = sort_array(collect_set(when(~is_output_flow(), col("item_id"))))
    flows_per_machine = collect_list(
        struct(col("item_id").alias("node"), "direction", "rate")
    )
    # Machines with the same inputs always run at the same utilization, so aggregate them together.
    lines_df = (
        flows_df.groupBy(MACHINE_KEY)
        .agg(inputs.alias("inputs"), flows_per_machine.alias("flows"))
        .select("game_id", "inputs", inline("flows"))
        .groupBy("game_id", "inputs", "node")
        .agg(
            total("rate", is_output_flow()).alias("produced"),
            total("rate", ~is_output_flow()).alias("consumed"),
        )
    )
    return algorithms.throttled_supply(
        lines_df, _GAME_KEY, iterations
    ).withColumnsRenamed({"node": "item_id", "supply": "sustainable"})
