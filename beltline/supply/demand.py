"""Compute the new machines needed to cover a game's deficits, including upstream demand.

Flows and balances map each item to its net rate (output minus input per minute). A game's recipes
are ordered by the graph operators and then folded within a single row, so callers must check the
recipe count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    map_concat,
    map_entries,
    map_from_arrays,
    map_keys,
    map_zip_with,
    pmod,
    reverse,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from beltline.functions.numbers import f32, null_to_zero, round_rate
from beltline.graphs.algorithms import derivation_depth, reachable
from beltline.operators.strict_json import with_column_evaluated_once

FLOWS_TYPE = "map<bigint, double>"


def net_flows(recipe: Column, machine: Column) -> Column:
    """Return the net flows of one ``machine`` running ``recipe``. Both are line structs."""
    cycles = when(machine.force_acc_mode, recipe.plain_cycles).otherwise(
        recipe.productive_cycles
    )

    def sum_rates(item: Column, items: Column, counts: Column) -> Column:
        def compute_rate(entry: Column, count: Column) -> Column:
            return null_to_zero(
                when(entry == item, round_rate(cycles * machine.pace * f32(count)))
            )

        return aggregate(
            zip_with(items, counts, compute_rate), lit(0.0), lambda acc, x: acc + x
        )

    def compute_net_rate(item: Column) -> Column:
        produced = sum_rates(item, recipe.products, recipe.product_counts)
        return produced - sum_rates(item, recipe.requires, recipe.require_counts)

    items = array_union(recipe.products, recipe.requires)
    return map_from_arrays(items, transform(items, compute_net_rate))


def add_flows(balance: Column, flows: Column, multiplier: Column) -> Column:
    """Add ``flows``, scaled by ``multiplier``, to ``balance``."""
    return map_zip_with(
        balance,
        flows,
        lambda _, net, rate: null_to_zero(net) + null_to_zero(rate) * multiplier,
    )


def select_cheapest_recipes(
    candidates_df: DataFrame, balances_df: DataFrame
) -> DataFrame:
    """Return a ``makers`` array per ``game_id``, with one recipe per item, downstream first.

    ``candidates_df`` holds each ``recipe`` with the ``flows`` of a new machine. The selected recipe
    needs the fewest machines per unit, including those for its transitive inputs. It may use only
    upstream items, so in a cycle with no external supply, one item has no recipe.
    """
    outputs_df = candidates_df.select(
        "*", explode("flows").alias("item_id", "rate")
    ).filter("rate > 0")
    options_df = outputs_df.withColumn(
        "needs", expr("map_filter(flows, (item, rate) -> rate < 0)")
    )
    item_options_df = options_df.groupBy("game_id", "item_id").agg(
        collect_list(struct("item_id", "recipe", "flows", "rate", "needs")).alias(
            "options"
        )
    )
    ordered_df = _topological_order(options_df, balances_df).join(
        item_options_df, ["game_id", "item_id"], "left"
    )
    games_df = ordered_df.groupBy("game_id").agg(
        array_sort(
            collect_list(struct("place", "item_id", "options")),
            lambda a, b: a.place - b.place,
        ).alias("items")
    )

    def choose_recipe(chosen: Column, item: Column) -> Column:
        def score_option(option: Column, position: Column) -> Column:
            def add_input_cost(acc: Column, input_flow: Column) -> Column:
                return (
                    acc - input_flow.value * try_element_at(chosen, input_flow.key).cost
                )

            cost = (
                aggregate(map_entries(option.needs), lit(1.0), add_input_cost)
                / option.rate
            )
            return struct(cost.alias("cost"), option.recipe.line_id, position)

        feasible = F.filter(
            transform(item.options, score_option),
            lambda scored: scored.cost.isNotNull(),
        )
        cheapest = coalesce(
            array_min(feasible).cast(choice_type),
            expr("(0, 0, NULL)").cast(choice_type),
        )
        return map_concat(chosen, create_map(item.item_id, cheapest))

    def get_chosen_option(item: Column) -> Column:
        return get(item.options, col("chosen")[item.item_id].position)

    choice_type = "struct<cost double, line_id bigint, position int>"
    chosen = aggregate(
        "items", create_map().cast(f"map<bigint, {choice_type}>"), choose_recipe
    )
    makers = reverse(array_compact(transform("items", get_chosen_option)))
    return with_column_evaluated_once(games_df, "chosen", chosen).select(
        "game_id", makers.alias("makers")
    )


def _topological_order(options_df: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Assign each item a rank, ``place``, after the inputs of at least one of its recipes.

    Outside cycles, an item follows the inputs of all its recipes. A cycle with no external supply
    is broken at the item with the smallest deficit, which must then be supplied externally.
    """
    game_key = ["game_id"]
    rules_df = options_df.select(
        *game_key, "item_id", map_keys("needs").alias("inputs")
    )
    inputs_df = rules_df.select(*game_key, "item_id", explode("inputs").alias("target"))
    items_df = rules_df.select(
        *game_key, explode(array_append("inputs", col("item_id"))).alias("id")
    )
    edges_df = (
        inputs_df.union(items_df.select(*game_key, "id", "id"))
        .distinct()
        .toDF(*game_key, "source", "target")
    )
    reachable_df = reachable(edges_df.withColumn("is_start", lit(True)), game_key)
    upstream_counts_df = reachable_df.groupBy(
        *game_key, col("source").alias("item_id")
    ).count()

    # Any item can be supplied externally, but only after all higher-ranked options have been tried.
    game_window = Window.partitionBy(game_key)
    priority = row_number().over(
        game_window.orderBy("count", desc("balance"), "item_id")
    )
    external_df = upstream_counts_df.join(
        balances_df, [*game_key, "item_id"], "left"
    ).select(
        *game_key,
        "item_id",
        array().alias("inputs"),
        (priority * F.count("*").over(game_window)).cast("int"),
    )
    all_rules_df = rules_df.withColumn("steps", lit(1)).union(external_df)
    depths_df = derivation_depth(
        all_rules_df.withColumn("outputs", array("item_id")), game_key
    )
    rank = row_number().over(game_window.orderBy("count", "depth", "item_id"))
    joined_df = upstream_counts_df.join(
        depths_df.withColumnRenamed("node", "item_id"), [*game_key, "item_id"]
    )
    return joined_df.select(*game_key, "item_id", rank.alias("place"))


def cover_deficits(makers: Column, balance: Column) -> Column:
    """Return the new machine ``counts`` per entry of ``makers`` and the resulting ``balance``."""

    def add_machines(acc: Column, maker: Column) -> Column:
        deficit = greatest(-try_element_at(acc.balance, maker.item_id), lit(0.0))
        count = (deficit + pmod(-deficit, maker.rate)) / maker.rate
        return struct(
            array_append(acc.counts, count).alias("counts"),
            add_flows(acc.balance, maker.flows, count).alias("balance"),
        )

    initial = struct(array(), balance).cast(
        f"struct<counts array<double>, balance {FLOWS_TYPE}>"
    )
    return aggregate(makers, initial, add_machines)
