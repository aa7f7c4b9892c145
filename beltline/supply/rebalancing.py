"""Plan the assembler changes that eliminate each game's deficits."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from beltline.capacity.bonuses import get_capture_bonuses
from beltline.capacity.captures import (
    CAPTURE_KEY,
    filter_to_latest_capture,
    filter_crafters,
    in_family,
)
from beltline.capacity.flows import machine_flows
from beltline.functions import rates
from beltline.functions.numbers import null_to_zero
from beltline.operators.joins import union_all
from beltline.operators.sequences import compute_segment_id, with_preceding_aggregates
from beltline.operators.skew import repartition_by_keys
from beltline.sources.storage import materialize
from beltline.sources.tables import Tables
from beltline.supply import line_changes
from beltline.supply.demand import (
    FLOWS_TYPE,
    select_cheapest_recipes,
    cover_deficits,
    net_flows,
    add_flows,
)
from beltline.supply.recipes import has_complete_recipe, item_balances

# Pickle the helper module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(line_changes)

# A game has a few hundred recipes and items and a few speed settings. The planner collects them
# into a single row and rejects any game whose line or item count exceeds this limit.
MAX_LINES = 20_000

_NON_RECIPE_COLUMNS = (
    "line_id",
    "machines",
    "home_planet",
    "pace",
    "speed",
    "force_acc_mode",
)


def rebalancing_plan(tables: Tables) -> DataFrame:
    """Return the changes that eliminate all item deficits at each game's latest capture.

    ``switch`` assigns another recipe to the assembler at ``planet_id`` and ``slot``. ``add`` builds
    ``machines`` copies of the game's fastest assembler on a planet that already runs the recipe.
    ``supply`` lists remaining deficits that the game's own recipes cannot cover, such as ore.
    ``rate`` is the amount of ``item_id`` per minute that the row provides. The plan accounts for
    the inputs of switched and added machines.

    The switch search is greedy and favors few changes, so it may sacrifice unconsumed output.
    ``give_up`` rows report the amount lost. The planner operates on lines (groups of identical
    assemblers), so its cost is independent of factory size.
    """
    latest_tables = filter_to_latest_capture(tables)
    assemblers_df = materialize(_assemblers_with_line(latest_tables))
    lines_df = (
        assemblers_df.groupBy("game_id", "line_id", "line")
        .agg(count("*").alias("machines"), F.min("planet_id").alias("home_planet"))
        .select(
            "game_id",
            struct("line_id", "machines", "home_planet", "line.*").alias("line"),
        )
    )
    balances_df = materialize(
        item_balances(machine_flows(latest_tables)).filter(col("item_id") != 0)
    )
    counts_df = union_all(
        df.groupBy("game_id").count() for df in (lines_df, balances_df)
    )
    if oversized := counts_df.filter(col("count") > MAX_LINES).first():
        raise ValueError(
            f"game {oversized.game_id} has over {MAX_LINES} lines or items"
        )

    games_df = _with_switches(_build_game_inputs(lines_df, balances_df))
    plan_df = materialize(
        games_df.withColumn(
            "then", cover_deficits(col("makers"), _balance_after_switches())
        )
    )
    return (
        _switch_rows(plan_df, assemblers_df)
        .unionByName(_addition_rows(plan_df), allowMissingColumns=True)
        .unionByName(_outcome_rows(plan_df), allowMissingColumns=True)
        .withColumns(
            {name: col(name).try_cast("bigint") for name in ("machines", "rate")}
        )
    )


def _build_game_inputs(lines_df: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Build one row per game with its ``balance``, ``lines``, ``fastest`` line and ``makers``."""
    line = col("line")
    productivity = when(line.force_acc_mode, 1).otherwise(
        line.productive_cycles / line.plain_cycles
    )
    factories_df = lines_df.groupBy("game_id").agg(
        collect_list(line.withField("flows", net_flows(line, line))).alias("lines"),
        max_by(line, struct(productivity * line.pace, line.line_id)).alias("fastest"),
    )
    recipes_df = lines_df.groupBy("game_id", line.dropFields(*_NON_RECIPE_COLUMNS)).agg(
        min_by(line, line.line_id).alias("recipe")
    )
    candidates_df = recipes_df.join(factories_df, "game_id").select(
        "game_id", "recipe", net_flows(col("recipe"), col("fastest")).alias("flows")
    )
    balance = map_from_entries(collect_list(struct("item_id", "balance"))).cast(
        FLOWS_TYPE
    )
    return (
        balances_df.groupBy(CAPTURE_KEY)
        .agg(balance.alias("balance"))
        .join(factories_df, "game_id", "left")
        .join(
            select_cheapest_recipes(materialize(candidates_df), balances_df),
            "game_id",
            "left",
        )
        .withColumns({name: coalesce(name, array()) for name in ("lines", "makers")})
    )


def _with_switches(games_df: DataFrame) -> DataFrame:
    """Add the ``switches``, each with its ``donor`` line, new ``recipe`` and new ``flows``."""
    search_cls = line_changes.SwitchSearch
    fields = line_changes.RecipeSwitch._fields

    @arrow_udf(f"array<struct<{', '.join(f'{name} bigint' for name in fields)}>>")
    def find_switches(
        lines: pa.Array, makers: pa.Array, balances: pa.Array
    ) -> pa.Array:
        games = (
            [scalar.as_py(maps_as_pydicts="strict") for scalar in game]
            for game in zip(lines, makers, balances)
        )
        switch_type = pa.struct([(name, pa.int64()) for name in fields])
        return pa.array(
            [list(search_cls(*game).switches()) for game in games],
            pa.list_(switch_type),
        )

    def enrich_switch(switch: Column) -> Column:
        donor = F.filter("lines", lambda line: line.line_id == switch.donor)[0]
        maker = F.filter("makers", lambda maker: maker.item_id == switch.item_id)[0]
        return switch.withField("donor", donor).withField("recipe", maker.recipe)

    def with_flows(switch: Column) -> Column:
        return switch.withField("flows", net_flows(switch.recipe, switch.donor))

    chosen_df = repartition_by_keys(games_df, "game_id").withColumn(
        "chosen", find_switches("lines", "makers", "balance")
    )
    switches = transform(transform("chosen", enrich_switch), with_flows)
    return chosen_df.withColumn("switches", switches).drop("lines", "chosen")


def _balance_after_switches() -> Column:
    def apply_switch(balance: Column, switch: Column) -> Column:
        after_removal = add_flows(balance, switch.donor.flows, -switch.machines)
        return add_flows(after_removal, switch.flows, switch.machines)

    return aggregate("switches", col("balance"), apply_switch)


def _assemblers_with_line(tables: Tables) -> DataFrame:
    """Return assemblers with valid readings, each with its full configuration in ``line``."""
    plain_cycles = rates.cycles_per_minute("time_spend")
    line = struct(
        *("recipe_id", "requires", "require_counts", "products", "product_counts"),
        plain_cycles.alias("plain_cycles"),
        rates.with_bonus(plain_cycles, "inc").alias("productive_cycles"),
        rates.assembler_speed().alias("pace"),
        greatest("speed", "speed_override").alias("speed"),
        col("force_acc_mode").eqNullSafe(True).alias("force_acc_mode"),
    )
    return (
        filter_crafters(tables["machines"])
        .filter(in_family("assembler") & has_complete_recipe())
        .join(get_capture_bonuses(tables), CAPTURE_KEY)
        .select(*CAPTURE_KEY, "planet_id", "slot", line.alias("line"))
        .filter("line.productive_cycles > 0 AND line.pace > 0")
        .distinct()
        .withColumn("line_id", xxhash64(to_json("line")))
    )


def _switch_rows(plan_df: DataFrame, assemblers_df: DataFrame) -> DataFrame:
    """Expand line-level switches into one row per switched assembler."""
    numbered_df = with_preceding_aggregates(
        assemblers_df.select("game_id", "line_id", "planet_id", "slot"),
        ["game_id", "line_id"],
        ["planet_id", "slot"],
        struct("planet_id", compute_segment_id("slot").alias("slots")),
        number=(F.sum, lit(1)),
    ).withColumn("number", null_to_zero("number"))
    return (
        plan_df.select(*CAPTURE_KEY, inline("switches"))
        .selectExpr("*", "donor.line_id")
        .withColumn(
            "number", expr("explode(sequence(passed_over, passed_over + machines - 1))")
        )
        .join(numbered_df, ["game_id", "line_id", "number"])
        .selectExpr(
            *CAPTURE_KEY,
            "'switch' AS action",
            *("item_id", "planet_id", "slot"),
            "donor.recipe_id AS from_recipe_id",
            "recipe.recipe_id AS to_recipe_id",
            *("donor.speed", "donor.force_acc_mode"),
            "1 AS machines",
            "flows[item_id] AS rate",
        )
    )


def _addition_rows(plan_df: DataFrame) -> DataFrame:
    maker_counts = arrays_zip(
        col("makers").alias("maker"), col("then.counts").alias("machines")
    )
    return (
        plan_df.select(*CAPTURE_KEY, "fastest", inline(maker_counts))
        .filter("machines > 0")
        .selectExpr(
            *CAPTURE_KEY,
            "'add' AS action",
            "maker.item_id",
            "maker.recipe.home_planet AS planet_id",
            "maker.recipe.recipe_id AS to_recipe_id",
            *("fastest.speed", "fastest.force_acc_mode", "machines"),
            "maker.rate * machines AS rate",
        )
    )


def _outcome_rows(plan_df: DataFrame) -> DataFrame:
    """Return the remaining deficits and the surplus lost by switching machines."""
    lost_surplus_sql = (
        "IF(array_contains(abandoned, item_id), balance[item_id] - greatest(net, 0), 0)"
    )
    return (
        plan_df.withColumn(
            "abandoned", array_distinct(flatten("switches.donor.products"))
        )
        .select(
            *CAPTURE_KEY,
            "abandoned",
            "balance",
            explode("then.balance").alias("item_id", "net"),
        )
        .selectExpr(
            *CAPTURE_KEY,
            "item_id",
            f"stack(2, 'supply', -net, 'give_up', {lost_surplus_sql}) AS (action, rate)",
        )
        .filter("rate > 0")
    )
