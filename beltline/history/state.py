"""Current state derived from the history, and reports built on that state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    floor,
    get,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
)

from beltline.functions.metric_records import record_key
from beltline.functions.numbers import null_to_zero, total, integer_divide
from beltline.functions.times import utc_day
from beltline.operators.ranking import latest_per_key, top_per_key
from beltline.operators.sequences import compute_segment_id, with_preceding_aggregates
from beltline.records import (
    GAME_COL,
    RECENCY,
    RECORD_KEY_COL,
    STATE_KEY,
    TICK_COL,
    UNKNOWN_PRODUCT,
)

# Maps each reported total to the source column it sums.
TOTALS = {
    "output": "production_actual",
    "capacity": "production_theoretical",
    "demand": "consumption_theoretical",
}


def get_current_state(history: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each game and record key."""
    return latest_per_key(history, STATE_KEY, RECENCY)


def filter_has_game(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null game."""
    return df.filter(col(GAME_COL).isNotNull())


def filter_has_game_and_time(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null game and event time."""
    return filter_has_game(history).filter(col("event_time").isNotNull())


def _has_supply_deficit() -> Column:
    return null_to_zero("consumption_theoretical") > null_to_zero(
        "production_theoretical"
    )


def game_totals(state: DataFrame) -> DataFrame:
    """Return each game's record count, totals and number of records with a supply deficit."""
    return state.groupBy(GAME_COL).agg(
        count("*").alias("record_keys"),
        *(total(column).alias(name) for name, column in TOTALS.items()),
        count_if(_has_supply_deficit()).alias("short_keys"),
    )


def game_inventory(history: DataFrame) -> DataFrame:
    """Summarize each game's history: row count, distinct keys, time range and total output."""
    return history.groupBy(GAME_COL).agg(
        count("*").alias("stored_rows"),
        count_distinct(RECORD_KEY_COL).alias("record_keys"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("production_actual").alias("output"),
    )


def supply_deficits(state: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each game's ``top_n`` products by deficit (demand - capacity) across its planets."""
    capacity = total("production_theoretical")
    demand = total("consumption_theoretical")
    deficits = (
        filter_has_game(state)
        .groupBy(GAME_COL, "product")
        .agg(
            capacity.alias("capacity"),
            demand.alias("demand"),
            (demand - capacity).alias("deficit"),
            count_distinct(when(_has_supply_deficit(), col("planet"))).alias(
                "short_planets"
            ),
        )
        .filter(col("deficit") > 0)
    )
    top_deficits = top_per_key(
        deficits, [GAME_COL], [desc("deficit"), "product"], top_n, "deficit_rank"
    )
    return top_deficits.select(
        GAME_COL,
        "deficit_rank",
        "product",
        "capacity",
        "demand",
        "deficit",
        "short_planets",
    )


def utilization_rollup(state: DataFrame) -> DataFrame:
    """Roll up utilization (output / capacity) by planet, star, game and overall."""
    grain = get(lit(["planet", "star", "game", "all"]), bit_count(grouping_id()))
    output = F.sum("production_actual")
    capacity = F.sum("production_theoretical")
    measures = {
        "record_keys": count("*"),
        "output": output,
        "capacity": capacity,
        "utilization": output / capacity,
        "idle_keys": count_if(col("production_actual") == 0),
    }
    return (
        state.filter(
            (col("production_theoretical") > 0) & col("production_actual").isNotNull()
        )
        .rollup(GAME_COL, "star", "planet")
        .agg(
            grain.alias("grain"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("grain", GAME_COL, "star", "planet", *measures)
    )


def product_leaderboard(state: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each product's ``top_n`` games by output, with their share of its total output."""
    outputs = (
        filter_has_game(state)
        .filter(col("product") != UNKNOWN_PRODUCT)
        .groupBy("product", GAME_COL)
        .agg(F.sum("production_actual").alias("output"))
        .filter(col("output") > 0)
    )
    product_totals = outputs.groupBy("product").agg(F.sum("output").alias("overall"))
    return (
        top_per_key(outputs, ["product"], [desc("output"), GAME_COL], top_n, "place")
        .join(product_totals, "product")
        .withColumn("share", col("output") / col("overall"))
        .select("product", "place", GAME_COL, "output", "share")
    )


def transfer_plan(state: DataFrame) -> DataFrame:
    """Plan shipments from planets with a surplus to planets with a deficit of the same product.

    Suppliers and receivers are each sorted by descending amount and assigned intervals by
    cumulative sum. Each overlap of a supplier's and a receiver's interval becomes a shipment.
    """
    partition_cols = [GAME_COL, "product"]
    amount = col("amount")
    is_supplier = col("gives")
    balance = total("production_theoretical") - total("consumption_theoretical")
    planet_balances = (
        filter_has_game(state)
        .groupBy(*partition_cols, "planet")
        .agg(F.abs(balance).alias("amount"), (balance > 0).alias("gives"))
        .filter(amount > 0)
    )
    # Log-scale buckets about 2 percent wide keep the number of segments small.
    amount_bucket = floor(32 * log2(amount))
    intervals = with_preceding_aggregates(
        planet_balances,
        [*partition_cols, "gives"],
        [-amount, "planet"],
        -amount_bucket,
        start=(F.sum, amount),
    ).fillna(0, ["start"])

    current_interval = struct((col("start") + amount).alias("end"), "planet")
    interval_starts = with_preceding_aggregates(
        intervals,
        partition_cols,
        ["start", "gives"],
        compute_segment_id("start"),
        giver=(F.max, when(is_supplier, current_interval)),
        taker=(F.max, when(~is_supplier, current_interval)),
    )
    supplier = when(is_supplier, current_interval).otherwise(col("giver"))
    receiver = when(~is_supplier, current_interval).otherwise(col("taker"))
    return interval_starts.select(
        *partition_cols,
        supplier["planet"].alias("from_planet"),
        receiver["planet"].alias("to_planet"),
        (least(supplier["end"], receiver["end"]) - col("start")).alias("rate"),
    ).filter("from_planet IS NOT NULL AND to_planet IS NOT NULL AND rate > 0")


def find_stale_rows(history: DataFrame) -> DataFrame:
    """Find keys that are in the current state but missing from the game's latest snapshot."""
    valid_rows = filter_has_game_and_time(history)
    latest_by_key = valid_rows.groupBy(STATE_KEY).agg(
        F.max(struct("event_time", TICK_COL)).alias("last")
    )
    latest_by_game = latest_by_key.groupBy(GAME_COL).agg(F.max("last").alias("latest"))
    latest_snapshots = valid_rows.join(
        latest_by_game.select(GAME_COL, f"latest.{TICK_COL}"),
        [GAME_COL, TICK_COL],
        "semi",
    )
    lag_micros = unix_micros("latest.event_time") - unix_micros("last.event_time")
    return (
        latest_by_key.join(
            latest_snapshots.select(STATE_KEY).distinct(), STATE_KEY, "anti"
        )
        .join(latest_by_game, GAME_COL)
        .select(
            *STATE_KEY,
            col("last.event_time").alias("last_time"),
            col(f"last.{TICK_COL}").alias("last_tick"),
            col(f"latest.{TICK_COL}").alias("latest_tick"),
            integer_divide(lag_micros, 1_000_000).alias("seconds_behind"),
        )
    )


def daily_state_totals(history: DataFrame) -> DataFrame:
    """Compute each game's end-of-day state totals for every UTC day from its first to its last.

    Totals are a running sum of per-key daily deltas, which avoids rebuilding the full state for
    each day.
    """
    dated_rows = filter_has_game_and_time(history).withColumn(
        "state_day", utc_day("event_time")
    )
    end_of_day_rows = latest_per_key(dated_rows, [*STATE_KEY, "state_day"], RECENCY)

    key_window = Window.partitionBy(STATE_KEY).orderBy("state_day")
    deltas = {
        "record_keys": lag("state_day").over(key_window).isNull().cast("bigint"),
        **{
            name: null_to_zero(column).cast("bigint")
            - null_to_zero(lag(column).over(key_window))
            for name, column in TOTALS.items()
        },
    }
    game_window = Window.partitionBy(GAME_COL).orderBy("state_day")
    forward_fill_end = coalesce(
        date_sub(lead("state_day").over(game_window), 1), "state_day"
    )
    return (
        end_of_day_rows.withColumns(deltas)
        .groupBy(GAME_COL, "state_day")
        .agg(
            count("*").alias("updated_keys"),
            *(F.sum(name).alias(name) for name in deltas),
        )
        .withColumns({name: F.sum(name).over(game_window) for name in deltas})
        .withColumn("days", sequence("state_day", forward_fill_end))
        .drop("state_day")
        .select("*", posexplode("days").alias("days_since", "state_day"))
        .withColumn("updated_keys", when(col("days_since") == 0, col("updated_keys")))
        .fillna(0, ["updated_keys"])
        .select(GAME_COL, "state_day", "record_keys", "updated_keys", *TOTALS)
    )


def find_record_key_collisions(history: DataFrame) -> DataFrame:
    """Find record keys shared by distinct records, where an upsert would lose data.

    Either different names concatenate to the same key, or one snapshot reports conflicting
    capacities for a key, as happens when several unknown items share a name.
    """
    keyed_rows = history.withColumn(
        "record_key", record_key("product", "planet", GAME_COL)
    )
    key_sources = keyed_rows.select(
        "record_key", "product", "planet", GAME_COL
    ).distinct()
    has_conflict = F.min("production_theoretical") != F.max("production_theoretical")
    tick_conflicts = keyed_rows.groupBy("record_key", TICK_COL).agg(
        has_conflict.alias("clashes")
    )
    return (
        key_sources.unionByName(tick_conflicts, allowMissingColumns=True)
        .groupBy("record_key")
        .agg(
            count("product").alias("sources"),
            count(TICK_COL).alias("ticks"),
            count_if("clashes").alias("clashing_ticks"),
        )
        .filter((col("sources") > 1) | (col("clashing_ticks") > 0))
    )
