"""DuckDB reference SQL for the queries in ``capacity``. DuckDB lists are 1-indexed."""


def live_machines_sql(condition: str = "true") -> str:
    """Build a query for the distinct live machines that match ``condition``."""
    is_live = "slot >= 1 AND machine_id = slot"
    return f"SELECT DISTINCT * FROM machines WHERE {is_live} AND ({condition})"


def _round_to_int_sql(expr: str) -> str:
    return f"try_cast(round_even(({expr})::DOUBLE, 0) AS INTEGER)"


def _flow_columns_sql(item_expr: str, direction_expr: str, rate_expr: str) -> str:
    return f"""game_id, tick, planet_id, family, slot, coalesce({item_expr}, 0) AS item_id,
        {direction_expr} AS direction, {_round_to_int_sql(rate_expr)} AS rate"""


def _recipe_flows_sql(machine_cycles_sql: str) -> str:
    return f"""
    WITH running AS ({machine_cycles_sql}),
    entries AS (
        SELECT *, 'consume' AS side, requires[i] AS item, require_counts[i] AS amount
        FROM running, unnest(generate_series(1, len(requires))) AS positions(i)
        UNION ALL
        SELECT *, 'produce', products[i], product_counts[i]
        FROM running, unnest(generate_series(1, len(products))) AS positions(i))
    SELECT {_flow_columns_sql("item", "side", "cycles * amount::FLOAT")} FROM entries
    """


def _assembler_flows_sql(bonuses_sql: str) -> str:
    return _recipe_flows_sql(f"""
    SELECT *,
           60::FLOAT / nullif((time_spend::DOUBLE / 600000)::FLOAT, 0) AS f,
           (0.0001::DOUBLE * if(speed + 0 * speed_override IS NULL, NULL,
                                greatest(speed, speed_override)))::FLOAT AS s,
           if(force_acc_mode, f * (s + s * acc), (f + f * inc) * s) AS cycles
    FROM ({live_machines_sql("family = 'assembler' AND recipe_id <> 0")})
    LEFT JOIN ({bonuses_sql}) USING (game_id, tick)
    """)


def _lab_matrix_flows_sql(bonuses_sql: str) -> str:
    return _recipe_flows_sql(f"""
    SELECT *,
           if(force_acc_mode, trunc(speed * (1 + acc::DOUBLE) + 0.1::DOUBLE), speed) AS v,
           (1 / nullif(time_spend::DOUBLE / 60 / nullif(60 * v, 0), 0))::FLOAT AS f,
           if(force_acc_mode, f, f + f * inc) AS cycles
    FROM ({live_machines_sql("family = 'lab' AND matrix_mode")})
    LEFT JOIN ({bonuses_sql}) USING (game_id, tick)
    """)


TIER_TECH_RANKING_SQL = """
WITH RECURSIVE marked AS (SELECT * FROM techs WHERE contains(tech_name, '增产剂')),
chains AS (
    SELECT tech_id, [tech_id] AS visited, pre_techs FROM marked
    UNION ALL
    SELECT chains.tech_id, list_append(visited, marked.tech_id), marked.pre_techs
    FROM chains JOIN marked ON list_contains(chains.pre_techs, marked.tech_id)
    WHERE NOT list_contains(visited, marked.tech_id)),
depths AS (SELECT tech_id, (max(len(visited)) - 1)::INTEGER AS depth FROM chains GROUP BY ALL),
ranked AS (
    SELECT row_number() OVER (ORDER BY depth DESC, tech_id)::INTEGER AS tier_rank, * FROM depths)
SELECT *, [4, 2, 1][tier_rank]::BIGINT AS bonus_index FROM ranked
WHERE tier_rank <= 3 AND (SELECT count(*) FROM marked) >= 3
"""

UNLOCKED_TECHS_SQL = """
SELECT game_id, tick, state.tech_id
FROM (SELECT game_id, tick, unnest(tech_states) AS state FROM game_states) WHERE state.unlocked
"""

CAPTURE_BONUSES_SQL = f"""
SELECT game_id, tick, bonus_index, inc, acc
FROM (SELECT game_id, tick, coalesce(max(bonus_index), 0) AS bonus_index
      FROM game_states
      LEFT JOIN ({UNLOCKED_TECHS_SQL}) USING (game_id, tick)
      LEFT JOIN ({TIER_TECH_RANKING_SQL}) USING (tech_id)
      GROUP BY game_id, tick)
LEFT JOIN bonus_table USING (bonus_index)
"""

_ACTIVE_MINERS_SQL = f"""
SELECT m.*, v.amount AS vein_amount,
       coalesce(CASE WHEN miner_type = 'Water' THEN p.water_item_id
                     ELSE coalesce(nullif(m.product_id, 0), v.product_id) END, 0) AS item_id,
       coalesce(miner_type = 'Vein' AND e.station_id > 0 AND e.miner_id > 0, false) AS is_advanced
FROM (SELECT * REPLACE (coalesce(entity_id, 0) AS entity_id),
             CASE WHEN coalesce(vein_count, 0) = 0 THEN 0
                  WHEN current_vein_index BETWEEN 0 AND len(vein_ids) - 1
                  THEN coalesce(vein_ids[current_vein_index + 1], 0) END AS vein_id
      FROM ({live_machines_sql("family = 'miner'")})) m
LEFT JOIN (SELECT DISTINCT * FROM planets) p USING (game_id, tick, planet_id)
LEFT JOIN (SELECT DISTINCT * FROM veins) v USING (game_id, tick, planet_id, vein_id)
LEFT JOIN (SELECT DISTINCT * FROM entities) e USING (game_id, tick, planet_id, entity_id)
WHERE item_id <> 0
"""

MINER_PRODUCTS_SQL = f"""
SELECT game_id, tick, planet_id, slot, miner_type, vein_id, item_id, vein_amount, is_advanced
FROM ({_ACTIVE_MINERS_SQL})
"""

_MINING_RATES_SQL = f"""
SELECT *,
       60::FLOAT / nullif((mining_period::DOUBLE / 600000)::FLOAT, 0)
           * (0.0001::DOUBLE * speed * mining_speed_scale::DOUBLE)::FLOAT AS base,
       CASE miner_type
           WHEN 'Water' THEN base
           WHEN 'Oil' THEN base * (vein_amount * oil_speed_multiplier::DOUBLE)::FLOAT
           WHEN 'Vein' THEN base * vein_count::FLOAT
           ELSE 0 END AS free,
       if(free > 1800 AND NOT isnan(free) AND NOT is_advanced, 1800, free) AS capped
FROM ({_ACTIVE_MINERS_SQL}) LEFT JOIN (SELECT DISTINCT * FROM game_states) USING (game_id, tick)
"""

MINER_FLOWS_SQL = f"""SELECT {_flow_columns_sql("item_id", "'produce'", "capped")} FROM ({_MINING_RATES_SQL})"""

BELT_CAP_LOSSES_SQL = f"""
SELECT game_id, tick, planet_id, item_id, count(*) AS miners,
       count(*) FILTER (free_rate > rate) AS limited_miners,
       sum(rate)::BIGINT AS delivered, sum(free_rate - rate)::BIGINT AS lost
FROM (SELECT *, {_round_to_int_sql("free")} AS free_rate, {_round_to_int_sql("capped")} AS rate
      FROM ({_MINING_RATES_SQL}))
WHERE free_rate IS NOT NULL AND rate IS NOT NULL
GROUP BY ALL HAVING limited_miners > 0
"""

ASSEMBLER_FLOWS_SQL = _assembler_flows_sql(CAPTURE_BONUSES_SQL)

LAB_MATRIX_FLOWS_SQL = _lab_matrix_flows_sql(CAPTURE_BONUSES_SQL)

LAB_RESEARCH_FLOWS_SQL = f"""
WITH labs AS (
    SELECT l.*, item_ids, item_points, tech_speed::FLOAT AS pace,
           list_filter(tech_states, lambda s: s.tech_id = l.tech_id)[1] AS state
    FROM ({live_machines_sql("family = 'lab' AND research_mode AND matrix_mode IS NOT TRUE")}) l
    JOIN techs USING (tech_id)
    LEFT JOIN (SELECT DISTINCT * FROM game_states) USING (game_id, tick)
    WHERE l.tech_id > 0),
items AS (
    SELECT *, (state.level_hash_needed::HUGEINT * item_points[i] // 3600)::FLOAT AS cubes,
           state.hash_needed::FLOAT / nullif(cubes, 0) / nullif(pace * 60::FLOAT, 0) * pace AS raw
    FROM labs, unnest(generate_series(1, len(item_ids))) AS positions(i))
SELECT {_flow_columns_sql("item_ids[i]", "'consume'", "raw")} FROM items
"""

COLLECTOR_FLOWS_SQL = f"""
WITH stations AS (
    SELECT *, gas_total_heat AS heat, collectors_work_cost AS work,
           CASE WHEN heat > work THEN (mining_speed_scale::DOUBLE * heat - work) / (heat - work)
                WHEN heat IS NOT NULL THEN 1 END::FLOAT AS k
    FROM ({live_machines_sql("family = 'station' AND is_collector")})
    LEFT JOIN (SELECT DISTINCT * FROM planets) USING (game_id, tick, planet_id)
    LEFT JOIN (SELECT DISTINCT * FROM game_states) USING (game_id, tick))
SELECT {_flow_columns_sql("collection_ids[i]", "'produce'", "3600::FLOAT * collection_per_tick[i] * k")}
FROM stations, unnest(generate_series(1, len(collection_ids))) AS positions(i)
"""

FRACTIONATOR_FLOWS_SQL = f"""
WITH fractionators AS ({live_machines_sql("family = 'fractionator'")})
SELECT {_flow_columns_sql("fluid_id", "'consume'", "1800::FLOAT * produce_prob")}
FROM fractionators WHERE fluid_id <> 0
UNION ALL
SELECT {_flow_columns_sql("product_id", "'produce'", "1800::FLOAT * produce_prob")}
FROM fractionators WHERE product_id <> 0
"""

LAUNCHER_FLOWS_SQL = f"""
SELECT {_flow_columns_sql("bullet_id", "'consume'", "60::FLOAT / spend::FLOAT * 600000::FLOAT")}
FROM (SELECT *, nullif(charge_spend::BIGINT + cold_spend, 0) AS spend
      FROM ({live_machines_sql("family IN ('ejector', 'silo')")}))
"""

POWER_FLOWS_SQL = f"""
WITH generators AS (
    SELECT *, 3600::FLOAT * use_fuel_per_tick::FLOAT / fuel_heat::FLOAT AS burned,
           3600::FLOAT * capacity_current_tick::FLOAT / product_heat::FLOAT AS formed
    FROM ({live_machines_sql("family = 'power'")}))
SELECT {_flow_columns_sql("fuel_id", "'consume'", "burned")}
FROM generators WHERE fuel_heat > 0 AND fuel_id > 0 AND coalesce(product_id, 0) = 0
UNION ALL
SELECT {_flow_columns_sql("product_id", "'produce'", "formed")}
FROM generators WHERE product_id <> 0 AND product_heat <> 0
UNION ALL
SELECT {_flow_columns_sql("catalyst_id", "'consume'", "0.1")}
FROM generators WHERE product_id <> 0 AND product_heat <> 0 AND catalyst_id > 0
"""

MACHINE_FLOWS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({family_sql})"
    for family_sql in (
        MINER_FLOWS_SQL,
        ASSEMBLER_FLOWS_SQL,
        LAB_MATRIX_FLOWS_SQL,
        LAB_RESEARCH_FLOWS_SQL,
        COLLECTOR_FLOWS_SQL,
        FRACTIONATOR_FLOWS_SQL,
        LAUNCHER_FLOWS_SQL,
        POWER_FLOWS_SQL,
    )
)


def rate_sum_sql(direction: str, condition: str = "true") -> str:
    """Build a SQL expression that sums the flow rates in ``direction``, defaulting to 0."""
    return f"coalesce(sum(rate) FILTER (direction = '{direction}' AND {condition}), 0)::BIGINT"


CAPACITY_ROLLUP_SQL = f"""
SELECT game_id, tick, planet_id, item_id,
       {rate_sum_sql("produce")} AS production_theoretical,
       {rate_sum_sql("consume")} AS consumption_theoretical,
       count(*) FILTER (direction = 'produce') AS producers,
       count(*) FILTER (direction = 'consume') AS consumers
FROM ({MACHINE_FLOWS_SQL}) GROUP BY ALL
"""

_MEASURED_RATES_SQL = """
SELECT DISTINCT game_id, tick, planet_id, item_id,
       coalesce(try_cast(total[2] AS INTEGER), 0) AS production_actual,
       coalesce(try_cast(total[9] AS INTEGER), 0) AS consumption_actual
FROM item_stats
"""

PRODUCTION_SNAPSHOT_SQL = f"""
SELECT coalesce(item_name, 'invalid') AS product, planet_name AS planet, star_name AS star,
       coalesce(production_actual, 0) AS production_actual,
       coalesce(consumption_actual, 0) AS consumption_actual,
       try_cast(production_theoretical AS INTEGER) AS production_theoretical,
       try_cast(consumption_theoretical AS INTEGER) AS consumption_theoretical,
       producers::INTEGER AS producers, consumers::INTEGER AS consumers,
       tick AS game_time_elapsed, game_id AS unique_game_identifier,
       product || '-' || planet || '-' || game_id AS product_planet_elapsed
FROM ({CAPACITY_ROLLUP_SQL})
JOIN (SELECT DISTINCT * FROM planets) USING (game_id, tick, planet_id)
LEFT JOIN ({_MEASURED_RATES_SQL}) USING (game_id, tick, planet_id, item_id)
LEFT JOIN item_catalog USING (item_id)
"""

UNLOADABLE_RECORDS_SQL = f"""
SELECT unique_game_identifier, planet, 'too_long' AS reason,
       CASE WHEN length(product) > 40 THEN 'Product'
            WHEN length(planet) > 40 THEN 'Planet'
            WHEN length(star) > 40 THEN 'Star'
            WHEN length(unique_game_identifier) > 40 THEN 'unique_game_identifier'
            WHEN length(product_planet_elapsed) > 120 THEN 'Product_Planet_elapsed'
       END AS field_name,
       count(*) AS records,
       min(game_time_elapsed) AS first_tick, max(game_time_elapsed) AS last_tick
FROM ({PRODUCTION_SNAPSHOT_SQL}) WHERE field_name IS NOT NULL GROUP BY ALL
"""

UNREPORTED_ACTUALS_SQL = f"""
SELECT game_id, tick, planet_id, item_id, coalesce(item_name, 'invalid') AS product,
       production_actual, consumption_actual
FROM ({_MEASURED_RATES_SQL})
LEFT JOIN item_catalog USING (item_id)
ANTI JOIN ({CAPACITY_ROLLUP_SQL}) USING (game_id, tick, planet_id, item_id)
WHERE production_actual <> 0 OR consumption_actual <> 0
"""

CAPTURE_SAMPLING_SQL = """
WITH RECURSIVE ticks AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY tick) AS place
    FROM (SELECT DISTINCT game_id, tick FROM game_states)),
kept AS (
    SELECT DISTINCT game_id, 0::BIGINT AS tick, 0::BIGINT AS place,
           0::BIGINT AS gap, 0::BIGINT AS skipped
    FROM ticks
    UNION ALL
    SELECT k.game_id, min(t.tick), min(t.place), min(t.tick - k.tick), min(t.place - k.place - 1)
    FROM kept k JOIN ticks t ON t.game_id = k.game_id AND t.tick >= k.tick + 1800
    GROUP BY k.game_id)
SELECT game_id, tick, gap, skipped FROM kept WHERE place > 0
"""

# Export totals only; the JSON documents are excluded because their formatting is unspecified.
SNAPSHOT_EXPORT_TOTALS_SQL = f"""
SELECT game_id, tick, count(product) AS records,
       coalesce(sum(production_theoretical), 0)::BIGINT AS capacity,
       coalesce(sum(production_actual), 0)::BIGINT AS output,
       tick = max(tick) OVER (PARTITION BY game_id) AS is_latest
FROM ({CAPTURE_SAMPLING_SQL})
LEFT JOIN ({PRODUCTION_SNAPSHOT_SQL})
    ON unique_game_identifier = game_id AND game_time_elapsed = tick
GROUP BY game_id, tick
"""

MACHINES_TO_CURRENT_STATE_SQL = f"""
SELECT s.* EXCLUDE (product_planet_elapsed),
       epoch_ms(date_trunc('second', captured_at)) AS event_time, product_planet_elapsed
FROM ({CAPTURE_SAMPLING_SQL})
JOIN (SELECT DISTINCT game_id, tick, captured_at FROM game_states) USING (game_id, tick)
JOIN ({PRODUCTION_SNAPSHOT_SQL}) s ON unique_game_identifier = game_id AND game_time_elapsed = tick
WHERE greatest(length(product), length(planet), length(star), length(game_id)) <= 40
  AND length(product_planet_elapsed) <= 120
QUALIFY 1 = row_number() OVER (
    PARTITION BY unique_game_identifier, product_planet_elapsed
    ORDER BY event_time DESC, game_time_elapsed DESC, product DESC, planet DESC, star DESC,
             production_actual DESC, consumption_actual DESC, production_theoretical DESC,
             consumption_theoretical DESC, producers DESC, consumers DESC)
"""

POOL_OCCUPANCY_SQL = """
SELECT game_id, tick, planet_id, family,
       count(DISTINCT slot) FILTER (machine_id = slot) AS live_machines,
       count(DISTINCT slot) FILTER (machine_id IS DISTINCT FROM slot) AS free_slots,
       max(slot) FILTER (machine_id = slot) AS top_live_slot
FROM machines WHERE slot >= 1 GROUP BY ALL
"""

_MAX_BONUSES_SQL = """
SELECT DISTINCT game_id, tick, inc, acc FROM game_states, bonus_table WHERE bonus_index = 4
"""

BONUS_UPGRADE_GAIN_SQL = f"""
WITH flows AS (
    SELECT *, false AS top FROM ({ASSEMBLER_FLOWS_SQL})
    UNION ALL SELECT *, false FROM ({LAB_MATRIX_FLOWS_SQL})
    UNION ALL SELECT *, true FROM ({_assembler_flows_sql(_MAX_BONUSES_SQL)})
    UNION ALL SELECT *, true FROM ({_lab_matrix_flows_sql(_MAX_BONUSES_SQL)}))
SELECT game_id, tick, item_id,
       {rate_sum_sql("produce", "NOT top")} AS capacity_now,
       {rate_sum_sql("consume", "NOT top")} AS demand_now,
       {rate_sum_sql("produce", "top")} AS capacity_top,
       {rate_sum_sql("consume", "top")} AS demand_top
FROM flows
JOIN (SELECT game_id, max(tick) AS tick FROM game_states GROUP BY ALL) USING (game_id, tick)
GROUP BY ALL
"""

MACHINE_CHURN_SQL = f"""
WITH steps AS (
    SELECT *, lag(tick) OVER (PARTITION BY game_id ORDER BY tick) AS previous_tick
    FROM (SELECT DISTINCT game_id, tick FROM machines) QUALIFY previous_tick IS NOT NULL),
places AS (
    SELECT game_id, tick AS seen, planet_id, family, slot, coalesce(recipe_id, 0) AS recipe
    FROM ({live_machines_sql()})),
later AS (SELECT * FROM steps JOIN places USING (game_id) WHERE seen = tick),
earlier AS (SELECT * FROM steps JOIN places USING (game_id) WHERE seen = previous_tick)
SELECT game_id, tick, family, previous_tick,
       count(*) FILTER (earlier.recipe IS NULL) AS built,
       count(*) FILTER (later.recipe IS NULL) AS removed,
       count(*) FILTER (later.recipe <> earlier.recipe) AS retooled
FROM later FULL JOIN earlier USING (game_id, tick, previous_tick, planet_id, family, slot)
GROUP BY ALL HAVING built + removed + retooled > 0
"""

VEIN_DEPLETION_SQL = """
WITH deposits AS (
    SELECT game_id, planet_id, vein_id,
           coalesce(arg_max(product_id, tick) FILTER (product_id <> 0), 0) AS item_id,
           arg_max(amount, tick) AS amount_left,
           arg_min(amount, tick)::BIGINT - amount_left AS mined,
           mined * 3600 / nullif(max(tick) - min(tick), 0) AS per_minute,
           min(tick) FILTER (amount <= 0) AS empty_tick
    FROM veins WHERE vein_id > 0 GROUP BY game_id, planet_id, vein_id)
SELECT * EXCLUDE (empty_tick), if(per_minute > 0, amount_left / per_minute, NULL) AS minutes_left,
       empty_tick
FROM deposits
"""

TECH_UNLOCK_TIMES_SQL = f"""
WITH unlocks AS (
    SELECT game_id, tech_id, min(tick) AS tick FROM ({UNLOCKED_TECHS_SQL}) GROUP BY ALL),
starts AS (SELECT game_id, min(tick) AS first_tick FROM game_states GROUP BY ALL)
SELECT tech_id, count(tick) AS games_unlocked,
       count(*) FILTER (tick > first_tick) AS games_observed,
       min(tick) FILTER (tick > first_tick) AS earliest_tick,
       median(tick) FILTER (tick > first_tick) AS median_tick
FROM techs LEFT JOIN unlocks USING (tech_id) LEFT JOIN starts USING (game_id)
GROUP BY ALL
"""

CAPTURE_INTEGRITY_AUDIT_SQL = f"""
WITH live AS ({live_machines_sql()}),
worked AS (SELECT *, unnest(vein_ids) AS vein_id FROM live WHERE family = 'miner'),
problems AS (
    SELECT live.*, 'no_game_state' AS problem FROM live ANTI JOIN game_states USING (game_id, tick)
    UNION SELECT live.*, 'no_planet' FROM live ANTI JOIN planets USING (game_id, tick, planet_id)
    UNION SELECT worked.* EXCLUDE (vein_id), 'no_vein'
          FROM worked ANTI JOIN veins USING (game_id, tick, planet_id, vein_id) WHERE vein_id <> 0
    UNION SELECT live.*, 'no_entity'
          FROM live ANTI JOIN entities USING (game_id, tick, planet_id, entity_id)
          WHERE family = 'miner' AND entity_id <> 0
    UNION SELECT live.*, 'no_tech' FROM live ANTI JOIN techs USING (tech_id)
          WHERE family = 'lab' AND tech_id <> 0)
SELECT game_id, tick, problem, count(*) AS affected_machines FROM problems GROUP BY ALL
"""

HEAVY_GAMES_SQL = """
SELECT game_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM machines GROUP BY game_id QUALIFY estimated_rows * 100 >= total_rows
"""
