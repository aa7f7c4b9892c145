"""DuckDB reference SQL for the queries in ``history``. Note that DuckDB sorts nulls last."""

from beltline.plans.changes_sql import KEY_SQL

SERIES_SQL = "unique_game_identifier, product, planet"

_RECENCY_ORDER_SQL = """
    event_time DESC, game_time_elapsed DESC, product DESC, planet DESC, star DESC,
    production_actual DESC, consumption_actual DESC, production_theoretical DESC,
    consumption_theoretical DESC, producers DESC, consumers DESC
"""

_TIMESTAMPED_HISTORY_SQL = """
SELECT * FROM metric_history WHERE unique_game_identifier IS NOT NULL AND event_time IS NOT NULL
"""

READINGS_SQL = f"""
SELECT {SERIES_SQL}, game_time_elapsed, max(production_actual) AS production_actual,
       max(consumption_actual) AS consumption_actual,
       max(production_theoretical) AS production_theoretical,
       max(consumption_theoretical) AS consumption_theoretical, min(event_time) AS loaded_at
FROM metric_history WHERE unique_game_identifier IS NOT NULL GROUP BY ALL
"""

SERIES_WINDOW_SQL = (
    f"WINDOW series AS (PARTITION BY {SERIES_SQL} ORDER BY game_time_elapsed)"
)

CURRENT_ROWS_SQL = f"""
SELECT * FROM metric_history
QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY {_RECENCY_ORDER_SQL}) = 1
"""

_CURRENT_METRICS_SQL = f"""
SELECT {SERIES_SQL}, coalesce(production_actual, 0)::BIGINT AS made,
       coalesce(production_theoretical, 0)::BIGINT AS possible,
       coalesce(consumption_theoretical, 0)::BIGINT AS needed
FROM ({CURRENT_ROWS_SQL}) WHERE unique_game_identifier IS NOT NULL
"""

RECORD_KEY_COLLISIONS_SQL = f"""
WITH keyed AS (
    SELECT *, concat(product, '-', planet, '-', unique_game_identifier) AS record_key,
           count(DISTINCT production_theoretical)
               OVER (PARTITION BY record_key, game_time_elapsed) > 1 AS clashes
    FROM metric_history)
SELECT record_key, count(DISTINCT ({SERIES_SQL})) AS sources,
       count(DISTINCT game_time_elapsed) AS ticks,
       count(DISTINCT game_time_elapsed) FILTER (clashes) AS clashing_ticks
FROM keyed GROUP BY ALL HAVING sources > 1 OR clashing_ticks > 0
"""

SUPPLY_DEFICITS_SQL = f"""
WITH products AS (
    SELECT unique_game_identifier, product, sum(possible)::BIGINT AS capacity,
           sum(needed)::BIGINT AS demand, sum(needed - possible)::BIGINT AS deficit,
           count(DISTINCT planet) FILTER (needed > possible) AS short_planets
    FROM ({_CURRENT_METRICS_SQL}) GROUP BY ALL HAVING deficit > 0)
SELECT unique_game_identifier,
       row_number() OVER (PARTITION BY unique_game_identifier
                          ORDER BY deficit DESC, product)::INTEGER AS deficit_rank,
       * EXCLUDE (unique_game_identifier)
FROM products QUALIFY deficit_rank <= 5
"""

UTILIZATION_ROLLUP_SQL = f"""
SELECT CASE grouping(unique_game_identifier, star, planet)
           WHEN 0 THEN 'planet' WHEN 1 THEN 'star' WHEN 3 THEN 'game' ELSE 'all' END AS grain,
       unique_game_identifier, star, planet, count(*) AS record_keys,
       sum(production_actual)::BIGINT AS output, sum(production_theoretical)::BIGINT AS capacity,
       output / capacity AS utilization, count(*) FILTER (production_actual = 0) AS idle_keys
FROM ({CURRENT_ROWS_SQL}) WHERE production_theoretical > 0 AND production_actual IS NOT NULL
GROUP BY ROLLUP (unique_game_identifier, star, planet) HAVING record_keys > 0
"""

PRODUCT_LEADERBOARD_SQL = f"""
SELECT product,
       row_number() OVER (PARTITION BY product
                          ORDER BY output DESC, unique_game_identifier)::INTEGER AS place,
       unique_game_identifier, output, output / sum(output) OVER (PARTITION BY product) AS share
FROM (SELECT product, unique_game_identifier, sum(made)::BIGINT AS output
      FROM ({_CURRENT_METRICS_SQL}) WHERE product <> 'invalid' GROUP BY ALL HAVING output > 0)
QUALIFY place <= 10
"""

TRANSFER_PLAN_SQL = f"""
WITH sides AS (
    SELECT *, sum(abs(balance)) OVER (PARTITION BY unique_game_identifier, product, sign(balance)
                                      ORDER BY abs(balance) DESC, planet) AS upto
    FROM (SELECT {SERIES_SQL}, sum(possible - needed) AS balance
          FROM ({_CURRENT_METRICS_SQL}) GROUP BY ALL))
SELECT unique_game_identifier, product, g.planet AS from_planet, t.planet AS to_planet,
       (least(g.upto, t.upto) - greatest(g.upto - g.balance, t.upto + t.balance))::BIGINT AS rate
FROM sides g JOIN sides t USING (unique_game_identifier, product)
WHERE g.balance > 0 AND t.balance < 0 AND rate > 0
"""

STALE_ROWS_SQL = f"""
WITH placed AS (
    SELECT *, first_value(game_time_elapsed) OVER game AS latest_tick,
           first_value(event_time) OVER game AS latest_time
    FROM ({_TIMESTAMPED_HISTORY_SQL}) WINDOW game AS (PARTITION BY unique_game_identifier ORDER BY {_RECENCY_ORDER_SQL}))
SELECT {KEY_SQL}, event_time AS last_time, game_time_elapsed AS last_tick, latest_tick,
       (epoch_us(latest_time) - epoch_us(event_time)) // 1000000 AS seconds_behind
FROM placed
QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY {_RECENCY_ORDER_SQL}) = 1
    AND NOT bool_or(game_time_elapsed = latest_tick) OVER (PARTITION BY {KEY_SQL})
"""

DAILY_STATE_TOTALS_SQL = f"""
WITH dated AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS load_day FROM ({_TIMESTAMPED_HISTORY_SQL})),
calendar AS (
    SELECT unique_game_identifier,
           unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS state_day
    FROM dated GROUP BY unique_game_identifier),
states AS (
    SELECT * FROM calendar JOIN dated USING (unique_game_identifier) WHERE load_day <= state_day
    QUALIFY row_number() OVER (PARTITION BY {KEY_SQL}, state_day ORDER BY {_RECENCY_ORDER_SQL}) = 1)
SELECT unique_game_identifier, state_day, count(*) AS record_keys,
       count(*) FILTER (load_day = state_day) AS updated_keys,
       coalesce(sum(production_actual), 0)::BIGINT AS output,
       coalesce(sum(production_theoretical), 0)::BIGINT AS capacity,
       coalesce(sum(consumption_theoretical), 0)::BIGINT AS demand
FROM states GROUP BY ALL
"""

GAME_INVENTORY_SQL = """
SELECT unique_game_identifier, count(*) AS stored_rows,
       count(DISTINCT product_planet_elapsed) AS record_keys,
       min(event_time) AS first_time, max(event_time) AS last_time,
       sum(production_actual)::BIGINT AS output
FROM metric_history GROUP BY ALL
"""

COMPACTED_HISTORY_SQL = f"""
SELECT *, count(*) AS stands_for FROM metric_history
WHERE event_time IS NULL OR event_time >= TIMESTAMPTZ '2025-03-15 00:00:00+00' GROUP BY ALL
UNION ALL
SELECT *, count(*) OVER same_hour FROM metric_history
WHERE event_time < TIMESTAMPTZ '2025-03-15 00:00:00+00'
WINDOW same_hour AS (PARTITION BY {KEY_SQL}, date_trunc('hour', event_time AT TIME ZONE 'UTC'))
QUALIFY row_number() OVER (same_hour ORDER BY {_RECENCY_ORDER_SQL}) = 1
"""

_CAPACITY_COLUMNS_SQL = (
    "production_theoretical, consumption_theoretical, producers, consumers"
)

CAPACITY_VERSIONS_SQL = f"""
WITH kept AS (
    SELECT *, [{_CAPACITY_COLUMNS_SQL}] AS installed FROM metric_history WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {KEY_SQL}, event_time ORDER BY {_RECENCY_ORDER_SQL}) = 1),
flagged AS (
    SELECT *, installed IS DISTINCT FROM
              lag(installed) OVER (PARTITION BY {KEY_SQL} ORDER BY event_time) AS starts
    FROM kept),
numbered AS (
    SELECT *, count(*) FILTER (starts)
              OVER (PARTITION BY {KEY_SQL} ORDER BY event_time)::INTEGER AS version_no
    FROM flagged)
SELECT {KEY_SQL}, version_no, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY {KEY_SQL} ORDER BY version_no) AS valid_to,
       {_CAPACITY_COLUMNS_SQL}, count(*) AS observations
FROM numbered GROUP BY {KEY_SQL}, version_no, {_CAPACITY_COLUMNS_SQL}
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH readings AS ({READINGS_SQL}),
snapshots AS (
    SELECT unique_game_identifier, game_time_elapsed, count(*) AS size,
           coalesce(sum(production_theoretical), 0)::BIGINT AS capacity,
           lag(game_time_elapsed) OVER game AS previous_tick,
           lag(size) OVER game AS previous_size, lag(capacity) OVER game AS previous_capacity
    FROM readings GROUP BY unique_game_identifier, game_time_elapsed
    WINDOW game AS (PARTITION BY unique_game_identifier ORDER BY game_time_elapsed)),
continued AS (
    SELECT unique_game_identifier, game_time_elapsed, previous_tick, count(*) AS kept,
           count(*) FILTER (production_theoretical <> previous) AS resized
    FROM (SELECT *, lag(game_time_elapsed) OVER series AS previous_tick,
                 lag(production_theoretical) OVER series AS previous
          FROM readings {SERIES_WINDOW_SQL})
    GROUP BY ALL)
SELECT unique_game_identifier, game_time_elapsed, previous_tick, size - coalesce(kept, 0) AS added,
       previous_size - coalesce(kept, 0) AS dropped, coalesce(resized, 0) AS resized,
       capacity - previous_capacity AS capacity_change
FROM snapshots LEFT JOIN continued USING (unique_game_identifier, game_time_elapsed, previous_tick)
WHERE previous_tick IS NOT NULL
"""

STALL_SPELLS_SQL = f"""
WITH flagged AS (
    SELECT *, coalesce(production_actual = 0 AND production_theoretical > 0, false) AS stalled,
           count(*) FILTER (NOT stalled) OVER series AS spell,
           lead(game_time_elapsed) OVER series AS following_tick
    FROM ({READINGS_SQL}) {SERIES_WINDOW_SQL})
SELECT {SERIES_SQL}, min(game_time_elapsed) AS start_tick, max(game_time_elapsed) AS end_tick,
       count(*) AS readings, max(production_theoretical) AS peak_capacity,
       last(following_tick ORDER BY game_time_elapsed) AS next_tick
FROM flagged WHERE stalled GROUP BY {SERIES_SQL}, spell HAVING readings >= 3
"""

CUMULATIVE_OUTPUT_SQL = f"""
WITH spans AS (
    SELECT *, game_time_elapsed - lag(game_time_elapsed) OVER series AS gap,
           if(gap <= 18000, gap / 3600, 0) AS covered
    FROM ({READINGS_SQL}) {SERIES_WINDOW_SQL})
SELECT {SERIES_SQL}, sum(covered) AS minutes,
       sum(covered * coalesce(production_actual, 0)) AS produced,
       sum(covered * coalesce(consumption_actual, 0)) AS consumed,
       sum(covered * coalesce(production_theoretical, 0)) AS possible
FROM spans GROUP BY ALL
"""

MOVING_PRODUCTION_SQL = f"""
SELECT {SERIES_SQL}, game_time_elapsed, production_actual,
       count(production_actual) OVER recent AS samples,
       avg(production_actual) OVER recent AS mean_output,
       max(production_actual) OVER recent AS peak_output,
       production_actual::BIGINT - lag(production_actual) OVER series AS output_change
FROM ({READINGS_SQL})
{SERIES_WINDOW_SQL}, recent AS (series RANGE BETWEEN 17999 PRECEDING AND CURRENT ROW)
"""

CAPACITY_TREND_SQL = f"""
WITH used AS (
    SELECT *, (game_time_elapsed - min(game_time_elapsed) OVER series) / 216000 AS played
    FROM ({READINGS_SQL})
    WHERE production_theoretical IS NOT NULL AND consumption_theoretical IS NOT NULL
    {SERIES_WINDOW_SQL})
SELECT {SERIES_SQL}, count(*) AS readings,
       regr_slope(production_theoretical, played) AS capacity_slope,
       regr_slope(consumption_theoretical, played) AS demand_slope
FROM used GROUP BY ALL HAVING readings >= 3
"""

PRODUCTION_ANOMALIES_SQL = f"""
WITH centred AS (
    SELECT {SERIES_SQL}, game_time_elapsed, production_actual,
           median(production_actual) OVER (PARTITION BY {SERIES_SQL}) AS median_output
    FROM ({READINGS_SQL}) WHERE production_actual IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY {SERIES_SQL}) >= 5)
SELECT *, median(abs(production_actual - median_output)) OVER (PARTITION BY {SERIES_SQL}) AS spread,
       if(production_actual > median_output, 'spike', 'dip') AS kind
FROM centred QUALIFY abs(production_actual - median_output) > 5 * greatest(spread, 1)
"""

CLOCK_REWINDS_SQL = f"""
SELECT *, lag(game_time_elapsed) OVER game AS previous_tick,
       max(game_time_elapsed) OVER game AS high_tick
FROM (SELECT unique_game_identifier, game_time_elapsed, min(event_time) AS loaded_at
      FROM ({_TIMESTAMPED_HISTORY_SQL}) GROUP BY ALL)
WINDOW game AS (PARTITION BY unique_game_identifier ORDER BY loaded_at, game_time_elapsed)
QUALIFY game_time_elapsed < previous_tick
"""

# Exact counterparts of the approximate daily and weekly counts.
EXACT_ACTIVE_COUNTS_SQL = """
WITH dated AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS load_day FROM metric_history)
SELECT activity_day, count(*) FILTER (load_day = activity_day) AS stored_rows,
       count(DISTINCT unique_game_identifier) FILTER (load_day = activity_day) AS games,
       count(DISTINCT product_planet_elapsed) FILTER (load_day = activity_day) AS record_keys,
       count(DISTINCT unique_game_identifier) AS games_7d,
       count(DISTINCT product_planet_elapsed) AS record_keys_7d
FROM (SELECT DISTINCT load_day AS activity_day FROM dated)
JOIN dated ON load_day BETWEEN activity_day - 6 AND activity_day
GROUP BY ALL
"""

# Exact ratios underlying the approximate utilization quantiles.
UTILIZATION_RATIOS_SQL = """
SELECT product, production_actual / production_theoretical AS ratio
FROM metric_history WHERE production_theoretical > 0 AND production_actual IS NOT NULL
"""
