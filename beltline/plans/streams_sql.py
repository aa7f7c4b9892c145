"""DuckDB SQL equivalents of the ``streams`` jobs' final tables, computed over the full input."""

from beltline.plans.capacity_sql import (
    MACHINE_FLOWS_SQL,
    live_machines_sql,
    rate_sum_sql,
)
from beltline.plans.changes_sql import (
    ACCEPTED_SQL,
    KEY_SQL,
    MESSAGE_RECENCY_SQL,
    MESSAGES_SQL,
    RECORD_SQL,
    SNAPSHOT_SQL,
    UPLOADED_RECORDS_SQL,
    WITH_NEWEST_TIME_SQL,
    first_violation_sql,
    record_sql,
)
from beltline.plans.history_sql import CURRENT_ROWS_SQL
from beltline.records import FIELDS

CURRENT_STATE_SQL = f"""
SELECT {RECORD_SQL} FROM ({ACCEPTED_SQL})
QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY {MESSAGE_RECENCY_SQL}) = 1
"""

BOOTSTRAPPED_STATE_SQL = f"""
SELECT * FROM (
    SELECT * REPLACE (epoch_ms(event_time) AS event_time), 'history' AS origin
    FROM ({CURRENT_ROWS_SQL})
    UNION ALL
    SELECT *, 'stream' FROM ({CURRENT_STATE_SQL}))
QUALIFY row_number() OVER (
    PARTITION BY {KEY_SQL} ORDER BY event_time DESC, game_time_elapsed DESC, origin DESC) = 1
"""

MIRRORED_STATE_SQL = f"""
WITH changes AS MATERIALIZED (
    SELECT *, if(op = 'd', json_extract(payload, '$.before'), new_row) AS image
    FROM ({MESSAGES_SQL}) WHERE op IN ('c', 'r', 'u', 'd'))
SELECT {record_sql("image", FIELDS)}, op FROM changes WHERE ({first_violation_sql("image", FIELDS)}) IS NULL
QUALIFY op <> 'd' AND row_number() OVER (
    PARTITION BY {KEY_SQL}
    ORDER BY changed_ms DESC, server_id DESC, log_file DESC, log_pos DESC, log_row DESC,
             partition_id DESC, msg_offset DESC) = 1
"""

OFFSET_LEDGER_SQL = """
SELECT partition_id, count(*) AS messages, count(*) - count(msg_value) AS tombstones,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset - place) - 1 AS gaps,
       last_offset - first_offset + 1 - messages AS missing_offsets
FROM (SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS place
      FROM change_events)
GROUP BY partition_id
"""

DEDUPLICATED_HISTORY_SQL = f"""
SELECT DISTINCT server_id, log_file, log_pos, log_row, {RECORD_SQL}
FROM ({ACCEPTED_SQL}) WHERE op IN ('c', 'r')
"""

_TIMESTAMPED_INSERTS_SQL = f"""
SELECT * FROM ({ACCEPTED_SQL}) WHERE op IN ('c', 'r') AND event_time BETWEEN 0 AND 253402300799999
"""

PRODUCTION_WINDOWS_SQL = f"""
SELECT make_timestamptz(event_time // 300000 * 300000000) AS window_start,
       unique_game_identifier, product, count(*) AS records, avg(production_actual) AS mean_output,
       max(production_theoretical) AS peak_capacity
FROM ({_TIMESTAMPED_INSERTS_SQL}) GROUP BY ALL
"""

PLAY_SESSIONS_SQL = f"""
WITH silences AS (
    SELECT *, event_time - lag(event_time)
              OVER (PARTITION BY unique_game_identifier ORDER BY event_time) AS silence
    FROM ({_TIMESTAMPED_INSERTS_SQL}) WHERE unique_game_identifier IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (silence > 600000)
              OVER (PARTITION BY unique_game_identifier ORDER BY event_time) AS number
    FROM silences)
SELECT unique_game_identifier, make_timestamptz(min(event_time) * 1000) AS first_time,
       make_timestamptz(max(event_time) * 1000) AS last_time, count(*) AS records,
       min(game_time_elapsed) AS low_tick, max(game_time_elapsed) AS high_tick
FROM numbered GROUP BY unique_game_identifier, number
"""

GAME_TOTALS_SQL = f"""
SELECT unique_game_identifier, count(*) AS record_keys,
       coalesce(sum(production_actual), 0)::BIGINT AS output,
       coalesce(sum(production_theoretical), 0)::BIGINT AS capacity,
       coalesce(sum(consumption_theoretical), 0)::BIGINT AS demand,
       count(*) FILTER (coalesce(consumption_theoretical, 0) > coalesce(production_theoretical, 0))
           AS short_keys
FROM ({CURRENT_STATE_SQL}) GROUP BY ALL
"""

SHORTAGE_ALERTS_SQL = f"""
WITH taken AS (
    SELECT *, {WITH_NEWEST_TIME_SQL} FROM ({ACCEPTED_SQL})
    WHERE event_time IS NOT NULL AND production_actual IS NOT NULL AND production_theoretical > 0
    QUALIFY newest_time IS NULL OR event_time > newest_time)
SELECT {KEY_SQL}, event_time,
       CASE WHEN production_actual::BIGINT * 4 < production_theoretical THEN 'raised'
            WHEN production_actual::BIGINT * 2 >= production_theoretical THEN 'cleared'
       END AS transition,
       production_actual, production_theoretical
FROM taken WHERE transition IS NOT NULL
QUALIFY transition <> lag(transition, 1, 'cleared') OVER (
    PARTITION BY {KEY_SQL} ORDER BY event_time)
"""

BASELINE_DROPS_SQL = f"""
SELECT partition_id, msg_offset, {KEY_SQL}, production_actual, baseline
FROM ({ACCEPTED_SQL})
JOIN (SELECT {KEY_SQL}, median(production_actual) AS baseline FROM metric_history
      GROUP BY ALL HAVING count(production_actual) >= 5) USING ({KEY_SQL})
WHERE production_actual < baseline / 2
"""

_VALID_RECORDS_SQL = f"""
SELECT * FROM ({UPLOADED_RECORDS_SQL}) WHERE is_valid AND unique_game_identifier IS NOT NULL
"""

EXPORT_STATE_SQL = f"""
SELECT {SNAPSHOT_SQL}, export_id FROM ({_VALID_RECORDS_SQL})
QUALIFY 1 = rank() OVER (
        PARTITION BY unique_game_identifier ORDER BY uploaded_at DESC, export_id DESC)
    AND record_pos = max(record_pos) OVER (PARTITION BY export_id, {KEY_SQL})
"""

EXPORT_LATENCY_SQL = f"""
SELECT export_id, u.unique_game_identifier, u.game_time_elapsed, count(msg_time) AS messages,
       min(epoch_us(msg_time) - epoch_us(uploaded_at)) // 1000 AS latency_ms
FROM (SELECT DISTINCT export_id, unique_game_identifier, game_time_elapsed, uploaded_at
      FROM ({_VALID_RECORDS_SQL})) u
LEFT JOIN (SELECT * FROM ({ACCEPTED_SQL}) WHERE op = 'c') m
    ON m.unique_game_identifier = u.unique_game_identifier
   AND m.game_time_elapsed = u.game_time_elapsed
   AND msg_time BETWEEN uploaded_at AND uploaded_at + INTERVAL 1 HOUR
GROUP BY ALL
"""

CAPTURE_THROTTLE_SQL = """
WITH RECURSIVE arrivals AS (
    SELECT game_id, tick, captured_at,
           row_number() OVER (PARTITION BY game_id ORDER BY captured_at, tick) AS place
    FROM game_states),
kept AS (
    SELECT DISTINCT game_id, 0::BIGINT AS tick, 0::BIGINT AS place, 0::BIGINT AS kept_no
    FROM arrivals
    UNION ALL
    SELECT k.game_id, arg_min(a.tick, a.place), min(a.place), min(kept_no) + 1
    FROM kept k
    JOIN arrivals a ON a.game_id = k.game_id AND a.place > k.place AND a.tick >= k.tick + 1800
    GROUP BY k.game_id)
SELECT game_id, tick, captured_at, kept_no FROM kept JOIN arrivals USING (game_id, tick, place)
"""

FAMILY_CAPACITY_SQL = f"""
SELECT game_id, tick, family, count(DISTINCT (planet_id, slot)) AS live_machines,
       count(direction) AS flows,
       {rate_sum_sql("produce")} AS capacity, {rate_sum_sql("consume")} AS demand
FROM ({live_machines_sql()}) LEFT JOIN ({MACHINE_FLOWS_SQL}) USING (game_id, tick, planet_id, family, slot)
GROUP BY ALL
"""
