"""DuckDB equivalents of the ``supply`` queries that can be expressed in recursive SQL."""

from beltline.plans.capacity_sql import (
    CAPACITY_ROLLUP_SQL,
    UNLOCKED_TECHS_SQL,
    live_machines_sql,
)

CRAFTERS_SQL = live_machines_sql(
    "family = 'assembler' AND recipe_id <> 0 OR family = 'lab' AND matrix_mode"
)

LATEST_MACHINE_CAPTURES_SQL = (
    "SELECT game_id, max(tick) AS tick FROM machines GROUP BY ALL"
)

RECIPE_LINKS_SQL = f"""
SELECT DISTINCT game_id, tick, needed, made
FROM ({CRAFTERS_SQL}), unnest(requires) AS inputs(needed), unnest(products) AS outputs(made)
WHERE needed <> 0 AND made <> 0
"""

RESEARCH_BACKLOG_SQL = f"""
WITH RECURSIVE locked AS (
    SELECT * FROM (
        SELECT * FROM (SELECT game_id, max(tick) AS tick FROM game_states GROUP BY ALL), techs)
    ANTI JOIN ({UNLOCKED_TECHS_SQL}) USING (game_id, tick, tech_id)),
blockers AS (
    SELECT a.game_id, a.tech_id, b.tech_id AS blocker
    FROM locked a JOIN locked b ON a.game_id = b.game_id AND list_contains(a.pre_techs, b.tech_id)),
backlog AS (
    SELECT game_id, tech_id AS goal, tech_id FROM locked
    UNION
    SELECT game_id, goal, blocker FROM backlog JOIN blockers USING (game_id, tech_id))
SELECT game_id, goal AS tech_id, count(*) AS backlog_techs,
       count(*) FILTER (blocked IS NULL) AS ready_techs,
       coalesce(sum(list_sum(item_points)), 0)::BIGINT AS backlog_points
FROM backlog JOIN locked USING (game_id, tech_id)
LEFT JOIN (SELECT DISTINCT game_id, tech_id, true AS blocked FROM blockers) USING (game_id, tech_id)
GROUP BY game_id, goal
"""

SHORTAGE_IMPACT_SQL = f"""
WITH RECURSIVE latest AS ({LATEST_MACHINE_CAPTURES_SQL}),
links AS (
    SELECT *, count(DISTINCT made) OVER (PARTITION BY game_id) AS longest
    FROM ({RECIPE_LINKS_SQL}) JOIN latest USING (game_id, tick)),
shortages AS (
    SELECT game_id, item_id,
           sum(consumption_theoretical - production_theoretical)::BIGINT AS deficit
    FROM ({CAPACITY_ROLLUP_SQL}) JOIN latest USING (game_id, tick) GROUP BY ALL HAVING deficit > 0),
walks AS (
    SELECT game_id, item_id AS short_item_id, item_id AS needed, 0 AS hops, deficit FROM shortages
    UNION
    SELECT game_id, short_item_id, made, hops + 1, deficit
    FROM walks JOIN links USING (game_id, needed) WHERE hops < longest)
SELECT game_id, short_item_id, needed AS affected_item_id, min(hops) AS hops, deficit
FROM walks WHERE needed <> short_item_id GROUP BY ALL
"""

RECIPE_LOOPS_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT game_id, needed, made FROM ({RECIPE_LINKS_SQL})),
paths AS (
    SELECT * FROM links
    UNION
    SELECT p.game_id, p.needed, l.made
    FROM paths p JOIN links l ON l.game_id = p.game_id AND l.needed = p.made)
SELECT there.game_id, there.needed AS item_id, min(there.made) AS loop_id, count(*) AS loop_size
FROM paths there JOIN paths back
    ON back.game_id = there.game_id AND back.needed = there.made AND back.made = there.needed
GROUP BY ALL
"""

MINING_FIELDS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT game_id, tick, planet_id, slot, vein_id
    FROM ({live_machines_sql("family = 'miner'")}), unnest(vein_ids) AS ids(vein_id) WHERE vein_id <> 0),
neighbours AS (
    SELECT DISTINCT game_id, tick, planet_id, a.slot, b.slot AS other
    FROM uses a JOIN uses b USING (game_id, tick, planet_id, vein_id)),
linked AS (
    SELECT * FROM neighbours
    UNION
    SELECT game_id, tick, planet_id, l.slot, n.slot
    FROM linked l JOIN neighbours n USING (game_id, tick, planet_id, other)),
members AS (
    SELECT * FROM uses
    JOIN (SELECT game_id, tick, planet_id, slot, min(other) AS field_id FROM linked GROUP BY ALL)
        USING (game_id, tick, planet_id, slot)
    LEFT JOIN veins USING (game_id, tick, planet_id, vein_id))
SELECT game_id, tick, planet_id, field_id, count(DISTINCT slot) AS miners,
       count(DISTINCT vein_id) AS distinct_veins,
       coalesce(sum(amount) FILTER (mention = 1), 0)::BIGINT AS amount_left
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, tick, planet_id, vein_id) AS mention
      FROM members)
GROUP BY ALL
"""
