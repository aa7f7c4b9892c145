"""DuckDB reference SQL for the model-independent parts of the queries in ``learning``."""

from beltline.plans.history_sql import READINGS_SQL, SERIES_SQL, SERIES_WINDOW_SQL

_TRAIN_CUTOFF_SQL = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"

# Products per planet and whether each was produced before the training cutoff (null if unknown).
PRODUCTS_MADE_SQL = f"""
SELECT unique_game_identifier, planet, product, min(event_time) < {_TRAIN_CUTOFF_SQL} AS before_cut
FROM metric_history
WHERE unique_game_identifier IS NOT NULL AND producers > 0 AND product <> 'invalid' GROUP BY ALL
"""

COLOCATED_PRODUCTS_SQL = f"""
WITH made AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS planets,
           count(DISTINCT (unique_game_identifier, planet)) OVER () AS everywhere
    FROM ({PRODUCTS_MADE_SQL}))
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together,
       a.planets AS planets_a, b.planets AS planets_b,
       count(*) * a.everywhere / (a.planets * b.planets) AS lift
FROM made a JOIN made b USING (unique_game_identifier, planet) WHERE a.product < b.product
GROUP BY a.product, b.product, a.planets, b.planets, a.everywhere HAVING together >= 3
"""

# Holdout readings for the utilization forecast, excluding the predictions.
FORECAST_CASES_SQL = f"""
SELECT {SERIES_SQL}, game_time_elapsed,
       least(greatest(production_actual / production_theoretical, 0), 1) AS actual,
       lag(actual) OVER series AS previous
FROM ({READINGS_SQL})
WHERE loaded_at IS NOT NULL AND production_actual IS NOT NULL AND production_theoretical > 0
{SERIES_WINDOW_SQL}
QUALIFY previous IS NOT NULL AND loaded_at >= {_TRAIN_CUTOFF_SQL}
"""

# Holdout readings for the stall risk model, excluding the risk scores.
STALL_CASES_SQL = f"""
SELECT {SERIES_SQL}, game_time_elapsed, production_actual = 0 AS stalled
FROM ({READINGS_SQL})
WHERE loaded_at IS NOT NULL AND production_actual IS NOT NULL AND production_theoretical > 0
{SERIES_WINDOW_SQL}
QUALIFY lag(production_actual) OVER series > 0 AND loaded_at >= {_TRAIN_CUTOFF_SQL}
"""
