"""Compare every SQL-expressible query with its reference SQL, executed in DuckDB."""

import pytest

from beltline.plans import (
    capacity,
    capacity_sql,
    changes,
    changes_sql,
    history,
    history_sql,
    learning,
    learning_sql,
    streams,
    streams_sql,
    supply,
    supply_sql,
)
from tests.support import assert_same_rows, assert_same_types

STATEMENTS = {
    capacity.tier_tech_ranking: capacity_sql.TIER_TECH_RANKING_SQL,
    capacity.capture_bonuses: capacity_sql.CAPTURE_BONUSES_SQL,
    capacity.miner_products: capacity_sql.MINER_PRODUCTS_SQL,
    capacity.miner_flows: capacity_sql.MINER_FLOWS_SQL,
    capacity.assembler_flows: capacity_sql.ASSEMBLER_FLOWS_SQL,
    capacity.lab_matrix_flows: capacity_sql.LAB_MATRIX_FLOWS_SQL,
    capacity.lab_research_flows: capacity_sql.LAB_RESEARCH_FLOWS_SQL,
    capacity.collector_flows: capacity_sql.COLLECTOR_FLOWS_SQL,
    capacity.fractionator_flows: capacity_sql.FRACTIONATOR_FLOWS_SQL,
    capacity.launcher_flows: capacity_sql.LAUNCHER_FLOWS_SQL,
    capacity.power_flows: capacity_sql.POWER_FLOWS_SQL,
    capacity.machine_flows: capacity_sql.MACHINE_FLOWS_SQL,
    capacity.capacity_rollup: capacity_sql.CAPACITY_ROLLUP_SQL,
    capacity.production_snapshot: capacity_sql.PRODUCTION_SNAPSHOT_SQL,
    capacity.capture_sampling: capacity_sql.CAPTURE_SAMPLING_SQL,
    capacity.machines_to_current_state: capacity_sql.MACHINES_TO_CURRENT_STATE_SQL,
    capacity.pool_occupancy: capacity_sql.POOL_OCCUPANCY_SQL,
    capacity.unreported_actuals: capacity_sql.UNREPORTED_ACTUALS_SQL,
    capacity.unloadable_records: capacity_sql.UNLOADABLE_RECORDS_SQL,
    capacity.belt_cap_losses: capacity_sql.BELT_CAP_LOSSES_SQL,
    capacity.bonus_upgrade_gain: capacity_sql.BONUS_UPGRADE_GAIN_SQL,
    capacity.machine_churn: capacity_sql.MACHINE_CHURN_SQL,
    capacity.vein_depletion: capacity_sql.VEIN_DEPLETION_SQL,
    capacity.tech_unlock_times: capacity_sql.TECH_UNLOCK_TIMES_SQL,
    capacity.capture_integrity_audit: capacity_sql.CAPTURE_INTEGRITY_AUDIT_SQL,
    capacity.approx_heavy_games: capacity_sql.HEAVY_GAMES_SQL,
    changes.decode_envelopes: changes_sql.ENVELOPE_SUMMARIES_SQL,
    changes.after_images: changes_sql.AFTER_IMAGES_SQL,
    changes.cdc_quarantine: changes_sql.QUARANTINE_SQL,
    changes.cdc_schema_drift: changes_sql.SCHEMA_DRIFT_SQL,
    changes.cdc_late_records: changes_sql.LATE_RECORDS_SQL,
    changes.history_stream_reconciliation: changes_sql.RECONCILIATION_SQL,
    changes.batch_upsert_incoming_wins: changes_sql.DAILY_UPSERT_SQL,
    changes.state_change_feed: changes_sql.STATE_CHANGES_SQL,
    changes.latest_export_fetch: changes_sql.CURRENT_EXPORT_RECORDS_SQL,
    changes.export_upload_audit: changes_sql.UPLOAD_AUDIT_SQL,
    changes.export_load_history: changes_sql.LOADED_HISTORY_SQL,
    history.history_latest_per_key: history_sql.CURRENT_ROWS_SQL,
    history.record_key_collisions: history_sql.RECORD_KEY_COLLISIONS_SQL,
    history.supply_deficits: history_sql.SUPPLY_DEFICITS_SQL,
    history.utilization_rollup: history_sql.UTILIZATION_ROLLUP_SQL,
    history.product_leaderboard: history_sql.PRODUCT_LEADERBOARD_SQL,
    history.transfer_plan: history_sql.TRANSFER_PLAN_SQL,
    history.stale_state_rows: history_sql.STALE_ROWS_SQL,
    history.daily_state_totals: history_sql.DAILY_STATE_TOTALS_SQL,
    history.history_partitioned_table: history_sql.GAME_INVENTORY_SQL,
    history.history_compaction: history_sql.COMPACTED_HISTORY_SQL,
    history.capacity_versions: history_sql.CAPACITY_VERSIONS_SQL,
    history.snapshot_changes: history_sql.SNAPSHOT_CHANGES_SQL,
    history.stall_spells: history_sql.STALL_SPELLS_SQL,
    history.cumulative_output: history_sql.CUMULATIVE_OUTPUT_SQL,
    history.moving_production: history_sql.MOVING_PRODUCTION_SQL,
    history.capacity_trend: history_sql.CAPACITY_TREND_SQL,
    history.production_anomalies: history_sql.PRODUCTION_ANOMALIES_SQL,
    history.clock_rewinds: history_sql.CLOCK_REWINDS_SQL,
    streams.cdc_current_state: streams_sql.CURRENT_STATE_SQL,
    streams.state_bootstrap_catch_up: streams_sql.BOOTSTRAPPED_STATE_SQL,
    streams.cdc_merge_with_deletes: streams_sql.MIRRORED_STATE_SQL,
    streams.stream_raw_archive: streams_sql.OFFSET_LEDGER_SQL,
    streams.stream_dedup_history: streams_sql.DEDUPLICATED_HISTORY_SQL,
    streams.stream_production_windows: streams_sql.PRODUCTION_WINDOWS_SQL,
    streams.stream_play_sessions: streams_sql.PLAY_SESSIONS_SQL,
    streams.stream_game_totals: streams_sql.GAME_TOTALS_SQL,
    streams.stream_shortage_alerts: streams_sql.SHORTAGE_ALERTS_SQL,
    streams.stream_baseline_drops: streams_sql.BASELINE_DROPS_SQL,
    streams.stream_export_state: streams_sql.EXPORT_STATE_SQL,
    streams.stream_export_latency: streams_sql.EXPORT_LATENCY_SQL,
    streams.stream_capture_throttle: streams_sql.CAPTURE_THROTTLE_SQL,
    streams.stream_capacity_by_family: streams_sql.FAMILY_CAPACITY_SQL,
    supply.research_backlog: supply_sql.RESEARCH_BACKLOG_SQL,
    supply.shortage_impact: supply_sql.SHORTAGE_IMPACT_SQL,
    supply.recipe_loops: supply_sql.RECIPE_LOOPS_SQL,
    supply.mining_fields: supply_sql.MINING_FIELDS_SQL,
    learning.colocated_products: learning_sql.COLOCATED_PRODUCTS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(world, query):
    actual = world.run(query)
    expected = world.sql(STATEMENTS[query])
    assert_same_types(actual, expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", STATEMENTS)
def test_reference_sql_returns_rows_on_edge_case_data(awkward, query):
    assert awkward.sql(STATEMENTS[query]).num_rows > 0
