"""Queries over the metric history: current state, time series, table maintenance and sketches."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beltline.history import retention, series, sketches, state
from beltline.history.loading import HISTORY_DDL, append_history
from beltline.records import GAME_COL
from beltline.sources.lake import Destination, compute_shard_id, write_partitioned
from beltline.sources.tables import TableFolder

SECOND_LOAD_START = datetime(2025, 3, 11, tzinfo=UTC)
COMPACTION_CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)


def _read_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)["metric_history"]


def history_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the current state in batch as the most recently loaded row per record key."""
    return state.get_current_state(_read_metric_history(spark, folder))


def record_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find record keys shared by distinct entities, which cause upserts to overwrite valid data."""
    return state.find_record_key_collisions(_read_metric_history(spark, folder))


def supply_deficits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's top five products by supply deficit, summed across its planets."""
    return state.supply_deficits(history_latest_per_key(spark, folder))


def utilization_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up capacity utilization by planet, star and game, with a grand total."""
    return state.utilization_rollup(history_latest_per_key(spark, folder))


def product_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's top ten games by current output, with their share of the total."""
    return state.product_leaderboard(history_latest_per_key(spark, folder))


def transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transfer rates from planets with a surplus to planets with a deficit."""
    return state.transfer_plan(history_latest_per_key(spark, folder))


def stale_state_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find state rows for production lines that a game no longer reports.

    Upserts never delete, so dismantled lines would otherwise be counted indefinitely.
    """
    return state.find_stale_rows(_read_metric_history(spark, folder))


def daily_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each game's daily state totals from the history."""
    return state.daily_state_totals(_read_metric_history(spark, folder))


def history_partitioned_table(
    spark: SparkSession, folder: str, second_load_start: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Write the history partitioned by game in two loads, then summarize it via the catalog."""
    history_df = _read_metric_history(spark, folder)
    destination = Destination.scratch(spark, "history_by_game")
    table = destination.table(HISTORY_DDL, GAME_COL)
    in_first_load = (col("event_time") < lit(second_load_start)).eqNullSafe(True)
    append_history(history_df.filter(in_first_load), table)
    append_history(history_df.filter(~in_first_load), table)
    return state.game_inventory(destination.read())


def history_compaction(
    spark: SparkSession, folder: str, downsample_cutoff: datetime = COMPACTION_CUTOFF
) -> DataFrame:
    """Write a deduplicated history with old rows downsampled to one per key and hour.

    The source is not modified, and ``stands_for`` preserves the original row counts.
    """
    compacted_df = retention.compact(
        _read_metric_history(spark, folder), downsample_cutoff
    )
    return write_partitioned(
        compacted_df, Destination.scratch(spark, "compacted"), GAME_COL
    ).read()


def capacity_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of installed capacity as an SCD Type 2 table with validity intervals.

    Most snapshots match the previous one, so the table is far smaller and supports as-of queries.
    """
    versions_df = retention.capacity_versions(_read_metric_history(spark, folder))
    sharded_df = versions_df.withColumn("shard", compute_shard_id(GAME_COL))
    table = write_partitioned(
        sharded_df, Destination.scratch(spark, "capacity_versions"), "shard"
    )
    return table.read().drop("shard")


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count production lines added, dropped and resized between a game's consecutive snapshots."""
    return series.snapshot_changes(_read_metric_history(spark, folder))


def stall_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find stall periods: three or more consecutive readings with capacity but zero output."""
    return series.find_stall_periods(_read_metric_history(spark, folder))


def cumulative_output(spark: SparkSession, folder: str) -> DataFrame:
    """Integrate each line's production, consumption and capacity rates over game time."""
    return series.cumulative_output(_read_metric_history(spark, folder))


def moving_production(spark: SparkSession, folder: str) -> DataFrame:
    """Add a five-minute rolling mean and maximum to each reading to smooth rates for charting."""
    return series.moving_production(_read_metric_history(spark, folder))


def capacity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit hourly capacity and demand slopes per line; faster demand growth predicts a shortage."""
    return series.capacity_trend(_read_metric_history(spark, folder))


def production_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect output spikes and dips using each line's median and median absolute deviation."""
    return series.detect_production_anomalies(_read_metric_history(spark, folder))


def clock_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Find snapshots with a lower tick than the previously loaded one, e.g. after a save reload."""
    return series.find_out_of_order_snapshots(_read_metric_history(spark, folder))


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct games and record keys per day and trailing seven days using sketches."""
    return sketches.active_counts(_read_metric_history(spark, folder))


def approx_utilization_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lower, median and upper utilization quantiles per product using a sketch."""
    return sketches.utilization_quantiles(_read_metric_history(spark, folder))
