"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from beltline.records import STATE_KEY
from beltline.sources.lake import Destination
from beltline.sources.tables import TableFolder
from beltline.sources.topics import FolderTopic
from beltline.streaming.alerts import (
    BaselineDrops,
    ShortageAlerts,
    compute_output_baselines,
)
from beltline.streaming.archives import DeduplicatedHistory, RawArchive, offset_ledger
from beltline.streaming.captures import CaptureThrottle, FamilyCapacity
from beltline.streaming.current_state import (
    CurrentState,
    MirroredState,
    ingest_current_state,
)
from beltline.streaming.dashboards import GameTotals, PlaySessions, ProductionWindows
from beltline.streaming.exports import (
    ExportLatency,
    ExportState,
    union_snapshot_observations,
)
from beltline.streaming.sample_table import SampleTable, get_most_complete_message


def _stream_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).stream("change_events")


def cdc_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic from the earliest offsets and read the current-state table via the catalog.

    The latest record per key is kept regardless of arrival order.
    """
    topic = FolderTopic(TableFolder(spark, folder).path("change_events"))
    destination = Destination.scratch(spark, "current_state")
    ingest_current_state(
        topic, destination, starting_offsets="earliest"
    ).awaitTermination()
    return destination.read()


def cdc_sample_driven_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build a current-state table with an inferred schema and return one row per key and field.

    The schema comes from the most complete message, so fields added upstream are also stored.
    """
    sample = get_most_complete_message(TableFolder(spark, folder)["change_events"])
    if sample is None:
        columns = (*STATE_KEY, "field_name", "data_type", "field_value")
        return spark.createDataFrame(
            [], ", ".join(f"{name} string" for name in columns)
        )
    job = SampleTable(Destination.scratch(spark, "sample_table"), sample)
    job.catch_up(_stream_change_events(spark, folder))
    return job.cells()


def state_bootstrap_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Recover a lost state table: bulk load the history dump, then catch up from the stream."""
    job = CurrentState(Destination.scratch(spark, "rebuilt_state"))
    job.bootstrap(TableFolder(spark, folder)["metric_history"])
    job.start(_stream_change_events(spark, folder)).awaitTermination()
    return job.read_with_origin()


def cdc_merge_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate the source table by merging CDC inserts, updates and deletes."""
    job = MirroredState(Destination.scratch(spark, "mirrored_state"))
    return job.catch_up(_stream_change_events(spark, folder))


def stream_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive raw messages before topic retention expires and summarize offsets per partition."""
    job = RawArchive(Destination.scratch(spark, "raw_archive"))
    return offset_ledger(job.catch_up(_stream_change_events(spark, folder))).drop(
        "topic"
    )


def stream_dedup_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history from insert events, deduplicating redelivered messages."""
    job = DeduplicatedHistory(Destination.scratch(spark, "streamed_history"))
    return job.catch_up(_stream_change_events(spark, folder))


def stream_production_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean output and peak capacity per five-minute window, updating on late data."""
    job = ProductionWindows(Destination.scratch(spark, "production_windows"))
    return job.catch_up(_stream_change_events(spark, folder))


def stream_play_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each game's activity using a ten-minute inactivity gap."""
    job = PlaySessions(Destination.scratch(spark, "play_sessions"))
    return job.catch_up(_stream_change_events(spark, folder))


def stream_game_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one row of running totals per game, using only the latest record for each key."""
    job = GameTotals(Destination.scratch(spark, "game_totals"))
    return job.catch_up(_stream_change_events(spark, folder))


def stream_shortage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise alerts below 25 percent utilization and clear them at 50 percent or above.

    This hysteresis prevents alerts from flapping when a line fluctuates around either threshold.
    """
    job = ShortageAlerts(Destination.scratch(spark, "shortage_alerts"))
    return job.catch_up(_stream_change_events(spark, folder))


def stream_baseline_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Detect incoming records whose output is below half of their production line's baseline."""
    baselines_df = compute_output_baselines(
        TableFolder(spark, folder)["metric_history"]
    )
    job = BaselineDrops(Destination.scratch(spark, "baseline_drops"), baselines_df)
    return job.catch_up(_stream_change_events(spark, folder))


def stream_export_state(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each game's state with its latest valid upload, so dismantled lines are removed."""
    job = ExportState(Destination.scratch(spark, "export_state"))
    return job.catch_up(TableFolder(spark, folder).stream("snapshot_exports"))


def stream_export_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each snapshot's latency from upload to first CDC event; null if none arrived."""
    uploads_df = TableFolder(spark, folder).stream("snapshot_exports")
    job = ExportLatency(Destination.scratch(spark, "export_latency"))
    return job.catch_up(
        union_snapshot_observations(uploads_df, _stream_change_events(spark, folder))
    )


def stream_capture_throttle(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the export throttle to streaming captures in arrival order rather than tick order."""
    job = CaptureThrottle(Destination.scratch(spark, "kept_captures"))
    return job.catch_up(TableFolder(spark, folder).stream("game_states"))


def stream_capacity_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate machine rows into totals per capture and machine family."""
    tables = TableFolder(spark, folder)
    job = FamilyCapacity(Destination.scratch(spark, "family_capacity"), tables)
    return job.catch_up(tables.stream("machines"))
