"""Tests that incremental runs scale with the new input and match a full recompute."""

from collections import defaultdict

import pytest

from beltline.capacity.export import SnapshotExport
from beltline.chain import run_chain
from beltline.changes.daily_loads import ChangeFeed, DailyUpsert
from beltline.changes.envelopes import encode_change_events
from beltline.plans import capacity_sql
from beltline.records import GAME_COL, TICK_COL
from beltline.sources.documents import read_snapshot_json
from beltline.sources.tables import SCHEMAS, stream_parquet
from beltline.sources.topics import FolderTopic
from beltline.streaming.alerts import ShortageAlerts
from beltline.streaming.archives import DeduplicatedHistory, offset_ledger
from beltline.streaming.captures import CaptureThrottle, FamilyCapacity
from beltline.streaming.dashboards import GameTotals, PlaySessions, ProductionWindows
from beltline.streaming.exports import ExportLatency, union_snapshot_observations
from tests.builders import (
    assembler,
    timestamp_at,
    catalogs,
    envelope,
    game_state,
    history_row,
    machine,
    message,
    planet,
    record,
    upload,
)
from tests.support import (
    assert_same_rows,
    data_files,
    track_row_counts,
    to_sorted_tuples,
)

NUM_GAMES = 2000


def starved_record(game_id: int, **values: object) -> dict:
    return record(
        unique_game_identifier=str(game_id), production_theoretical=9, **values
    )


@pytest.mark.parametrize(
    "job_type",
    [DeduplicatedHistory, ProductionWindows, PlaySessions, GameTotals, ShortageAlerts],
)
def test_incremental_batch_reads_and_writes_only_new_messages(
    spark, destination, feed, job_type
):
    job = job_type(destination)
    initial_batch = [message(n, envelope(starved_record(n))) for n in range(NUM_GAMES)]
    job.catch_up(feed.add("change_events", initial_batch))
    overrides = {"event_time": 2 * 10**12, "production_actual": 9}
    new_batch = [
        message(NUM_GAMES + n, envelope(starved_record(n, **overrides)))
        for n in range(50)
    ]
    with track_row_counts(spark) as row_counts:
        result = job.catch_up(feed.add("change_events", new_batch))
    assert row_counts == {"read": 50, "written": 50}
    assert result.count() >= NUM_GAMES


def test_incremental_batch_reads_and_writes_only_new_captures(spark, destination, feed):
    job = CaptureThrottle(destination)
    job.catch_up(
        feed.add("game_states", [game_state(game_id=str(n)) for n in range(NUM_GAMES)])
    )
    new_batch = [
        game_state(game_id=str(n), tick=3600, captured_at=timestamp_at(hours=1))
        for n in range(50)
    ]
    with track_row_counts(spark) as row_counts:
        job.catch_up(feed.add("game_states", new_batch))
    assert row_counts == {"read": 50, "written": 50}


def test_export_latency_reads_only_observations_in_message_time_range(
    spark, destination, feed
):
    def run_batch(uploads, messages):
        streams = feed.add("snapshot_exports", uploads), feed.add(
            "change_events", messages
        )
        return ExportLatency(destination).catch_up(
            union_snapshot_observations(*streams)
        )

    run_batch(
        [
            upload(n, [starved_record(n)], timestamp_at(hours=12 * (n > 0)))
            for n in range(NUM_GAMES)
        ],
        [],
    )
    with track_row_counts(spark) as row_counts:
        result = run_batch(
            [], [message(0, envelope(starved_record(0)), timestamp_at(hours=1))]
        )
    assert row_counts.total() < 50
    assert to_sorted_tuples(result.filter("messages > 0")) == [
        (0, "0", 1, 1, 3_600_000)
    ]


def test_single_machine_batch_avoids_full_scan_of_lookup_tables(
    spark, world_of, destination, feed
):
    ticks = range(60_000)
    veins = [
        planet(tick=tick) | {"vein_id": 0, "product_id": 5, "amount": 1}
        for tick in ticks
    ]
    world = world_of(
        veins=veins, game_states=[game_state(tick=t) for t in ticks], **catalogs()
    )
    job = FamilyCapacity(destination, world.tables, shards=2)
    miner = machine(
        "miner", miner_type="Oil", vein_count=0, mining_period=6, speed=10_000
    )
    with track_row_counts(spark) as row_counts:
        result = job.catch_up(feed.add("machines", [miner]))
    assert row_counts["read"] < 4000 and row_counts["written"] == 1
    assert to_sorted_tuples(result) == [("007", 1800, "miner", 1, 1, 240, 0)]


def test_pipeline_runs_incrementally_and_retracts_results_invalidated_by_late_data(
    spark, world_of, destination, feed
):
    rows_by_table = defaultdict(list)
    export = SnapshotExport(destination.child("exports"))

    def build_capture(game_id, tick, *products):
        key = {"game_id": game_id, "tick": tick}
        machines = [assembler(item, [1], [item], **key) for item in products]
        return {
            "game_states": [game_state(**key)],
            "planets": [planet(**key)],
            "machines": machines,
        }

    def run_pipeline(*batches):
        for name, rows in (table for batch in batches for table in batch.items()):
            feed.add(name, rows)
            rows_by_table[name] += rows
        state = run_chain(feed.tables, destination)
        export.publish_current()
        return state

    items = {
        "item_catalog": [{"item_id": item, "item_name": str(item)} for item in range(9)]
    }
    initial_captures = (
        build_capture("a", 3000, 2),
        build_capture("b", 3000, 3),
        build_capture("c", 3000, 4),
    )
    run_pipeline(dict.fromkeys(SCHEMAS, []) | catalogs() | items, *initial_captures)
    initial_files = data_files(export.archive.path)
    with track_row_counts(spark) as row_counts:
        run_pipeline()
    assert row_counts["written"] == 0

    run_pipeline(build_capture("a", 9000, 5))
    assert initial_files < data_files(export.archive.path)
    assert export.archive.read().filter("run > 1").count() == 1

    # Late-arriving data: one machine, and two captures that cause the next ones to be throttled.
    late_machine = {"machines": build_capture("a", 3000, 6)["machines"]}
    state = run_pipeline(
        late_machine, build_capture("b", 2000, 7), build_capture("c", 2000)
    )
    full_dataset = world_of(**rows_by_table)
    assert_same_rows(
        state, full_dataset.sql(capacity_sql.MACHINES_TO_CURRENT_STATE_SQL)
    )
    totals = full_dataset.sql(capacity_sql.SNAPSHOT_EXPORT_TOTALS_SQL)
    assert_same_rows(export.read().drop("document"), totals)
    current_keys = (
        read_snapshot_json(spark, export.current_folder)
        .select(GAME_COL, TICK_COL)
        .distinct()
    )
    assert_same_rows(current_keys, [("a", 9000), ("b", 2000)])


def test_publish_distinguishes_source_duplicates_from_resends_without_offset_gaps(
    spark, world_of, destination, tmp_path
):
    history = world_of(metric_history=[history_row()] * 3).tables["metric_history"]
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(3):
        topic.publish(encode_change_events(history).repartition(2))
    stream = stream_parquet(spark, topic.path, SCHEMAS["change_events"])
    assert DeduplicatedHistory(destination).catch_up(stream).count() == 3
    ledger = offset_ledger(topic.read(spark))
    assert to_sorted_tuples(
        ledger.selectExpr("sum(messages)", "sum(missing_offsets)")
    ) == [(9, 0)]


def build_messages(world_of, *events):
    """Build a change events DataFrame from (day, product, event_time) tuples."""
    rows = [
        message(
            event_time,
            envelope(record(Product=product, event_time=event_time)),
            timestamp_at(days=day),
        )
        for day, product, event_time in events
    ]
    return world_of(change_events=rows).tables["change_events"]


def test_daily_upsert_keeps_all_keys_and_counts_same_day_batches_once(
    world_of, destination
):
    job = DailyUpsert(destination)
    job.apply(build_messages(world_of, (0, "A", 5), (0, "B", 5)))
    job.apply(build_messages(world_of, (0, "A", 4), (0, "B", 6), (0, "C", 1)))
    result = job.read().select("product", "event_time", "writes")
    assert to_sorted_tuples(result) == [("A", 5, 1), ("B", 6, 1), ("C", 1, 1)]


def test_change_feed_merges_same_day_batches_and_rejects_changes_to_past_days(
    world_of, destination
):
    change_feed = ChangeFeed(destination)
    first_day = timestamp_at().date()
    initial_events = (0, "A", 1), (1, "A", 2), (1, "B", 1)
    change_feed.apply(build_messages(world_of, *initial_events))
    change_feed.apply(
        build_messages(world_of, *initial_events, (1, "A", 3), (1, "B", 2))
    )
    assert_same_rows(
        change_feed.changes_after(first_day).select(
            "change_type", "product", "event_time"
        ),
        [("update_before", "A", 1), ("update_after", "A", 3), ("insert", "B", 2)],
    )
    assert to_sorted_tuples(
        change_feed.state_as_of(first_day).select("product", "event_time")
    ) == [("A", 1)]
    with pytest.raises(ValueError, match="would alter"):
        change_feed.apply(build_messages(world_of, (0, "C", 1)))
