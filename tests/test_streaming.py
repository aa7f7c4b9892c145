"""Streaming jobs produce the same output regardless of batching, restarts and replays."""

import json
from pathlib import Path
from random import Random

import pytest

from beltline.changes.daily_loads import DailyUpsert
from beltline.changes.json_paths import infer_json_type
from beltline.changes.uploads import validate_uploads
from beltline.operators.validation import filter_rejected
from beltline.plans import changes_sql, streams, streams_sql
from beltline.plans.changes_sql import KEY_SQL
from beltline.records import GAME_COL, RECORD_KEY_COL
from beltline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    with_topic,
)
from beltline.streaming.alerts import (
    BaselineDrops,
    ShortageAlerts,
    compute_output_baselines,
)
from beltline.streaming.archives import DeduplicatedHistory, RawArchive, offset_ledger
from beltline.streaming.captures import CaptureHashes, CaptureThrottle, FamilyCapacity
from beltline.streaming.current_state import (
    CountedState,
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
from beltline.streaming.sample_table import SampleTable
from tests.builders import (
    START,
    START_MS,
    catalogs,
    envelope,
    machine,
    message,
    record,
    upload,
)
from tests.support import assert_same_rows, data_files, to_sorted_tuples, write_rows

ARRIVAL_ORDER = "msg_time, partition_id, msg_offset"


def split_into_thirds(world, table, order_by=None):
    """Split the table's rows into three batches, by ``order_by`` if given, otherwise randomly."""
    rows = world.rows(f"FROM {table} ORDER BY {order_by or 'ALL'}")
    if order_by is None:
        Random(1).shuffle(rows)
    size = len(rows) // 3 + 1
    return [rows[start : start + size][::-1] for start in range(0, len(rows), size)]


def delete_last_commit(destination):
    """Delete the latest checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = Path(destination.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restarts(make_job, destination, feed, table, batches):
    """Start a new job for each batch, forcing the final run to replay the previous batch."""
    for run_number, batch in enumerate(batches, 1):
        if run_number == len(batches):
            delete_last_commit(destination)
        job = make_job(destination)
        job.catch_up(feed.add(table, batch))
    return job


@pytest.mark.parametrize(
    ("job_type", "table", "order", "statement"),
    [
        (MirroredState, "change_events", None, streams_sql.MIRRORED_STATE_SQL),
        (
            RawArchive,
            "change_events",
            None,
            "SELECT *, NULL AS topic FROM change_events",
        ),
        (
            DeduplicatedHistory,
            "change_events",
            None,
            streams_sql.DEDUPLICATED_HISTORY_SQL,
        ),
        (ProductionWindows, "change_events", None, streams_sql.PRODUCTION_WINDOWS_SQL),
        (PlaySessions, "change_events", None, streams_sql.PLAY_SESSIONS_SQL),
        (GameTotals, "change_events", None, streams_sql.GAME_TOTALS_SQL),
        (
            ShortageAlerts,
            "change_events",
            ARRIVAL_ORDER,
            streams_sql.SHORTAGE_ALERTS_SQL,
        ),
        (
            CaptureThrottle,
            "game_states",
            "captured_at, tick",
            streams_sql.CAPTURE_THROTTLE_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_survives_restarts(
    awkward, destination, feed, job_type, table, order, statement
):
    job = run_with_restarts(
        job_type, destination, feed, table, split_into_thirds(awkward, table, order)
    )
    assert_same_rows(job.read(), awkward.sql(statement))


def test_current_state_accepts_or_quarantines_every_message_once(
    awkward, destination, feed
):
    batches = split_into_thirds(awkward, "change_events")
    job = run_with_restarts(CurrentState, destination, feed, "change_events", batches)
    assert_same_rows(job.read(), awkward.sql(streams_sql.CURRENT_STATE_SQL))
    quarantined_df = job.quarantine.read().drop("topic", "msg_time")
    assert_same_rows(quarantined_df, awkward.sql(changes_sql.QUARANTINE_SQL))


def test_counted_state_counts_every_message_once(awkward, destination, feed):
    batches = split_into_thirds(awkward, "change_events")
    job = run_with_restarts(CountedState, destination, feed, "change_events", batches)
    counts_sql = (
        f"SELECT {KEY_SQL}, count(*) FROM ({changes_sql.ACCEPTED_SQL}) GROUP BY ALL"
    )
    state_df = job.read().select(
        "unique_game_identifier", "product_planet_elapsed", "messages"
    )
    assert_same_rows(state_df, awkward.sql(counts_sql))


def test_baseline_drops_survive_restarts(awkward, destination, feed):
    def make_job(target):
        return BaselineDrops(
            target, compute_output_baselines(awkward.tables["metric_history"])
        )

    batches = split_into_thirds(awkward, "change_events")
    job = run_with_restarts(make_job, destination, feed, "change_events", batches)
    assert_same_rows(job.read(), awkward.sql(streams_sql.BASELINE_DROPS_SQL))


def test_family_capacity_deduplicates_machines_across_batches(
    awkward, destination, feed
):
    def make_job(target):
        return FamilyCapacity(target, awkward.tables)

    job = run_with_restarts(
        make_job, destination, feed, "machines", split_into_thirds(awkward, "machines")
    )
    assert_same_rows(job.read(), awkward.sql(streams_sql.FAMILY_CAPACITY_SQL))


def test_family_capacity_tracks_machines_in_bitmap(
    world_of, destination, feed, monkeypatch
):
    monkeypatch.setattr(FamilyCapacity, "SMALL_BATCH_ROWS", 10)
    monkeypatch.setattr(CaptureHashes, "MAX_LISTED", 1)
    job = FamilyCapacity(destination, world_of(**catalogs()).tables)
    for slots in [*range(1, 101), 63], range(60, 192):
        silos = [machine("silo", slot, tick=tick) for slot in slots for tick in (1, 2)]
        result_df = job.catch_up(feed.add("machines", silos))
    assert to_sorted_tuples(result_df) == [
        ("007", tick, "silo", 191, 191, 0, 0) for tick in (1, 2)
    ]
    assert to_sorted_tuples(
        job.additions.table.read().selectExpr("sum(size(counted))")
    ) == [(8,)]
    assert not (Path(destination.checkpoint) / "state").exists()


def test_export_state_survives_restarts_and_quarantines_once(
    awkward, destination, feed
):
    batches = split_into_thirds(awkward, "snapshot_exports")
    job = run_with_restarts(ExportState, destination, feed, "snapshot_exports", batches)
    assert_same_rows(job.read(), awkward.sql(streams_sql.EXPORT_STATE_SQL))
    quarantined_df = job.quarantine.read()
    expected_df = filter_rejected(validate_uploads(awkward.tables["snapshot_exports"]))
    assert_same_rows(quarantined_df, expected_df.select(quarantined_df.columns))


def test_stale_upload_does_not_rewrite_data_files(destination, feed):
    job = ExportState(destination)
    job.catch_up(feed.add("snapshot_exports", [upload(2, [record()])]))
    files_before = data_files(job.table.path)
    job.catch_up(feed.add("snapshot_exports", [upload(1, [record(Product="Old")])]))
    assert data_files(job.table.path) == files_before


def test_export_latency_is_independent_of_stream_interleaving(
    awkward, destination, feed
):
    uploads = split_into_thirds(awkward, "snapshot_exports")
    messages = split_into_thirds(awkward, "change_events")
    runs = [
        (uploads[0], messages[0]),
        ([], messages[1]),
        (uploads[1] + uploads[2], messages[2]),
    ]
    for run_number, (new_uploads, new_messages) in enumerate(runs, 1):
        if run_number == len(runs):
            delete_last_commit(destination)
        sources = feed.add("snapshot_exports", new_uploads), feed.add(
            "change_events", new_messages
        )
        latencies_df = ExportLatency(destination).catch_up(
            union_snapshot_observations(*sources)
        )
    assert_same_rows(latencies_df, awkward.sql(streams_sql.EXPORT_LATENCY_SQL))


def test_late_record_merges_two_sessions(destination, feed):
    def build_messages(*minutes):
        return [
            message(m, envelope(record(event_time=START_MS + m * 60_000)))
            for m in minutes
        ]

    job = PlaySessions(destination)
    assert job.catch_up(feed.add("change_events", build_messages(0, 20))).count() == 2
    sessions_df = job.catch_up(feed.add("change_events", build_messages(10)))
    assert to_sorted_tuples(sessions_df.select("records")) == [(3,)]


def test_job_rejects_changed_shard_count(destination):
    GameTotals(destination, shards=4)
    with pytest.raises(ValueError, match="shards=4, not 16"):
        GameTotals(destination)


def test_daily_upsert_is_idempotent(awkward, destination):
    for _ in range(2):
        job = DailyUpsert(destination)
        job.apply(awkward.tables["change_events"])
    assert_same_rows(job.read(), awkward.sql(changes_sql.DAILY_UPSERT_SQL))


@pytest.mark.parametrize(
    "backlog", [[], ["old 1", "old 2"]], ids=["empty topic", "live topic"]
)
def test_starting_at_latest_skips_the_backlog_only_once(
    spark, destination, tmp_path, backlog
):
    topic = FolderTopic(str(tmp_path / "topic [1]"), files_per_batch=1)
    Path(topic.path).mkdir()
    offsets = iter(range(100))
    for products in (backlog, ["new 1"], ["new 2", "new 3"]):
        for name in products:
            event = message(next(offsets), envelope(record(Product=name)))
            write_rows(Path(topic.path) / f"{name}.parquet", "change_events", [event])
        ingest_current_state(topic, destination, "latest").awaitTermination()
    products_df = spark.sql(f"SELECT product FROM {destination.name}")
    assert to_sorted_tuples(products_df) == [("new 1",), ("new 2",), ("new 3",)]


def test_running_query_is_named_and_ingests_new_files(destination, feed):
    job = CurrentState(destination)
    stream = feed.add("change_events", [message(1, envelope(record()))])
    query = job.start(stream, every="100 milliseconds")
    try:
        query.processAllAvailable()
        files_before = data_files(job.table.path)
        feed.add(
            "change_events",
            [message(2, envelope(record(unique_game_identifier="008")))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.name == destination.name
    assert job.read().count() == 2
    assert files_before < data_files(job.table.path)


def test_kafka_subscription_and_columns(spark, awkward):
    assert KafkaTopic("a:9092,b:9092", "metrics", 500).reader_options("latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "metrics",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    ddl = """
        key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp
    """
    kafka_df = spark.createDataFrame([(None, b"{}", "metrics", 3, 9, START)], ddl)
    assert (
        from_kafka_records(kafka_df).dtypes
        == with_topic(awkward.tables["change_events"]).dtypes
    )


def test_same_offset_in_different_topics_is_not_deduplicated(destination, feed):
    state = CurrentState(destination)
    archive = RawArchive(destination.child("raw"))
    for topic in ("a", "b"):
        stream = feed.add("change_events", [message(5, None)]).selectExpr(
            "*", f"'{topic}' topic"
        )
        state.catch_up(stream)
        ledger_df = offset_ledger(archive.catch_up(stream))
    assert to_sorted_tuples(state.quarantine.read().select("topic")) == [("a",), ("b",)]
    assert to_sorted_tuples(ledger_df.select("topic", "messages")) == [
        ("a", 1),
        ("b", 1),
    ]


def test_sql_query_excludes_deleted_rows_and_internal_columns(spark, destination, feed):
    active = record(unique_game_identifier="")
    deleted = record(Product="Gone")
    changes = [envelope(active), envelope(deleted), envelope(None, "d", before=deleted)]
    stream = feed.add("change_events", [message(*args) for args in enumerate(changes)])
    MirroredState(destination).catch_up(stream)
    assert to_sorted_tuples(spark.sql(f"SELECT * FROM {destination.name}")) == [
        (*active.values(), "c")
    ]


def test_sample_table_infers_new_field_types_and_resumes(spark, destination, feed):
    extras = {
        "load": 0.5,
        "on": True,
        "tags": [1],
        "at": {"x": 1},
        "a `b`.c": None,
        "STAR": 1,
    }
    sample = envelope(record() | extras).decode()
    drifted = {
        "load": 2,
        "on": "yes",
        "tags": {},
        "at": {"y": 2},
        "a `b`.c": [1],
        "STAR": 1.0,
        "z": 0,
    }
    for offset, image in enumerate(
        [record(event_time=5) | drifted, record(event_time=4) | extras]
    ):
        job = SampleTable(destination, sample)
        job.catch_up(feed.add("change_events", [message(offset, envelope(image))]))
    columns, dtypes = zip(*spark.sql(f"SELECT * FROM {destination.name}").dtypes)
    assert columns == (*record(), "load", "on", "tags", "at", "a `b`.c", "STAR_")
    assert dtypes[13:] == (
        "double",
        "boolean",
        "variant",
        "variant",
        "string",
        "bigint",
    )
    cells = {row.field_name: row.field_value for row in job.cells().collect()}
    assert [cells[name] for name in extras] == [
        "2.0",
        None,
        None,
        '{"y":2}',
        "[1]",
        None,
    ]
    with pytest.raises(ValueError, match="was made with columns"):
        SampleTable(destination, envelope(record()).decode())


def test_sample_query_infers_schema_from_message_with_most_non_null_fields(world):
    accepted_sql = f"""
        SELECT a.*, msg_value FROM ({changes_sql.ACCEPTED_SQL}) a
        JOIN change_events USING (partition_id, msg_offset)
    """

    def parse_after_image(row):
        return json.loads(row["msg_value"])["payload"]["after"]

    latest_first = world.rows(f"FROM ({accepted_sql}) ORDER BY ({ARRIVAL_ORDER}) DESC")
    sample = max(
        map(parse_after_image, latest_first),
        key=lambda image: sum(v is not None for v in image.values()),
    )
    oldest_first = world.rows(
        f"FROM ({accepted_sql}) ORDER BY {changes_sql.MESSAGE_RECENCY_SQL}"
    )[::-1]
    latest_by_key = {
        (row[GAME_COL], row[RECORD_KEY_COL]): parse_after_image(row)
        for row in oldest_first
    }

    cells = to_sorted_tuples(world.run(streams.cdc_sample_driven_table))
    assert_same_rows(
        [cell[:3] for cell in cells],
        [(*key, n) for key in latest_by_key for n in sample],
    )
    for game, key, name, dtype, text in cells:
        expected = latest_by_key[game, key].get(name)
        assert dtype == (infer_json_type(sample[name]) or "string")
        if dtype == "string" or dtype == infer_json_type(expected):
            assert (
                text
                if expected is None or isinstance(expected, str)
                else json.loads(text)
            ) == expected
