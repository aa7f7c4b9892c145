"""Tests that export, load and publish steps are lossless and idempotent."""

import json
from pathlib import Path

from pyspark.sql.functions import col, lit, unix_millis

from beltline.capacity.export import SnapshotExport
from beltline.chain import run_chain
from beltline.changes.envelopes import parse_accepted_changes, encode_change_events
from beltline.history.loading import HistoryLoad, append_history
from beltline.operators.validation import enforce_contract
from beltline.plans import capacity_sql, changes, changes_sql
from beltline.records import FIELDS, GAME_COL, RECORD_COLUMNS, SNAPSHOT_FIELDS, TICK_COL
from beltline.sources.documents import read_snapshot_json, write_snapshot_json
from beltline.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic
from beltline.streaming import current_state, job
from tests.builders import (
    START,
    assembler,
    timestamp_at,
    catalogs,
    envelope,
    game_state,
    history_row,
    message,
    planet,
    record,
    upload,
)
from tests.support import (
    assert_same_rows,
    data_files,
    collect_dicts,
    track_row_counts,
    stage_totals,
    temporary_setting,
    to_sorted_tuples,
)


def test_snapshots_round_trip_through_json_documents(spark, world, destination):
    export = SnapshotExport(destination)
    export.archive_snapshots(world.tables)
    export.publish_current()
    totals = world.sql(capacity_sql.SNAPSHOT_EXPORT_TOTALS_SQL)
    assert_same_rows(export.read().drop("document"), totals)

    snapshot = world.rows(capacity_sql.PRODUCTION_SNAPSHOT_SQL)
    latest_rows = []
    for row in collect_dicts(export.read()):
        elements = json.loads(row["document"])
        capture_key = row["game_id"], row["tick"]
        expected = [
            tuple(r.values())
            for r in snapshot
            if (r[GAME_COL], r[TICK_COL]) == capture_key
        ]
        assert all(
            list(e) == [field.json_name for field in SNAPSHOT_FIELDS] for e in elements
        )
        assert_same_rows([tuple(element.values()) for element in elements], expected)
        latest_rows += expected if row["is_latest"] else []
    assert_same_rows(read_snapshot_json(spark, export.current_folder), latest_rows)


def test_new_document_overwrites_only_its_object_key(spark, tmp_path):
    def write_documents(**products):
        bodies = [
            (key, json.dumps([record(Product=name)])) for key, name in products.items()
        ]
        write_snapshot_json(
            spark.createDataFrame(bodies, "object_key string, body string"), folder
        )

    folder = str(tmp_path / "current")
    write_documents(a="first", b="other")
    write_documents(a="second")
    assert len(list(Path(folder).rglob("*.txt"))) == 2
    assert to_sorted_tuples(read_snapshot_json(spark, folder).select("product")) == [
        ("other",),
        ("second",),
    ]


def test_pipeline_is_idempotent_at_every_stage(spark, awkward, destination):
    def count_rows_per_stage():
        stages = ("exports", "history", "history_rejects")
        tables = (f"{destination.name}_{stage}" for stage in stages)
        topic_df = FolderTopic(f"{destination.folder}/topic").read(spark)
        return [df.count() for df in (*map(spark.table, tables), topic_df)]

    run_chain(awkward.tables, destination)
    initial_counts = count_rows_per_stage()
    state = run_chain(awkward.tables, destination)
    assert count_rows_per_stage() == initial_counts and all(initial_counts)
    assert_same_rows(state, awkward.sql(capacity_sql.MACHINES_TO_CURRENT_STATE_SQL))


def test_load_appends_each_upload_once_without_rewriting_files(awkward, destination):
    uploads = awkward.tables["snapshot_exports"]
    files = set()
    for batch in (uploads.filter("export_id < 20"), uploads):
        loader = HistoryLoad(destination)
        loader.start_from(awkward.tables["metric_history"])
        loader.load(batch)
        assert files < (files := data_files(loader.table.path))
    assert_same_rows(loader.read(), awkward.sql(changes_sql.LOADED_HISTORY_SQL))


def test_load_quarantines_invalid_bodies_and_records_with_reason(world_of, destination):
    bodies = [[record(), record(Planet=None), record(producers=1.5)], None, "[{", []]
    world = world_of(
        snapshot_exports=[upload(n, body) for n, body in enumerate(bodies)]
    )
    loader = HistoryLoad(destination)
    loader.load(world.tables["snapshot_exports"])
    assert loader.read().count() == 1
    assert_same_rows(
        loader.quarantine.read().select(
            "export_id", "record_pos", "reason", "field_name"
        ),
        [
            (0, 1, "missing_value", "Planet"),
            (0, 2, "bad_number", "producers"),
            (1, None, "missing", None),
            (2, None, "malformed", None),
        ],
    )


def test_append_truncates_event_time_to_seconds_and_keeps_duplicates(
    world_of, destination
):
    history = world_of(metric_history=[history_row()] * 2).tables["metric_history"]
    loader = HistoryLoad(destination)
    append_history(
        history.drop("event_time"), loader.table, lit(timestamp_at(milliseconds=999))
    )
    assert [row["event_time"] for row in collect_dicts(loader.read())] == [START, START]


def test_published_payloads_match_history_rows(world):
    published = world.run(changes.history_publish_changes)
    assert_same_rows(
        published.drop("message"), world.sql(changes_sql.PUBLISHED_RECORDS_SQL)
    )
    for row in collect_dicts(published):
        event = json.loads(row["message"])
        assert list(event) == ["schema", "payload"]
        assert (event["payload"]["op"], event["payload"]["before"]) == ("c", None)
        assert event["payload"]["after"] == {
            field.json_name: row[field.column] for field in FIELDS
        }


def test_ingestion_accepts_exactly_the_valid_published_rows(spark, awkward, tmp_path):
    history = awkward.tables["metric_history"]
    topic = FolderTopic(str(tmp_path / "topic"))
    for predicate in ("game_time_elapsed <= 0", "game_time_elapsed > 0"):
        topic.publish(encode_change_events(history.filter(predicate)))
    messages = topic.read(spark)
    assert messages.select(MESSAGE_ID_COLUMNS).distinct().count() == history.count()
    valid_df = enforce_contract(history).filter("reason IS NULL")
    assert_same_rows(
        parse_accepted_changes(messages).select(RECORD_COLUMNS),
        valid_df.withColumn("event_time", unix_millis("event_time")).select(
            RECORD_COLUMNS
        ),
    )


def test_uploads_grouped_by_day_are_loaded_without_a_shuffle(
    spark, world_of, destination
):
    documents = [
        upload(day, [record(), record(Product="Belt")], timestamp_at(days=day))
        for day in (1, 2)
    ]
    uploads = world_of(snapshot_exports=documents).tables["snapshot_exports"]
    loader = HistoryLoad(destination)
    with stage_totals(spark, shuffled="shuffleWriteRecords") as metrics:
        loader.load(uploads, by_day=True)
    # The only shuffled row comes from counting the validated records.
    assert metrics["shuffled"] == 1
    loader.load(uploads, by_day=True)
    assert loader.read().count() == 4


def test_merge_caches_all_rejects_but_no_superseded_messages(
    feed, destination, monkeypatch
):
    cached_counts = []

    def count_and_cache(df):
        cached_counts.append(df.count())
        return job.cached(df)

    monkeypatch.setattr(current_state, "cached", count_and_cache)
    versions = [
        message(tick, envelope(record(game_time_elapsed=tick))) for tick in range(200)
    ]
    # Synthetic data: newer records for the same key that fail validation, including one duplicate.
    invalid = envelope(record(game_time_elapsed=999, Star="x" * 41))
    rejects = [message(offset, invalid) for offset in (200, 201, 201)]
    state = current_state.CurrentState(destination)
    result = state.catch_up(feed.add("change_events", versions + rejects))
    assert cached_counts == [4]
    assert to_sorted_tuples(result.select(TICK_COL)) == [(199,)]
    assert to_sorted_tuples(state.quarantine.read().select("msg_offset")) == [
        (200,),
        (201,),
        (201,),
    ]


def test_partition_discovery_runs_once_with_few_tasks(spark, destination):
    num_games = 10 * spark.sparkContext.defaultParallelism
    table = destination.table("id bigint, game bigint", "game")
    table.append(spark.range(num_games).withColumn("game", col("id")))
    with (
        temporary_setting(
            spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "1"
        ),
        stage_totals(spark, tasks="numCompleteTasks") as metrics,
    ):
        table.list_files()
        assert destination.read().count() == num_games
    assert metrics["tasks"] < num_games


def test_list_files_reads_no_rows(spark, destination):
    table = destination.table("id bigint, game bigint", "game")
    table.append(spark.range(3).withColumn("game", col("id")))
    with track_row_counts(spark) as row_counts:
        table.list_files()
    assert row_counts["read"] == 0


def test_initial_export_counts_machines_once(spark, world_of, destination):
    assemblers = [assembler(slot, [1], [2]) for slot in range(1, 2001)]
    edge_cases = [
        assemblers[0],
        assembler(1, [1], [2], game_id=None),
        assembler(1, [1], [2], tick=None),
    ]
    states = [game_state(), game_state(tick=3600)]
    world = world_of(
        machines=assemblers + edge_cases,
        game_states=states,
        planets=[planet()],
        **catalogs(),
    )
    export = SnapshotExport(destination)
    with track_row_counts(spark) as row_counts:
        export.archive_snapshots(world.tables)
    # One scan counts the machines and one finds the recipes. Scans for other families skip the file.
    assert row_counts["read"] // len(assemblers) == 2
    totals = export.read().select("tick", "records", "capacity")
    assert to_sorted_tuples(totals) == [(1800, 2, 60 * len(assemblers)), (3600, 0, 0)]
