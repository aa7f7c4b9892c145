"""Tests for lake table layout, catalog registration and partition-scoped merges."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from beltline.operators.merging import append_new, merge_batch_once, upsert
from beltline.sources import lake, revisions, storage
from beltline.sources.lake import Destination
from tests.support import (
    assert_same_rows,
    data_files,
    frame,
    temporary_setting,
    to_sorted_tuples,
)

DDL = "game string, item string, version int"
KEY = ["game", "item"]
EDGE_CASE_IDS = [
    *(
        "007",
        "7",
        "",
        " ",
        None,
        "null",
        "a/b:c",
        "%41",
        "A",
        "a",
        "é",
        "é",
        "..",
        "a\nb",
    ),
    *("__HIVE_DEFAULT_PARTITION__", "a\x00b", "😀" * 50, "/" * 300, "a*{b}[c]"),
    *("g" * 51, "g" * 250, "g" * 251, "[" * 83, "\\" * 84),
]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, DDL)


def test_edge_case_game_ids_round_trip_after_reregistration(spark, destination, rows):
    input_df = rows(*((game, "x", index) for index, game in enumerate(EDGE_CASE_IDS)))
    table = destination.table(DDL, "game")
    table.append(input_df)
    upsert(input_df, table, KEY, ["version"])
    assert all(
        (Path(table.path) / f"game={game}").is_dir() for game in ("007", "g" * 250)
    )
    assert_same_rows(spark.sql(f"SELECT * FROM {destination.name}"), input_df)

    other_dest = Destination(
        spark, f"other_database.{destination.name}", destination.folder
    )
    assert_same_rows(other_dest.table(DDL, "game").read(), input_df)


def test_new_partitions_are_visible_to_sql_by_name(spark, destination, rows):
    table = destination.table(DDL, "game")
    games_sql = f"SELECT game FROM {destination.name}"
    assert spark.sql(games_sql).isEmpty()
    table.append(rows(("007", "x", 1)))
    assert to_sorted_tuples(spark.sql(games_sql)) == [("007",)]
    table.append(rows(("008", "x", 1)))
    assert to_sorted_tuples(spark.sql(games_sql)) == [("007",), ("008",)]


def test_rejects_conflicting_table_name(spark, destination, rows, tmp_path):
    destination.table(DDL, "game")
    with pytest.raises(ValueError, match="already exists"):
        Destination(spark, destination.name, str(tmp_path / "elsewhere")).table(
            DDL, "game"
        )
    with pytest.raises(ValueError, match="other columns"):
        destination.table("game string, other int", "game")

    foreign_dest = destination.child("foreign")
    rows().write.partitionBy("game").saveAsTable(
        foreign_dest.name, path=f"{foreign_dest.folder}/table"
    )
    with pytest.raises(ValueError, match="already exists"):
        foreign_dest.table(DDL, "game")


def test_table_reopens_from_path_with_special_characters(
    spark, destination, rows, tmp_path
):
    special_dest = Destination(spark, destination.name, str(tmp_path / "it's 100% é"))
    special_dest.table(DDL, "game").append(rows(("g", "x", 1)))
    assert to_sorted_tuples(special_dest.table(DDL, "game").read()) == [("g", "x", 1)]


@pytest.mark.parametrize(("on_conflict", "winner"), [("incoming", 10), ("newest", 20)])
def test_upsert_applies_conflict_policy_to_late_rows(
    destination, rows, on_conflict, winner
):
    table = destination.table(DDL, "game")
    upsert(rows((None, "x", 20), (None, "y", 1)), table, KEY, ["version"], on_conflict)
    upsert(
        rows((None, "x", 10), (None, "x", None)), table, KEY, ["version"], on_conflict
    )
    assert to_sorted_tuples(table.read()) == [(None, "x", winner), (None, "y", 1)]


@pytest.mark.parametrize(
    "listed_partitions", [10, 1], ids=["one scan", "several scans"]
)
def test_upsert_rewrites_only_affected_partitions(
    destination, rows, monkeypatch, listed_partitions
):
    monkeypatch.setattr(lake, "MAX_LISTED_PARTITIONS", listed_partitions)
    table = destination.table(DDL, "game")
    upsert(rows(("a", "x", 1), ("b", "x", 1), (None, "x", 1)), table, KEY, ["version"])
    files_before = data_files(table.path)
    upsert(rows(("b", "y", 2), (None, "y", 2)), table, KEY, ["version"])
    assert {
        Path(name).parent.name for name in files_before & data_files(table.path)
    } == {"game=a"}
    assert table.read().count() == 5


@pytest.mark.parametrize(
    "listed_partitions", [10, 1], ids=["one scan", "several scans"]
)
def test_reads_prune_unrelated_partitions(
    destination, rows, monkeypatch, listed_partitions
):
    monkeypatch.setattr(lake, "MAX_LISTED_PARTITIONS", listed_partitions)
    table = destination.table(DDL, "game")
    table.append(rows(("a", "x", 1), ("b", "x", 1), (None, "x", 1)))
    # Add a corrupt file so that any scan of the game=a partition fails.
    (Path(table.path) / "game=a" / "corrupt.parquet").write_bytes(b"not parquet")
    existing_df = table.rows_beside(rows(("b", "y", 2), ("c", "y", 2), (None, "y", 2)))
    assert_same_rows(existing_df, [("b", "x", 1), (None, "x", 1)])
    assert to_sorted_tuples(destination.read().filter("game = 'b'")) == [("b", "x", 1)]


def test_partitions_are_listed_only_after_a_failed_write(
    destination, rows, monkeypatch
):
    def fail_before_registering(batch_df, overwrite):
        batch_df.write.partitionBy("game").parquet(table.path, "append")
        raise InterruptedError

    table = destination.table(DDL, "game")
    monkeypatch.setattr(table, "_write", fail_before_registering)
    with pytest.raises(InterruptedError):
        table.append(rows(("a", "x", 1)))
    reopened = destination.table(DDL, "game")
    assert reopened.read().isEmpty()
    append_new(rows(("a", "x", 2), ("b", "x", 2)), reopened, KEY)
    assert to_sorted_tuples(reopened.read()) == [("a", "x", 1), ("b", "x", 2)]


def test_revisions_survive_compaction_replays_and_empty_batches(
    destination, rows, monkeypatch
):
    monkeypatch.setattr(revisions, "FAN_IN", 2)
    table = revisions.RevisionTable(destination, DDL, KEY)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        updates = (
            [] if batch_id == 4 else [(None, "hot", batch_id), ("g", str(batch_id), 0)]
        )
        table.record(rows(*updates), batch_id)
    expected = [(None, "hot", 6), *(("g", item, 0) for item in "012356")]
    assert_same_rows(destination.read(), expected)
    assert len(data_files(table.table.path)) <= 5


def test_materialized_results_are_deleted_on_replacement_and_scope_exit(spark):
    with storage.MaterializationScope(spark) as scope:
        first_df = scope.keep(spark.range(3))
        second_df = scope.keep(first_df.filter("id > 0"), replacing=first_df)
        assert (
            not storage.exists(spark, first_df.inputFiles()[0])
            and second_df.count() == 2
        )
    assert not storage.exists(spark, second_df.inputFiles()[0])


def test_upsert_of_empty_batch_is_noop(destination, rows):
    table = destination.table(DDL, "game")
    table.append(rows(("a", "x", 1)))
    files_before = data_files(table.path)
    upsert(rows(), table, KEY, ["version"])
    assert data_files(table.path) == files_before


def test_task_failure_leaves_table_unchanged(destination, rows):
    table = destination.table(DDL, "game")
    table.append(rows(("a", "x", 1)))
    failing_expr = when(col("item") == "y", raise_error("made-up failure")).otherwise(2)
    with pytest.raises(Exception, match="made-up failure"):
        upsert(
            rows(("a", "x", 0), ("a", "y", 0)).withColumn("version", failing_expr),
            table,
            KEY,
        )
    assert to_sorted_tuples(table.read()) == [("a", "x", 1)]


def test_next_writer_recovers_interrupted_partition_overwrite(
    destination, rows, monkeypatch
):
    def fail_after_deleting_files(*_, **__):
        for name in data_files(table.path):
            (Path(table.path) / name).unlink()
        raise InterruptedError

    table = destination.table(DDL, "game")
    table.append(rows(("a", "old", 1)))
    monkeypatch.setattr(table, "_write", fail_after_deleting_files)
    with pytest.raises(InterruptedError):
        upsert(rows(("a", "new", 2)), table, KEY)

    reopened = destination.table(DDL, "game")
    for version in (3, 4):
        upsert(rows(("a", str(version), version)), reopened, KEY)
    assert to_sorted_tuples(reopened.read().select("version")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_completed_overwrite_removes_staging_files(destination, rows):
    table = destination.table(DDL, "game")
    for version in (1, 2):
        upsert(rows(("a", "x", version)), table, KEY)
    assert len(data_files(destination.folder)) == 1


def test_replace_values_preserves_other_values_in_default_partition(destination, rows):
    table = destination.table(DDL, "game")
    table.append(rows(("", "old", 1), (None, "kept", 1), ("a", "old", 1)))
    table.replace_values(rows(("", "new", 2), ("a", "new", 2)))
    assert_same_rows(table.read(), [("", "new", 2), (None, "kept", 1), ("a", "new", 2)])
    table.replace_values(rows(), values=rows(("", None, None), ("a", None, None)))
    assert_same_rows(table.read(), [(None, "kept", 1)])


def test_append_new_matches_null_keys(destination, rows):
    table = destination.table(DDL, "game")
    append_new(rows((None, None, 1)), table, KEY)
    append_new(rows((None, None, 2), (None, "x", 3)), table, KEY)
    assert_same_rows(table.read(), [(None, None, 1), (None, "x", 3)])


def test_partially_applied_batch_is_merged_exactly_once(destination, rows):
    def sum_by_key(df):
        return df.groupBy(KEY).agg(F.sum("version").alias("version"))

    table = destination.table(f"{DDL}, batch_id bigint", "game")
    batch_df = rows(("a", "x", 1), (None, "x", 1))
    merge_batch_once(batch_df, table, 0, sum_by_key)
    merge_batch_once(batch_df.filter("game IS NULL"), table, 1, sum_by_key)
    merge_batch_once(batch_df, table, 1, sum_by_key)
    merge_batch_once(batch_df, table, 0, sum_by_key)
    assert_same_rows(table.read(), [("a", "x", 2, 1), (None, "x", 2, 1)])


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with (
        temporary_setting(
            spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
        ),
        temporary_setting(spark, storage.CHECKPOINT_DIR_CONF, str(tmp_path)),
    ):
        materialized_df = storage.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert data_files(str(tmp_path))
