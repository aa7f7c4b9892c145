"""Tests for the physical plan properties that determine query scalability."""

import re
from collections import ChainMap, Counter

import pytest
from pyspark.sql.functions import broadcast

from beltline.capacity import captures, flows, snapshots
from beltline.capacity.export import build_snapshot_documents
from beltline.operators import sequences, skew
from beltline.plans import capacity, capacity_sql, changes, history, learning, supply
from beltline.session import REQUIRE_ALL_CLUSTER_KEYS_CONF
from tests.support import assert_same_rows, temporary_setting


@pytest.fixture
def plan_of(awkward, capsys):
    def explain(query):
        awkward.run(query).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        capacity.production_snapshot,
        capacity.machine_churn,
        changes.decode_envelopes,
        changes.export_upload_audit,
        history.daily_state_totals,
        history.transfer_plan,
    ],
)
def test_core_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, query
):
    slow_operators = "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition"
    assert not re.search(slow_operators, plan_of(query))


@pytest.mark.parametrize(
    "query",
    [learning.colocated_products, learning.similar_planets, supply.research_backlog],
)
def test_pairwise_queries_avoid_cross_joins(plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query))


def test_sampling_processes_games_in_parallel_blocks(plan_of):
    plan = plan_of(capacity.capture_sampling)
    assert re.search(r"keys \[2\]: \[key#\d+, block#", plan)
    assert plan.count(") Scan parquet") == 2 and "game_states" not in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition|collect_list", plan)


def test_snapshot_has_bounded_scan_and_shuffle_counts(plan_of):
    plan = plan_of(capacity.production_snapshot)
    scans = Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))
    min_scans = Counter(
        ("veins", "entities", "item_stats", "item_catalog", "techs", "bonus_table")
    )
    assert min_scans <= scans <= min_scans + Counter(machines=5)
    assert plan.count("hashpartitioning(") <= 9


def test_family_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(capacity.launcher_flows)
    assert "In(family, [ejector,silo])" in re.search("PushedFilters: .*", plan).group()
    assert "requires" not in re.search("ReadSchema: .*", plan).group()


def test_decoding_parses_json_once_without_shuffle(plan_of):
    plan = plan_of(changes.after_images)
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_latest_per_key_applies_window_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(history.history_latest_per_key)
    )


def shuffles_without_broadcasts(world, plan_of):
    with temporary_setting(world.spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(capacity.production_snapshot)
        snapshot_df = world.run(capacity.production_snapshot)
        assert_same_rows(snapshot_df, world.sql(capacity_sql.PRODUCTION_SNAPSHOT_SQL))
    return re.findall(r"hashpartitioning\((.*)\)", plan)


def test_snapshot_reuses_capture_partitioning(awkward, plan_of):
    assert not any(
        "vein_id" in keys for keys in shuffles_without_broadcasts(awkward, plan_of)
    )


def test_skewed_capture_is_partitioned_by_finer_keys(awkward, plan_of, monkeypatch):
    monkeypatch.setattr(captures, "even_task_count", lambda *_: None)
    assert any(
        "vein_id" in keys for keys in shuffles_without_broadcasts(awkward, plan_of)
    )


def test_churn_shuffle_partitions_scale_with_machine_count(
    awkward, plan_of, monkeypatch
):
    monkeypatch.setattr(sequences, "ENTRIES_PER_TASK", 10)
    (num_tasks,) = re.findall(
        r"hashpartitioning\(.*slot#\w+, (\d+)\)", plan_of(capacity.machine_churn)
    )
    assert (
        10 * int(num_tasks)
        >= 2 * captures.live_machines(awkward.tables["machines"]).count()
    )


@pytest.fixture
def large_tables(awkward):
    """Simulate large tables: use Spark's default co-partitioning and broadcast only catalogs."""
    catalogs = "techs", "bonus_table", "item_catalog"
    broadcast_tables = {name: broadcast(awkward.tables[name]) for name in catalogs}
    with (
        temporary_setting(awkward.spark, REQUIRE_ALL_CLUSTER_KEYS_CONF, "true"),
        temporary_setting(awkward.spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield ChainMap(broadcast_tables, awkward.tables)


def shuffles_within_captures(df, capsys):
    df.explain("formatted")
    return re.findall(r"hashpartitioning\(.*planet_id.*\)", capsys.readouterr().out)


def test_rollup_shuffles_only_by_capture_in_any_session(awkward, large_tables, capsys):
    tables = captures.repartition_by_capture(large_tables)
    rollup_df = snapshots.rollup_capacity(flows.machine_flows(tables))
    assert shuffles_within_captures(rollup_df, capsys) == []
    assert_same_rows(rollup_df, awkward.sql(capacity_sql.CAPACITY_ROLLUP_SQL))


def test_snapshot_shuffles_only_by_capture_in_any_session(
    awkward, large_tables, capsys
):
    snapshot_df = snapshots.production_snapshot(large_tables)
    assert shuffles_within_captures(snapshot_df, capsys) == []
    assert_same_rows(snapshot_df, awkward.sql(capacity_sql.PRODUCTION_SNAPSHOT_SQL))


def test_constraint_validation_needs_no_extra_shuffle(awkward, large_tables, capsys):
    violations_df = snapshots.find_constraint_violations(
        snapshots.production_snapshot(large_tables)
    )
    assert shuffles_within_captures(violations_df, capsys) == []
    assert_same_rows(violations_df, awkward.sql(capacity_sql.UNLOADABLE_RECORDS_SQL))


def test_snapshot_documents_reuse_capture_partitioning(large_tables, capsys):
    captures_df = captures.build_lookup(
        large_tables["game_states"], captures.CAPTURE_KEY
    )
    documents_df = build_snapshot_documents(
        captures_df, snapshots.production_snapshot(large_tables, captures_df)
    )
    assert shuffles_within_captures(documents_df, capsys) == []


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_selected_captures_are_shuffled_once(
    awkward, large_tables, capsys, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(captures, "MAX_BROADCAST_ROWS", broadcast_rows)
    selected_df = (
        large_tables["machines"].select(captures.CAPTURE_KEY).where("tick > 1800")
    )
    snapshot_df = snapshots.production_snapshot(large_tables, selected_df)
    snapshot_df.explain("formatted")
    assert "SortMergeJoin LeftSemi" not in capsys.readouterr().out
    assert shuffles_within_captures(snapshot_df, capsys) == []
    expected_sql = (
        f"FROM ({capacity_sql.PRODUCTION_SNAPSHOT_SQL}) WHERE game_time_elapsed > 1800"
    )
    assert awkward.rows(expected_sql)
    assert_same_rows(snapshot_df, awkward.sql(expected_sql))


def test_selected_captures_stay_copartitioned_with_many_shuffle_partitions(
    spark, large_tables, capsys, monkeypatch
):
    monkeypatch.setattr(captures, "MAX_BROADCAST_ROWS", 0)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    with temporary_setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)):
        snapshot_df = snapshots.production_snapshot(
            large_tables, large_tables["game_states"]
        )
        assert shuffles_within_captures(snapshot_df, capsys) == []


def test_scan_tasks_scale_with_machine_count(awkward, monkeypatch):
    spark = awkward.spark
    scan_task_counts = []
    original_materialize = captures.materialize

    def materialize_spy(df):
        scan_task_counts.append(
            awkward.tables["machines"].select("slot").rdd.getNumPartitions()
        )
        return original_materialize(df)

    monkeypatch.setattr(captures, "materialize", materialize_spy)
    monkeypatch.setattr(skew, "ROWS_PER_SCAN", awkward.tables["machines"].count() // 40)
    with (
        temporary_setting(spark, "spark.sql.files.openCostInBytes", "0"),
        temporary_setting(spark, "spark.sql.files.minPartitionNum", "2"),
    ):
        violations_df = awkward.run(capacity.unloadable_records)
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"
    assert min(scan_task_counts) >= 40
    assert not any("machines" in path for path in violations_df.inputFiles())
    assert_same_rows(violations_df, awkward.sql(capacity_sql.UNLOADABLE_RECORDS_SQL))


@pytest.mark.parametrize("kept", ["true", "false"], ids=["all machines", "no machines"])
def test_precomputed_capture_sizes_yield_same_task_counts(awkward, monkeypatch, kept):
    machines_df = awkward.tables["machines"].where(kept)
    tables = ChainMap({"machines": machines_df}, awkward.tables)
    sizes_df = captures.count_rows_per_capture(machines_df)
    monkeypatch.setattr(skew, "ROWS_PER_SCAN", 10)
    monkeypatch.setattr(captures, "MACHINES_PER_TASK", 10)
    monkeypatch.setattr(captures, "dealt_by_capture", lambda _, tasks, names: tasks)

    def get_scan_task_count(*args):
        with skew.bounded_scans(*args):
            return awkward.spark.conf.get("spark.sql.files.minPartitionNum", None)

    def get_shuffle_task_count(*args):
        selected_df = tables["game_states"].where("tick > 1800")
        return captures.filter_and_repartition_by_capture(
            tables, selected_df, ["machines"], *args
        )

    assert get_scan_task_count(sizes_df, "machine_rows") == get_scan_task_count(
        machines_df
    )
    assert get_shuffle_task_count(sizes_df) == get_shuffle_task_count()
