"""Test query boundary conditions against hand-computed results and exact column types."""

import pytest
from pyspark.sql.types import StructType

from beltline.learning import profiles
from beltline.plans import capacity, changes, history, learning, streams
from tests.builders import (
    timestamp_at,
    envelope,
    game_state,
    history_row,
    machine,
    message,
    record,
    upload,
)
from tests.support import assert_same_rows


def assert_result(result_df, ddl, expected_rows):
    schema = StructType.fromDDL(ddl)
    assert (
        result_df.select(schema.names).schema.toNullable().simpleString()
        == schema.simpleString()
    )
    assert_same_rows(result_df.select(schema.names), expected_rows)


def build_messages(*values):
    return [message(offset, value) for offset, value in enumerate(values)]


def test_any_change_closes_version_including_nulls_and_reverts(world_of):
    producers = [(0, 1, 2), (1, 1, 2), (2, 1, None), (3, 1, 9), (3, 2, 2)]
    rows = [
        history_row(timestamp_at(days=5 * n), game_time_elapsed=t, producers=p)
        for n, t, p in producers
    ]
    assert_result(
        world_of(metric_history=[*rows, history_row(None)]).run(
            history.capacity_versions
        ),
        "version_no int, valid_to timestamp, producers int, observations bigint",
        [
            (1, timestamp_at(days=10), 2, 2),
            (2, timestamp_at(days=15), None, 1),
            (3, None, 2, 1),
        ],
    )


def test_days_end_at_utc_midnight_and_missing_days_are_forward_filled(world_of):
    rows = [
        history_row(timestamp_at(days=1, seconds=-1), production_actual=10),
        history_row(timestamp_at(days=1), Product="Rod", production_actual=None),
        history_row(timestamp_at(days=3), production_actual=7),
    ]
    totals = [(1, 1, 10), (2, 1, 10), (2, 0, 10), (2, 1, 7)]
    assert_result(
        world_of(metric_history=rows).run(history.daily_state_totals),
        "state_day date, record_keys bigint, updated_keys bigint, output bigint",
        [
            (timestamp_at(days=day).date(), *metrics)
            for day, metrics in enumerate(totals)
        ],
    )


def test_key_is_stale_if_never_observed_at_latest_tick(world_of):
    observations = [
        ("Fresh", 9, 50),
        ("Earlier", 1, 50),
        ("Earlier", 2, 80),
        ("Gone", 2, 80),
    ]
    rows = [
        history_row(timestamp_at(seconds=s), Product=name, game_time_elapsed=t)
        for name, s, t in observations
    ]
    assert_result(
        world_of(metric_history=rows).run(history.stale_state_rows),
        "product_planet_elapsed string, last_tick bigint, latest_tick bigint, seconds_behind long",
        [("Gone-Home-007", 80, 50, 7)],
    )


def test_anomaly_requires_five_samples_and_deviation_above_threshold(world_of):
    series = {"Steady": [100] * 5 + [105, 106, 95, 94], "Short": [1, 1, 1, 999, None]}
    rows = [
        history_row(Product=name, game_time_elapsed=tick, production_actual=output)
        for name, outputs in series.items()
        for tick, output in enumerate(outputs)
    ]
    assert_result(
        world_of(metric_history=rows).run(history.production_anomalies),
        "production_actual int, median_output double, spread double, kind string",
        [(106, 100.0, 0.0, "spike"), (94, 100.0, 0.0, "dip")],
    )


def test_churn_counts_freed_and_missing_slots_and_treats_null_recipe_as_zero(world_of):
    before = [machine("lab", slot, recipe_id=0) for slot in (1, 2, 3, 4)]
    changed = [(1, 1, None), (2, 2, 5), (3, 0, 5), (5, 5, 5)]
    after = [
        machine("lab", n, tick=1801, machine_id=machine_id, recipe_id=r)
        for n, machine_id, r in changed
    ]
    assert_result(
        world_of(machines=before + after * 2).run(capacity.machine_churn),
        "tick bigint, previous_tick bigint, built bigint, removed bigint, retooled bigint",
        [(1801, 1800, 1, 2, 1)],
    )


def test_alert_is_raised_below_25_percent_and_cleared_at_50_percent(world_of):
    readings = [(1, 25), (2, 24), (2, 99), (1, 99), (3, 49), (4, 50), (2**62 + 1, 0)]
    records = (
        record(event_time=time, production_actual=output, production_theoretical=100)
        for time, output in readings
    )
    assert_result(
        world_of(change_events=build_messages(*map(envelope, records))).run(
            streams.stream_shortage_alerts
        ),
        "event_time bigint, transition string, production_actual int",
        [(2, "raised", 24), (4, "cleared", 50), (2**62 + 1, "raised", 0)],
    )


def test_latency_includes_messages_at_both_bounds_of_one_hour_window(world_of):
    times = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(hours=1),
        timestamp_at(hours=1, microseconds=1),
    ]
    messages = [message(n, envelope(record()), time) for n, time in enumerate(times)]
    uploads = [
        upload(n, [record()], timestamp_at(microseconds=n))
        for n in (0, 1, 3_600_000_002)
    ]
    dataset = world_of(change_events=messages, snapshot_exports=uploads)
    assert_result(
        dataset.run(streams.stream_export_latency),
        "export_id bigint, messages bigint, latency_ms bigint",
        [(0, 2, 0), (1, 2, 3_599_999), (3_600_000_002, 0, None)],
    )


def test_cdc_deletes_are_ordered_by_log_position_not_arrival(world_of):
    def build_change_event(op, product, row_index):
        image = record(Product=product)
        source = {"ts_ms": 1, "file": "f", "pos": 4, "row": row_index}
        return envelope(None if op == "d" else image, op, before=image, source=source)

    change_log = [
        ("d", "Dead", 1),
        ("c", "Dead", 0),
        ("u", "Back", 0),
        ("d", "Back", None),
    ]
    dataset = world_of(
        change_events=build_messages(
            *(build_change_event(*entry) for entry in change_log)
        )
    )
    assert_result(
        dataset.run(streams.cdc_merge_with_deletes),
        "product string, op string",
        [("Back", "u")],
    )


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
def test_schema_inference_uses_all_messages_and_deduplicates_paths(world_of, step):
    values = [b'{"x":[]}', b'{"x":[null]}', b'{"a.b":1,"a":{"b":"s"}}'][::step]
    assert_result(
        world_of(change_events=build_messages(*values)).run(
            changes.envelope_schema_inference
        ),
        "field_path string, data_type string",
        [("x", "array"), ("x[]", "string"), ("a", "struct"), ("a.b", "string")],
    )


def test_tech_ranking_handles_deep_dense_dependency_graph(world_of):
    techs = [
        {"tech_id": n, "tech_name": "增产剂", "pre_techs": [*range(n)]}
        for n in range(60)
    ]
    assert_result(
        world_of(techs=techs).run(capacity.tier_tech_ranking),
        "tier_rank int, tech_id bigint, depth int, bonus_index bigint",
        [(1, 59, 59, 4), (2, 58, 58, 2), (3, 57, 57, 1)],
    )


def test_skipped_captures_are_counted_across_large_tick_gaps(world_of):
    ticks = [-(10**9), -5, 1799, 1800, 3599, 2**63 - 2, 2**63 - 1]
    assert_result(
        world_of(game_states=[game_state(tick=t) for t in ticks]).run(
            capacity.capture_sampling
        ),
        "tick bigint, gap bigint, skipped bigint",
        [(1800, 1800, 3), (2**63 - 2, 2**63 - 1802, 1)],
    )


def test_models_raise_when_max_products_is_exceeded(world_of, monkeypatch):
    monkeypatch.setattr(profiles, "MAX_PRODUCTS", 1)
    dataset = world_of(metric_history=[history_row(Product=name) for name in "ab"])
    with pytest.raises(ValueError, match="names 2 products"):
        dataset.run(learning.colocated_products)
