"""Tests for history reports using small hand-computed examples and invariants."""

import pytest
from pyspark.sql import functions as F

from beltline.history import retention, series, state
from beltline.plans.history import COMPACTION_CUTOFF
from beltline.records import RECORD_COLUMNS, TICK_COL, TICKS_PER_HOUR
from tests.builders import timestamp_at, history_row
from tests.support import assert_same_rows, collect_dicts, to_sorted_tuples


@pytest.fixture
def history_of(world_of):
    return lambda *rows: world_of(metric_history=list(rows)).tables["metric_history"]


def test_current_state_keeps_entire_latest_loaded_row_despite_older_tick(history_of):
    newer_tick = history_row(
        timestamp_at(hours=1), game_time_elapsed=9000, production_actual=5
    )
    later_load = history_row(
        timestamp_at(hours=2), game_time_elapsed=1800, production_actual=None
    )
    assert collect_dicts(
        state.get_current_state(history_of(newer_tick, later_load))
    ) == [later_load]


def test_transfer_plan_matches_largest_surplus_to_largest_shortage_first(history_of):
    balances = {"A": 50, "B": 30, "C": -40, "D": -10, "E": -10, "F": 0}
    rows = [
        history_row(
            Planet=planet, production_theoretical=100 + net, consumption_theoretical=100
        )
        for planet, net in balances.items()
    ]
    plan = state.transfer_plan(history_of(*rows)).select(
        "from_planet", "to_planet", "rate"
    )
    assert to_sorted_tuples(plan) == [("A", "C", 40), ("A", "D", 10), ("B", "E", 10)]


@pytest.mark.parametrize("first_tick", [0, -(2**62), 2**62 + 1])
def test_trend_slopes_are_independent_of_first_tick(history_of, first_tick):
    rows = [
        history_row(
            **{TICK_COL: first_tick + hour * TICKS_PER_HOUR},
            production_theoretical=3 * hour,
        )
        for hour in (0, 1, 2, 25, 60)
    ]
    trend = series.capacity_trend(history_of(*rows)).first()
    assert trend.capacity_slope == pytest.approx(3, abs=1e-9)
    assert trend.demand_slope == 0


def test_null_reading_ends_stall_period(history_of):
    outputs = [0, 0, None, 0, 0, 0, 7, 0, 0, 0]
    rows = [
        history_row(**{TICK_COL: n}, production_actual=output)
        for n, output in enumerate(outputs)
    ]
    stalls = series.find_stall_periods(history_of(*rows)).select(
        "start_tick", "end_tick", "next_tick"
    )
    assert to_sorted_tuples(stalls) == [(3, 5, 6), (7, 9, None)]


def test_cumulative_output_excludes_unobserved_gaps(history_of):
    rows = [
        history_row(**{TICK_COL: tick}, production_actual=60)
        for tick in (0, 18_000, 36_001)
    ]
    totals = series.cumulative_output(history_of(*rows)).first()
    assert (totals.minutes, totals.produced) == (5, 300)


def test_compaction_accounts_for_all_rows_and_preserves_current_state(awkward):
    history = awkward.tables["metric_history"]
    compacted = retention.compact(history, COMPACTION_CUTOFF)
    assert (
        compacted.count()
        < compacted.select(F.sum("stands_for")).first()[0]
        == history.count()
    )
    compacted_state = state.get_current_state(compacted.select(RECORD_COLUMNS))
    assert_same_rows(compacted_state, state.get_current_state(history))
