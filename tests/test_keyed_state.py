"""Tests for the alert job's per-key state update against a row-by-row reference implementation."""

from random import Random

import pandas as pd
import pytest

from beltline.plans import streams
from beltline.streaming.keyed_state import CLEAR, RAISE, follow_alert, record_highs
from tests.builders import envelope, message, record
from tests.support import assert_same_rows

ARRIVAL_COLUMNS = ["arrived", "msg_offset"]
COLUMNS = [*ARRIVAL_COLUMNS, "event_time", "verdict"]


class FakeGroupState:
    """Minimal fake of Spark's GroupState with only the members the state update function uses."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


@pytest.mark.parametrize("seed", range(20))
def test_alerts_are_independent_of_batch_and_chunk_boundaries(seed):
    rng = Random(seed)
    state = FakeGroupState()
    actual = []
    records = [
        (n // 3, n, 2**62 + n + rng.randint(-4, 4), rng.choice([RAISE, 0, CLEAR]))
        for n in range(60)
    ]
    for start in range(0, len(records), seed + 1):
        batch = records[start : start + seed + 1] * 2
        rng.shuffle(batch)
        chunks = (
            pd.DataFrame(batch[n : n + 7], columns=COLUMNS)
            for n in range(0, len(batch), 7)
        )
        for alerts in follow_alert((), chunks, state, arrival=ARRIVAL_COLUMNS):
            actual += alerts["msg_offset"].tolist()

    expected = []
    max_event_time = 0
    alert_status = CLEAR
    for _, offset, event_time, verdict in records:
        if event_time > max_event_time:
            max_event_time = event_time
            if verdict == -alert_status:
                alert_status = verdict
                expected.append(offset)
    assert actual == expected
    assert state.get == (max_event_time, alert_status)


def test_record_highs_does_not_regroup_rows_for_single_key(monkeypatch):
    for method in ("groupby", "sort_values", "drop_duplicates"):
        monkeypatch.setattr(pd.DataFrame, method, None)
    records = [(None, 0, 9, 0), (2, 1, 5, 0), (1, 2, 5, 0), (3, 3, 4, 0)]
    pdf = pd.DataFrame(records, columns=COLUMNS)
    highs_pdf, empty_pdf = record_highs(
        [pdf, pdf[:0]], [], ARRIVAL_COLUMNS, "event_time"
    )
    assert highs_pdf["msg_offset"].tolist() == [2, 0]
    assert empty_pdf.empty


def test_null_and_empty_game_ids_each_alert_once_despite_duplicates(world_of):
    records = [
        record(
            unique_game_identifier=game_id,
            production_theoretical=9,
            event_time=event_time,
        )
        for game_id in (None, "")
        for event_time in (None, -1)
    ]
    messages = [message(offset, envelope(row)) for offset, row in enumerate(records)]
    alerts = world_of(change_events=messages * 2).run(streams.stream_shortage_alerts)
    assert_same_rows(
        alerts.select("unique_game_identifier", "event_time", "transition"),
        [(None, -1, "raised"), ("", -1, "raised")],
    )
