"""Tests for sample message selection and sample-driven field parsing, using synthetic messages."""

import pytest
from pyspark.sql.types import MapType

from beltline.changes.envelopes import screen_changes
from beltline.plans import streams
from beltline.streaming import sample_table
from beltline.streaming.sample_table import SampleTable, get_most_complete_message
from tests.builders import envelope, message, record
from tests.support import assert_same_rows

PLAIN = envelope(record())
FULLER = envelope(record(note="new"))
# This synthetic message has the most fields, but its star name exceeds the length limit.
INVALID_ENVELOPE = envelope(record(note="new", more=1, Star="x" * 41))


def build_messages(*values):
    return [message(offset, value) for offset, value in enumerate(values)]


@pytest.fixture
def screened(monkeypatch):
    """Record the input DataFrame of each ``screen_changes`` call."""
    inputs = []

    def screen_changes_spy(messages_df, **options):
        inputs.append(messages_df)
        return screen_changes(messages_df, **options)

    monkeypatch.setattr(sample_table, "screen_changes", screen_changes_spy)
    return inputs


def test_sample_selection_validates_only_most_complete_messages(world_of, screened):
    world = world_of(
        change_events=build_messages(FULLER, INVALID_ENVELOPE, None, *[PLAIN] * 500)
    )
    assert get_most_complete_message(world.tables["change_events"]) == FULLER.decode()
    assert sum(messages_df.count() for messages_df in screened) < 50


@pytest.mark.parametrize(
    ("values", "sample"),
    [
        ([FULLER, PLAIN, *[INVALID_ENVELOPE] * 500], FULLER.decode()),
        ([INVALID_ENVELOPE, None, b""], None),
        ([], None),
    ],
    ids=["behind many rejects", "only rejects", "no messages"],
)
def test_sample_is_most_complete_valid_message(world_of, values, sample):
    assert (
        get_most_complete_message(
            world_of(change_events=build_messages(*values)).tables["change_events"]
        )
        == sample
    )


def test_validation_input_has_no_map_columns(destination, feed, screened):
    SampleTable(destination, FULLER.decode()).prepare(feed.add("change_events", []))
    (messages_df,) = screened
    assert not any(isinstance(field.dataType, MapType) for field in messages_df.schema)


def test_preserves_fields_for_null_or_empty_game_ids_and_duplicate_messages(world_of):
    envelopes = [envelope(record(unique_game_identifier=game)) for game in (None, "")]
    fields_df = world_of(
        change_events=build_messages(FULLER, None, *envelopes) * 2
    ).run(streams.cdc_sample_driven_table)
    notes_df = fields_df.filter("field_name = 'note'").select(
        "unique_game_identifier", "field_value"
    )
    assert_same_rows(notes_df, [("007", "new"), (None, None), ("", None)])
