"""Publish rows to the change topic as they are appended to the history."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beltline.changes.envelopes import encode_change_events
from beltline.sources.lake import Destination
from beltline.sources.topics import Topic
from beltline.streaming.job import run_micro_batches


def publish_changes(
    history_df: DataFrame,
    topic: Topic,
    destination: Destination,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each row of the ``history_df`` stream to ``topic`` as an insert event, at least once.

    ``destination`` stores only the checkpoint, which prevents republishing old rows on restart.
    """
    return run_micro_batches(
        encode_change_events(history_df),
        lambda events_df, _: topic.publish(events_df),
        destination.checkpoint,
        destination.name,
        every,
    )
