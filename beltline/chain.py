"""End-to-end pipeline from machine captures to the current-state table."""

from pyspark.sql import DataFrame

from beltline.capacity.export import SnapshotExport, to_uploads
from beltline.history.loading import HistoryLoad
from beltline.records import GAME_COL, RECENCY
from beltline.sources.lake import Destination
from beltline.sources.storage import make_folder
from beltline.sources.tables import Tables
from beltline.sources.topics import FolderTopic, read_change_stream
from beltline.streaming.current_state import CurrentState
from beltline.streaming.publishing import publish_changes


def run_chain(tables: Tables, destination: Destination) -> DataFrame:
    """Export snapshots, load them into the history table, then publish and ingest its changes.

    Each stage incrementally reads the previous stage's output under ``destination``.
    Returns the current-state table, which is unchanged by a rerun with no new input.
    """
    export = SnapshotExport(destination.child("exports"))
    history = HistoryLoad(destination.child("history"))
    topic = FolderTopic(f"{destination.folder}/topic")
    # Offsets are assigned arbitrarily here, so break ties on the record columns instead.
    state = CurrentState(destination, order_by=RECENCY)

    export.archive_snapshots(tables)
    with export.news_for("history") as new_exports:
        if new_exports is None:
            return state.read()
        history.load(to_uploads(new_exports), by_day=True)
        publish_changes(
            history.stream(), topic, destination.child("publisher")
        ).awaitTermination()
        make_folder(destination.spark, topic.path)
        stream = read_change_stream(
            destination.spark, topic, destination.checkpoint, "earliest"
        )
        state.catch_up(stream)

        # Insert events cannot retract rows from replaced or withdrawn documents, so rebuild
        # the affected games.
        revised_games = new_exports.filter("revises").select("game_id").distinct()
        if not revised_games.isEmpty():
            valid_uploads = to_uploads(
                export.archive.read().join(revised_games, "game_id", "semi")
            )
            state.rebuild(
                revised_games.toDF(GAME_COL), history.rows_from(valid_uploads)
            )
    state.table.list_files()
    return state.read()
