"""Export snapshots as JSON documents, at most one per game every 30 game seconds."""

from collections import ChainMap
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    when,
)

from beltline.capacity.captures import (
    CAPTURE_KEY,
    SNAPSHOT_TABLES,
    count_rows_per_capture,
    get_latest_captures,
    build_lookup,
)
from beltline.capacity.snapshots import production_snapshot
from beltline.functions.metric_records import json_record, to_json_with_nulls
from beltline.functions.times import utc_day
from beltline.operators.joins import union_all
from beltline.operators.merging import upsert
from beltline.operators.ranking import latest_per_key
from beltline.operators.sampling import sample_min_gap
from beltline.operators.skew import bounded_scans
from beltline.records import GAME_COL, SNAPSHOT_FIELDS, SNAPSHOT_GAP_TICKS, TICK_COL
from beltline.sources import storage
from beltline.sources.arrivals import arrivals
from beltline.sources.documents import write_snapshot_json
from beltline.sources.lake import Destination
from beltline.sources.tables import Tables

# ``run`` is the ID of the run that wrote the row; ``revises`` is true if it replaced an earlier row.
_ARCHIVE_DDL = """
    game_id string, tick bigint, captured_at timestamp, records bigint, capacity bigint,
    output bigint, document string, is_due boolean, revises boolean, run bigint, capture_day date
"""


def build_snapshot_documents(captures: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate each capture's ``records`` into a JSON array ``document``, with control totals."""
    sorted_records = sort_array(collect_list(json_record(SNAPSHOT_FIELDS)))
    documents = records.groupBy(
        col(GAME_COL).alias("game_id"), col(TICK_COL).alias("tick")
    ).agg(
        count("*").alias("records"),
        F.sum("production_theoretical").alias("capacity"),
        F.sum("production_actual").alias("output"),
        to_json_with_nulls(sorted_records).alias("document"),
    )
    defaults = {"records": 0, "capacity": 0, "output": 0, "document": "[]"}
    return captures.join(documents, CAPTURE_KEY, "left").fillna(defaults)


def to_uploads(documents: DataFrame) -> DataFrame:
    """Convert archived documents to uploads, with one object per game, versioned by tick.

    A revised document is a separate upload from the one it replaces.
    """
    suffix = when(col("revises"), concat(lit(".json#"), "run")).otherwise(".json")
    return documents.filter("is_due").select(
        col("tick").alias("export_id"),
        concat("game_id", suffix).alias("object_key"),
        col("captured_at").alias("uploaded_at"),
        col("document").alias("body"),
    )


class SnapshotExport:
    """Archives every exported document in a table and publishes each game's latest as a file."""

    def __init__(self, destination: Destination, gap: int = SNAPSHOT_GAP_TICKS):
        destination.pin(gap=gap)
        self.destination = destination
        self.gap = gap
        view_sql = "SELECT * EXCEPT (is_due, revises, run) FROM stored WHERE is_due"
        self.archive = destination.table(_ARCHIVE_DDL, "capture_day", view_sql)
        self.current_folder = f"{destination.folder}/current"
        self._runs = f"{destination.folder}/runs"

    def archive_snapshots(self, tables: Tables) -> None:
        """Incrementally update the archive from the append-only ``tables``.

        Only captures that are newly due or have late-arriving rows are built. A late capture can
        change which subsequent captures are due; those no longer due are soft-deleted.
        """
        spark = self.destination.spark
        checkpoint_path = f"{self.destination.folder}/inputs"
        with (
            arrivals(tables, SNAPSHOT_TABLES, checkpoint_path) as (tables, new_rows),
            storage.MaterializationScope(spark) as scope,
        ):
            if not new_rows:
                return
            states = build_lookup(tables["game_states"], CAPTURE_KEY, "captured_at")
            sampled = sample_min_gap(tables["game_states"], "game_id", "tick", self.gap)
            archive_cols = {"capture_day": utc_day("captured_at"), "is_due": lit(True)}
            due_captures = scope.keep(
                states.join(sampled, CAPTURE_KEY).withColumns(archive_cols)
            )
            if self.archive.is_empty():
                row_counts = scope.keep(count_rows_per_capture(tables["machines"]))
                with bounded_scans(row_counts, weight="machine_rows"):
                    self._store(
                        build_snapshot_documents(
                            due_captures,
                            production_snapshot(tables, due_captures, row_counts),
                        )
                    )
            else:
                affected_keys = union_all(
                    df.select(CAPTURE_KEY) for df in new_rows
                ).distinct()
                self._update(tables, due_captures, affected_keys, scope)

    def _update(
        self,
        tables: Tables,
        due_captures: DataFrame,
        affected_keys: DataFrame,
        scope: storage.MaterializationScope,
    ) -> None:
        archived = self.archive.read().select(due_captures.columns)
        active = archived.filter("is_due")
        pending = scope.keep(
            due_captures.join(
                active.join(affected_keys, CAPTURE_KEY, "anti"), CAPTURE_KEY, "anti"
            )
        )
        # The tick range predicate is pushed down to the scans, skipping files of other captures.
        in_range = col("tick").between(
            *pending.select(F.min("tick"), F.max("tick")).first()
        )
        pruned_tables = ChainMap(
            {name: tables[name].filter(in_range) for name in SNAPSHOT_TABLES}, tables
        )
        documents = build_snapshot_documents(
            pending, production_snapshot(pruned_tables, pending)
        )
        changed = documents.join(
            self.archive.rows_beside(pending), [*CAPTURE_KEY, "document"], "anti"
        )
        tombstones = active.join(due_captures, CAPTURE_KEY, "anti").withColumn(
            "is_due", lit(False)
        )
        changeset = scope.keep(
            changed.unionByName(tombstones, allowMissingColumns=True).join(
                archived.select(*CAPTURE_KEY, lit(True).alias("is_known")),
                CAPTURE_KEY,
                "left",
            )
        )
        self._store(changeset.filter("is_known"), revises=True)
        self._store(changeset.filter("is_known IS NULL"))

    def _store(self, documents: DataFrame, revises: bool = False) -> None:
        run_id = storage.allocate_sequence_number(self.destination.spark, self._runs)
        archive_rows = documents.withColumns(
            {"revises": lit(revises), "run": lit(run_id)}
        )
        if revises:
            upsert(archive_rows, self.archive, CAPTURE_KEY)
        else:
            self.archive.append(archive_rows)

    @contextmanager
    def news_for(self, consumer: str) -> Iterator[DataFrame | None]:
        """Yield rows since ``consumer``'s checkpoint (None if no new runs); commit it on success."""
        spark = self.destination.spark
        checkpoint_path = f"{self.destination.folder}/readers/{consumer}"
        committed_run, latest_run = (
            storage.get_max_sequence_number(spark, path)
            for path in (checkpoint_path, self._runs)
        )
        yield (
            self.archive.read().filter(col("run") > committed_run)
            if latest_run > committed_run
            else None
        )
        storage.make_folder(spark, f"{checkpoint_path}/{latest_run}")

    def publish_current(self) -> None:
        """Overwrite the export file of each changed game with its latest archived document."""
        with (
            self.news_for("current") as changes,
            storage.MaterializationScope(self.destination.spark) as scope,
        ):
            if changes is None:
                return
            captures = (
                self.archive.read().filter("is_due").select(*CAPTURE_KEY, "capture_day")
            )
            latest = latest_per_key(captures, ["game_id"], ["tick"])
            to_publish = scope.keep(
                latest.join(changes.select("game_id").distinct(), "game_id", "semi")
            )
            documents = self.archive.rows_beside(to_publish).join(
                to_publish, CAPTURE_KEY, "semi"
            )
            objects = documents.selectExpr(
                "game_id || '.json' AS object_key", "document AS body"
            )
            write_snapshot_json(objects, self.current_folder)

    def read(self) -> DataFrame:
        """Read the archived documents, flagging each game's latest with ``is_latest``."""
        archived = self.destination.read()
        latest = get_latest_captures(archived).withColumn("is_latest", lit(True))
        return (
            archived.join(latest, CAPTURE_KEY, "left")
            .fillna(False, ["is_latest"])
            .select(
                *CAPTURE_KEY, "records", "capacity", "output", "is_latest", "document"
            )
        )
