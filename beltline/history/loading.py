"""The append-only history table and the job that loads uploaded documents into it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from beltline.changes.quarantine import Quarantine
from beltline.changes.uploads import RECORD_ID, validate_uploads
from beltline.functions.times import period_start, utc_day
from beltline.operators.joins import join_null_safe
from beltline.operators.skew import bounded_scans
from beltline.operators.validation import filter_accepted
from beltline.records import HISTORY_FIELDS, RECORD_COLUMNS, table_ddl
from beltline.sources.lake import Destination, LakeTable
from beltline.sources.storage import materialize

HISTORY_DDL = table_ddl(HISTORY_FIELDS)

# Lineage columns identify each row's source document element; they are null for rows from a dump.
_LOADED_DDL = (
    f"{HISTORY_DDL}, object_key string, export_id bigint, record_pos int, load_day date"
)


def stamp_load_time(records: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``load_day`` and, if absent, an ``event_time`` column of ``now`` truncated to seconds."""
    if "event_time" not in records.columns:
        loaded_at = current_timestamp() if now is None else now
        records = records.withColumn("event_time", period_start(loaded_at, 1))
    return records.withColumn("load_day", utc_day("event_time"))


def append_history(
    records: DataFrame,
    table: LakeTable,
    now: Column | None = None,
    by_day: bool = False,
) -> None:
    """Append ``records`` without deduplication, timestamping them like a database insert.

    Table columns missing from the records are set to null. Set ``by_day`` to skip the shuffle
    when the records are already grouped by day.
    """
    timestamped = stamp_load_time(records, now)
    missing_columns = {
        name: lit(None) for name in table.columns if name not in timestamped.columns
    }
    table.append(timestamped.withColumns(missing_columns), grouped=by_day)


class HistoryLoad:
    """Appends valid upload records to the history and quarantines the rest."""

    def __init__(self, destination: Destination):
        self.table = destination.table(_LOADED_DDL, "load_day")
        self.quarantine = Quarantine.of_uploads(destination.child("rejects"))

    def start_from(self, dump: DataFrame) -> None:
        """Bootstrap an empty table from a database dump, without validation."""
        if self.table.read().isEmpty():
            append_history(dump, self.table)

    def load(self, uploads: DataFrame, by_day: bool = False) -> None:
        """Load new records, using their upload time as ``event_time``.

        Records are deduplicated against the history itself, so an interrupted load can be
        completed by rerunning it. If the uploads are grouped ``by_day``, the initial load writes
        without a shuffle; later loads lose that grouping in the anti join against existing rows.
        """
        validated = materialize(validate_uploads(uploads))
        self.quarantine.admit(validated)
        records = stamp_load_time(filter_accepted(validated), col("uploaded_at"))
        existing_ids = self.table.rows_beside(records).select(RECORD_ID)
        new_records = join_null_safe(records, existing_ids, RECORD_ID, "anti")
        with bounded_scans(validated):
            append_history(
                new_records, self.table, by_day=by_day and self.table.is_empty()
            )

    def read(self) -> DataFrame:
        """Read the full history."""
        return self.table.read().select(RECORD_COLUMNS)

    def rows_from(self, uploads: DataFrame) -> DataFrame:
        """Return the rows that were loaded from ``uploads``."""
        loaded = self.table.read().join(uploads, ["object_key", "export_id"], "semi")
        return loaded.select(RECORD_COLUMNS)

    def stream(self) -> DataFrame:
        """Read the history as a stream that picks up rows as they are appended."""
        return self.table.stream_appended().select(RECORD_COLUMNS)
