"""Batch queries over CDC events and snapshot exports."""

from pyspark.sql import DataFrame, SparkSession

from beltline.changes import audits, envelopes, schemas, uploads
from beltline.changes.daily_loads import ChangeFeed, DailyUpsert
from beltline.changes.quarantine import Quarantine
from beltline.history.loading import HistoryLoad
from beltline.sources.lake import Destination
from beltline.sources.storage import create_scratch_folder
from beltline.sources.tables import TableFolder
from beltline.sources.topics import MESSAGE_ID_COLUMNS, FolderTopic


def _read_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)["change_events"]


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each CDC envelope into typed columns, for tracing a change through the log."""
    return envelopes.summarize_envelopes(_read_change_events(spark, folder))


def after_images(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each message's after image without validation; its fields are null if absent."""
    return envelopes.extract_after_image(
        _read_change_events(spark, folder), keep=MESSAGE_ID_COLUMNS
    )


def cdc_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons.

    The raw bytes are preserved so that messages can be repaired and replayed.
    """
    quarantine = Quarantine.of_messages(Destination.scratch(spark, "rejects"))
    quarantine.admit(envelopes.screen_changes(_read_change_events(spark, folder)))
    return quarantine.read().drop("topic", "msg_time")


def envelope_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of the messages, returning one row per field path."""
    return schemas.infer_field_types(_read_change_events(spark, folder))


def cdc_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drift from the declared schema: added fields, missing fields and type mismatches.

    Readers silently drop or null these fields, so upstream changes would otherwise go unnoticed.
    """
    return schemas.detect_schema_drift(_read_change_events(spark, folder))


def cdc_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find late records that would overwrite a newer record for their key in a naive upsert."""
    return audits.find_late_records(_read_change_events(spark, folder))


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 95th percentile and maximum database-to-topic lag per hour."""
    return audits.ingest_lag(_read_change_events(spark, folder))


def history_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the history dump and the stream in their overlapping time range."""
    tables = TableFolder(spark, folder)
    return audits.reconcile(tables["metric_history"], tables["change_events"])


def history_publish_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full history to a topic as insert events and return the decoded records."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    topic.publish(
        envelopes.encode_change_events(TableFolder(spark, folder)["metric_history"])
    )
    return envelopes.decode_published_records(topic.read(spark))


def batch_upsert_incoming_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily batches and return the table; later batches win even if their data is older."""
    job = DailyUpsert(Destination.scratch(spark, "daily_state"))
    job.apply(_read_change_events(spark, folder))
    return job.read()


def state_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily load's changes to the current state, for incremental consumers.

    New keys emit an ``insert``; updated keys emit an ``update_before`` and an ``update_after``.
    """
    feed = ChangeFeed(Destination.scratch(spark, "change_feed"))
    feed.apply(_read_change_events(spark, folder))
    return feed.changes_after()


def latest_export_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from the latest upload of each export object."""
    return uploads.get_latest_export_records(
        TableFolder(spark, folder)["snapshot_exports"]
    )


def export_upload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each upload's parse status, valid record count and whether it is a duplicate."""
    return uploads.audit_uploads(TableFolder(spark, folder)["snapshot_exports"])


def export_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid records from all uploads to the history dump and return the result.

    Uploads and records that fail column validation are quarantined.
    """
    tables = TableFolder(spark, folder)
    loader = HistoryLoad(Destination.scratch(spark, "history"))
    loader.start_from(tables["metric_history"])
    loader.load(tables["snapshot_exports"])
    return loader.read()
