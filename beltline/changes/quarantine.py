"""Quarantine tables for rejected records, with the reason and details to trace or replay them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from beltline.changes.uploads import RECORD_ID
from beltline.functions.times import utc_day
from beltline.operators.merging import append_new
from beltline.operators.validation import filter_rejected
from beltline.sources.lake import Destination
from beltline.sources.topics import MESSAGE_ID_COLUMNS


class Quarantine:
    """A deduplicated table of rejected records, partitioned by arrival day."""

    def __init__(
        self, destination: Destination, ddl: str, identity: Sequence[str], arrival: str
    ):
        self.table = destination.table(f"{ddl}, arrival_day date", "arrival_day")
        self.identity = identity
        self.arrival = arrival

    @classmethod
    def of_messages(cls, destination: Destination) -> "Quarantine":
        """Create a message quarantine. Raw bytes are stored because topic retention is limited."""
        ddl = """
            topic string, partition_id bigint, msg_offset bigint, msg_time timestamp,
            reason string, field_name string, msg_value binary
        """
        return cls(destination, ddl, ["topic", *MESSAGE_ID_COLUMNS], "msg_time")

    @classmethod
    def of_uploads(cls, destination: Destination) -> "Quarantine":
        """Create an upload quarantine. ``record_pos`` is null if the body cannot be parsed."""
        ddl = """
            object_key string, export_id bigint, record_pos int, uploaded_at timestamp,
            reason string, field_name string
        """
        return cls(destination, ddl, RECORD_ID, "uploaded_at")

    def admit(self, validated: DataFrame) -> None:
        """Append the rejected rows of ``validated``, skipping those already quarantined."""
        rejected = filter_rejected(validated).withColumn(
            "arrival_day", utc_day(self.arrival)
        )
        append_new(rejected, self.table, self.identity)

    def read(self) -> DataFrame:
        """Return all quarantined records."""
        return self.table.read().drop("arrival_day")
