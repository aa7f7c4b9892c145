"""Streaming jobs that process uploaded export documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from beltline.changes.envelopes import INSERT, parse_accepted_changes
from beltline.changes.quarantine import Quarantine
from beltline.changes.uploads import UPLOAD_ORDER, validate_uploads
from beltline.functions.numbers import null_to_zero, integer_divide
from beltline.functions.times import HOUR, period_number
from beltline.history.state import filter_has_game
from beltline.operators.merging import append_new
from beltline.operators.ranking import latest_per_key
from beltline.operators.sequences import compute_segment_id, with_preceding_aggregates
from beltline.operators.validation import filter_accepted
from beltline.records import (
    GAME_COL,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_FIELDS,
    STATE_KEY,
    TICK_COL,
    table_ddl,
)
from beltline.sources.lake import Destination
from beltline.sources.revisions import RevisionTable
from beltline.streaming.job import MergingJob

_MICROS_PER_SECOND = 1_000_000


class ExportState(MergingJob):
    """Overwrites each game's state with its latest upload, so dismantled products are removed."""

    def __init__(self, destination: Destination):
        super().__init__(destination)
        ddl = f"{table_ddl(SNAPSHOT_FIELDS)}, export_id bigint, uploaded_at timestamp"
        self.table = destination.table(
            ddl, GAME_COL, "SELECT * EXCEPT (uploaded_at) FROM stored"
        )
        self.quarantine = Quarantine.of_uploads(destination.child("rejects"))

    def prepare(self, df: DataFrame) -> DataFrame:
        return validate_uploads(df)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.admit(batch_df)
        records = filter_has_game(filter_accepted(batch_df))
        upload_key = [GAME_COL, *UPLOAD_ORDER]
        stored_uploads = self.table.rows_beside(records).select(
            *upload_key, lit(True).alias("is_stored")
        )
        candidates = records.select(
            *upload_key, lit(False).alias("is_stored")
        ).unionByName(stored_uploads)
        latest_uploads = latest_per_key(
            candidates, [GAME_COL], [*UPLOAD_ORDER, "is_stored"]
        )
        replacements = records.join(
            latest_uploads.filter("NOT is_stored"), upload_key, "semi"
        )
        self.table.replace_values(
            latest_per_key(replacements, STATE_KEY, ["record_pos"])
        )


def union_snapshot_observations(uploads: DataFrame, messages: DataFrame) -> DataFrame:
    """Union uploads and insert messages into one stream of timestamped snapshot observations.

    Observations from messages have a null ``export_id``.
    """
    upload_observations = filter_accepted(validate_uploads(uploads)).select(
        GAME_COL, TICK_COL, col("uploaded_at").alias("seen_at"), "export_id"
    )
    message_observations = parse_accepted_changes(messages, [INSERT]).select(
        GAME_COL, TICK_COL, col("msg_time").alias("seen_at")
    )
    return filter_has_game(
        upload_observations.unionByName(message_observations, allowMissingColumns=True)
    )


class ExportLatency(MergingJob):
    """Matches each uploaded snapshot with the messages that follow it within ``wait_seconds``.

    Consumes ``union_snapshot_observations``. Uploads are partitioned by hour, and a message is
    replicated to every hour whose uploads it could match. When a snapshot gets a new upload or
    message, it is rematched within that hour's partition, and only its result is written.
    """

    SNAPSHOT = ["upload_hour", GAME_COL, TICK_COL]

    def __init__(self, destination: Destination, wait_seconds: int = HOUR):
        super().__init__(destination)
        destination.pin(wait_seconds=wait_seconds)
        self.wait_seconds = wait_seconds
        snapshot_ddl = f"export_id bigint, {GAME_COL} string, {TICK_COL} bigint"
        results_ddl = f"{snapshot_ddl}, messages bigint, latency_ms bigint"
        observations_ddl = (
            f"{snapshot_ddl}, seen_at timestamp, records bigint, batch_id bigint"
        )
        self.results = RevisionTable(
            destination, results_ddl, ["export_id", GAME_COL, TICK_COL]
        )
        self.seen = destination.child("sightings").table(
            f"{observations_ddl}, upload_hour bigint", "upload_hour"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        lookback_seconds = when(col("export_id").isNull(), self.wait_seconds).otherwise(
            0
        )
        first_hour = floor((unix_seconds("seen_at") - lookback_seconds) / HOUR)
        hours = sequence(first_hour, period_number("seen_at", HOUR))
        return df.withColumn("upload_hour", explode(hours))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(batch_df.columns).agg(count("*").alias("records"))
        counts_with_batch_id = counts.withColumn("batch_id", lit(batch_id))
        append_new(counts_with_batch_id, self.seen, [*batch_df.columns, "batch_id"])
        affected_keys = batch_df.select(self.SNAPSHOT).distinct()
        observations = self.seen.rows_beside(batch_df).join(
            affected_keys, self.SNAPSHOT, "semi"
        )
        self.results.record(self._match(observations), batch_id)

    def _match(self, observations: DataFrame) -> DataFrame:
        """Compute match counts and latency without joining uploads to messages.

        Each upload emits a boundary row at both ends of its wait window. In descending time order,
        the match count is the running message count at the window start minus that at its end.
        """
        is_message = col("export_id").isNull()
        signs = when(is_message, lit([0])).otherwise(lit([1, -1]))
        offset_micros = when(
            col("sign") == -1, self.wait_seconds * _MICROS_PER_SECOND
        ).otherwise(0)
        timeline = observations.withColumn("sign", explode(signs)).withColumn(
            "moment", unix_micros("seen_at") + offset_micros
        )
        cumulative_df = with_preceding_aggregates(
            timeline,
            self.SNAPSHOT,
            [desc("moment"), "sign"],
            -compute_segment_id("moment", HOUR * _MICROS_PER_SECOND),
            later_messages=(F.sum, when(is_message, col("records"))),
            next_message=(F.min, when(is_message, col("moment"))),
        )
        message_count = F.sum(col("sign") * null_to_zero("later_messages"))
        latency_micros = F.min(
            when(col("sign") == 1, col("next_message") - col("moment"))
        )
        return (
            cumulative_df.filter(~is_message)
            .groupBy(*self.SNAPSHOT, "export_id")
            .agg(
                message_count.alias("messages"),
                when(message_count > 0, integer_divide(latency_micros, 1000)).alias(
                    "latency_ms"
                ),
            )
        )
