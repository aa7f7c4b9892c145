"""Jobs that keep the latest record per game and record key, in a table partitioned by game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    struct,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from beltline.changes.envelopes import (
    DELETE,
    MESSAGE_ORDER,
    RECORD_TYPE,
    SOURCE_COLUMNS,
    STATE_DDL,
    filter_accepted,
    parse_accepted_changes,
    parse_row_changes,
    screen_changes,
)
from beltline.changes.quarantine import Quarantine
from beltline.changes.schemas import infer_seed_schema, get_seed_record_type
from beltline.history.state import get_current_state
from beltline.operators.merging import ConflictRule, merge_batch_once, upsert
from beltline.operators.ranking import latest_with_aggregates
from beltline.records import GAME_COL, RECORD_COLUMNS, STATE_KEY
from beltline.sources.lake import Destination, select_columns_sql
from beltline.sources.topics import MESSAGE_ID_COLUMNS, Topic, read_change_stream
from beltline.streaming.job import MergingJob, cached


class CurrentState(MergingJob):
    """Upserts the new row image of every accepted message and quarantines rejected messages.

    The operation type is ignored, so deletes remove nothing; ``MirroredState`` applies them.
    """

    rereads_batch = False

    def __init__(
        self,
        destination: Destination,
        on_conflict: ConflictRule = "newest",
        order_by: Sequence[str] = MESSAGE_ORDER,
        record_type: str = RECORD_TYPE,
    ):
        super().__init__(destination)
        self.on_conflict = on_conflict
        self.order_by = order_by
        self.record_type = record_type
        self.table = destination.table(
            STATE_DDL, GAME_COL, select_columns_sql(RECORD_COLUMNS)
        )
        self.quarantine = Quarantine.of_messages(destination.child("rejects"))

    def bootstrap(self, history: DataFrame) -> None:
        """Bulk-load each key's latest history row. It has no message id, so messages win ties."""
        upsert(
            _history_to_state(history), self.table, STATE_KEY, self.order_by, "newest"
        )

    def rebuild(self, games: DataFrame, history: DataFrame) -> None:
        """Overwrite the stored state of ``games`` with their latest rows from ``history``."""
        self.table.replace_values(_history_to_state(history), games)

    def prepare(self, df: DataFrame) -> DataFrame:
        return screen_changes(df, self.record_type).drop("op", *SOURCE_COLUMNS)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._without_superseded(batch_df)) as compacted_df:
            self.quarantine.admit(compacted_df)
            upsert(
                filter_accepted(compacted_df),
                self.table,
                STATE_KEY,
                self.order_by,
                self.on_conflict,
            )

    def _without_superseded(self, batch_df: DataFrame) -> DataFrame:
        """Keep only what the merge needs: rejected rows and each key's top-ranked accepted rows."""
        # A rejected row shares a window partition only with its ties, so it always ranks first.
        tie_key = struct(*dict.fromkeys([*MESSAGE_ID_COLUMNS, *self.order_by]))
        reject_key = when(col("reason").isNotNull(), tie_key)
        # Sorts compare their first key fastest, and the hash has higher cardinality than the game.
        window = Window.partitionBy(xxhash64(*STATE_KEY), *STATE_KEY, reject_key)
        rank = F.rank().over(
            window.orderBy(*map(desc_nulls_last, self.order_by), lit(0))
        )
        return batch_df.withColumn("_place", rank).filter("_place = 1").drop("_place")

    def read_with_origin(self) -> DataFrame:
        """Read the records with an ``origin`` column set to ``history`` or ``stream``."""
        origin = when(col("msg_offset").isNull(), "history").otherwise("stream")
        return self.table.read().select(*RECORD_COLUMNS, origin.alias("origin"))


def _history_to_state(history: DataFrame) -> DataFrame:
    null_message_ids = {name: lit(None).cast("bigint") for name in MESSAGE_ID_COLUMNS}
    latest_df = get_current_state(history)
    return latest_df.withColumns(
        {"event_time": unix_millis("event_time"), **null_message_ids}
    )


def ingest_current_state(
    topic: Topic,
    destination: Destination,
    starting_offsets: str = "latest",
    every: str | None = None,
    on_conflict: ConflictRule = "newest",
    sample_path: str | None = None,
) -> StreamingQuery:
    """Subscribe to ``topic`` and keep the current-state table at ``destination`` up to date.

    The envelope schema is fixed at startup. It is inferred from the messages under ``sample_path``
    if given; otherwise the declared schema is used.
    """
    spark = destination.spark
    record_type = RECORD_TYPE
    if sample_path is not None:
        record_type = get_seed_record_type(infer_seed_schema(spark, sample_path))
    job = CurrentState(destination, on_conflict, record_type=record_type)
    stream = read_change_stream(spark, topic, destination.checkpoint, starting_offsets)
    return job.start(stream, every)


class CountedState(MergingJob):
    """Maintains each key's latest record and the number of ``messages`` processed for the key.

    The counts show whether a restart lost or duplicated any messages.
    """

    def __init__(self, destination: Destination):
        super().__init__(destination)
        ddl = f"{STATE_DDL}, messages bigint, batch_id bigint"
        self.table = destination.table(
            ddl, GAME_COL, "SELECT * EXCEPT (batch_id) FROM stored"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return parse_accepted_changes(df).selectExpr(
            *RECORD_COLUMNS, *MESSAGE_ID_COLUMNS, "1L AS messages"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return latest_with_aggregates(
                df, STATE_KEY, MESSAGE_ORDER, messages=F.sum("messages")
            )

        merge_batch_once(batch_df, self.table, batch_id, aggregate_by_key)


class MirroredState(MergingJob):
    """Applies inserts, updates and deletes in the source database's log order.

    A deleted key is retained as a tombstone, hidden from the view, so that a late-arriving
    earlier write cannot restore it.
    """

    def __init__(self, destination: Destination):
        super().__init__(destination)
        ddl = f"""
            {STATE_DDL}, op string,
            changed_ms bigint, server_id bigint, log_file string, log_pos bigint, log_row int
        """
        active_rows_sql = (
            f"{select_columns_sql([*RECORD_COLUMNS, 'op'])} WHERE op != '{DELETE}'"
        )
        self.table = destination.table(ddl, GAME_COL, active_rows_sql)

    def prepare(self, df: DataFrame) -> DataFrame:
        return parse_row_changes(df)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            batch_df,
            self.table,
            STATE_KEY,
            [*SOURCE_COLUMNS, *MESSAGE_ID_COLUMNS],
            "newest",
        )
