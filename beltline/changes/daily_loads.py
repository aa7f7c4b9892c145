"""Jobs that merge changes into a table partitioned by game, one batch per UTC arrival day."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from beltline.changes.envelopes import MESSAGE_ORDER, STATE_DDL, parse_accepted_changes
from beltline.functions.times import utc_day
from beltline.operators.joins import join_null_safe
from beltline.operators.merging import upsert
from beltline.operators.ranking import latest_per_key, latest_with_aggregates
from beltline.records import FIELDS, GAME_COL, RECORD_COLUMNS, STATE_KEY, table_ddl
from beltline.sources.lake import Destination, select_columns_sql, write_partitioned
from beltline.sources.storage import MaterializationScope
from beltline.sources.topics import MESSAGE_ID_COLUMNS

INSERT = "insert"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"


class DailyLoads(ABC):
    """Batches messages by day and passes each day's latest record per key to ``apply_day``."""

    def __init__(self, destination: Destination):
        self.destination = destination

    def apply(self, messages: DataFrame) -> None:
        """Apply ``messages`` in date order. A day may be replayed or split across calls."""
        changes = parse_accepted_changes(messages).withColumn(
            "batch_day", utc_day("msg_time")
        )
        latest_records = latest_per_key(
            changes, [*STATE_KEY, "batch_day"], MESSAGE_ORDER
        )
        # Stage by day so messages are decoded once and each batch reads only its own partition.
        batches = write_partitioned(
            latest_records.select(*RECORD_COLUMNS, *MESSAGE_ID_COLUMNS, "batch_day"),
            Destination.scratch(messages.sparkSession, "daily_batches"),
            "batch_day",
        ).read()
        for (day,) in sorted(batches.select("batch_day").distinct().collect()):
            self.apply_day(
                batches.filter(col("batch_day") == day).drop("batch_day"), day
            )

    @abstractmethod
    def apply_day(self, records: DataFrame, day: date) -> None:
        """Apply one day's ``records``, which are unique by key and include their message IDs."""


class DailyUpsert(DailyLoads):
    """Upserts daily batches. A later batch always overwrites a row, even with an older record.

    The table exposes each record with its last write day and its number of distinct write days.
    """

    def __init__(self, destination: Destination):
        super().__init__(destination)
        write_count_sql = "CAST(size(write_days) AS bigint) AS writes"
        view_sql = select_columns_sql([*RECORD_COLUMNS, "batch_day", write_count_sql])
        ddl = f"{STATE_DDL}, batch_day date, write_days array<date>"
        self.table = destination.table(ddl, GAME_COL, view_sql)

    def apply_day(self, records: DataFrame, day: date) -> None:
        batch = records.withColumns(
            {"batch_day": lit(day), "write_days": array(lit(day))}
        )
        rows = batch.unionByName(self.table.rows_beside(batch))
        days = array_distinct(flatten(collect_list("write_days")))
        merged = latest_with_aggregates(
            rows, STATE_KEY, ["batch_day", *MESSAGE_ORDER], write_days=days
        )
        self.table.replace_partitions(merged)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.destination.read()


class ChangeFeed(DailyLoads):
    """Maintains the latest record per key and a change feed for each daily load.

    The feed is stored in the destination table and the state in its child table ``state``.
    Messages that would modify a day are rejected once a later day has recorded changes.
    """

    def __init__(self, destination: Destination):
        super().__init__(destination)
        feed_ddl = f"batch_day date, change_type string, {table_ddl(FIELDS)}"
        feed_view_sql = "SELECT * FROM stored WHERE change_type IS NOT NULL"
        self.feed = destination.table(feed_ddl, "batch_day", feed_view_sql)
        state_view_sql = select_columns_sql(RECORD_COLUMNS)
        self.state = destination.child("state").table(
            STATE_DDL, GAME_COL, state_view_sql
        )

    def apply_day(self, records: DataFrame, day: date) -> None:
        recency = struct(*MESSAGE_ORDER)
        existing = self.state.rows_beside(records).select(
            *STATE_KEY,
            recency.alias("to_beat"),
            struct(*RECORD_COLUMNS).alias("replaced"),
        )
        candidates = join_null_safe(records, existing, STATE_KEY, "left")
        with MaterializationScope(records.sparkSession) as scope:
            should_upsert = col("to_beat").isNull() | (recency > col("to_beat"))
            upserts = scope.keep(candidates.filter(should_upsert))
            if upserts.isEmpty():
                return
            if not self.changes_after(day).isEmpty():
                raise ValueError(
                    f"messages of {day} would alter a load that later ones follow"
                )
            # Write the feed first: if the state write fails, a retry computes the same changes.
            self.feed.replace_partitions(self._changes(upserts, day))
            upsert(upserts, self.state, STATE_KEY)

    def changes_after(self, day: date = date.min) -> DataFrame:
        """Return the change feed for batches after ``day``."""
        return self.destination.read().filter(col("batch_day") > lit(day.isoformat()))

    def state_as_of(self, day: date) -> DataFrame:
        """Reconstruct the state as of the end of ``day``."""
        after_images = self.destination.read().filter(
            col("change_type") != UPDATE_BEFORE
        )
        images_to_date = after_images.filter(col("batch_day") <= day)
        return latest_per_key(images_to_date, STATE_KEY, ["batch_day"]).select(
            RECORD_COLUMNS
        )

    def _changes(self, upserts: DataFrame, day: date) -> DataFrame:
        """Build the full feed for ``day`` by merging ``upserts`` with its existing changes."""
        record = struct(*RECORD_COLUMNS)
        is_before = col("change_type") == UPDATE_BEFORE
        existing_feed = self.feed.rows_beside(
            upserts.select(lit(day).alias("batch_day"))
        )
        prior_changes = (
            existing_feed.filter(col("change_type").isNotNull())
            .groupBy(STATE_KEY)
            .agg(
                F.max(when(is_before, record)), F.max(when(~is_before, record)), lit(0)
            )
        )
        all_changes = upserts.select(*STATE_KEY, "replaced", record, lit(1)).union(
            prior_changes
        )
        net_changes = (
            all_changes.toDF(*STATE_KEY, "before", "after", "turn")
            .groupBy(STATE_KEY)
            .agg(
                min_by("before", "turn").alias("old"),
                max_by("after", "turn").alias("new"),
            )
        )
        # A key with no net change emits a placeholder row, filtered out on read, so that the
        # partition is still overwritten.
        rows_sql = f"""
            inline(CASE
                WHEN old IS NULL THEN array(('{INSERT}' AS change_type, new))
                WHEN old = new THEN array((NULL AS change_type, new))
                ELSE array(
                    ('{UPDATE_BEFORE}' AS change_type, old AS new),
                    ('{UPDATE_AFTER}' AS change_type, new))
            END)
        """
        return net_changes.selectExpr(rows_sql).select(
            lit(day).alias("batch_day"), "change_type", "new.*"
        )
