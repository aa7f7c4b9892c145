"""Jobs that maintain running aggregates of the change stream: windows, sessions and game totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide
from pyspark.sql.streaming.state import GroupStateTimeout

from beltline.changes.envelopes import NEW_ROW_OPS, parse_accepted_changes
from beltline.functions.numbers import null_to_zero
from beltline.functions.times import (
    MINUTE,
    millis_to_timestamp,
    period_number,
    period_start,
)
from beltline.history.state import TOTALS
from beltline.records import GAME_COL, RECORD_KEY_COL, STATE_KEY, TICK_COL
from beltline.sources.lake import DEFAULT_SHARDS, Destination, compute_shard_id
from beltline.sources.revisions import RevisionTable
from beltline.sources.topics import MESSAGE_ID_COLUMNS
from beltline.streaming.job import UpdatingJob
from beltline.streaming.keyed_state import newest, total_current


def _extract_timestamped_inserts(messages: DataFrame) -> DataFrame:
    inserts = parse_accepted_changes(messages, NEW_ROW_OPS)
    return inserts.withColumn("time", millis_to_timestamp("event_time")).dropna(
        subset="time"
    )


class ProductionWindows(UpdatingJob):
    """Aggregates output and capacity per game, product and tumbling window of load time.

    There is no watermark, so a message updates its window no matter how late it arrives.
    """

    KEY = ["window_start", GAME_COL, "product"]

    def __init__(self, destination: Destination, window_seconds: int = 5 * MINUTE):
        super().__init__(destination)
        destination.pin(window_seconds=window_seconds)
        self.window_seconds = window_seconds
        ddl = f"""
            window_start timestamp, {GAME_COL} string, product string, records bigint,
            mean_output double, peak_capacity int
        """
        self.revisions = RevisionTable(destination, ddl, self.KEY)

    def prepare(self, df: DataFrame) -> DataFrame:
        mean_output = try_divide(F.sum("production_actual"), count("production_actual"))
        return (
            _extract_timestamped_inserts(df)
            .withColumn("window_start", period_start("time", self.window_seconds))
            .groupBy(self.KEY)
            .agg(
                count("*").alias("records"),
                mean_output.alias("mean_output"),
                F.max("production_theoretical").alias("peak_capacity"),
            )
        )


class PlaySessions(UpdatingJob):
    """Sessionizes each game's records, splitting on inactivity longer than ``gap_seconds``.

    Records in the same ``gap_seconds`` time bucket (``slot``) always share a session, so the job
    stores one interval per game and bucket, and its view merges the intervals into sessions. A
    late record can thus extend a session or merge two while updating only one stored row.
    """

    def __init__(self, destination: Destination, gap_seconds: int = 10 * MINUTE):
        super().__init__(destination)
        destination.pin(gap_seconds=gap_seconds)
        self.gap_seconds = gap_seconds
        ddl = f"""
            {GAME_COL} string, slot bigint, first_time timestamp, last_time timestamp, records bigint,
            low_tick bigint, high_tick bigint
        """
        over_clause = f"OVER (PARTITION BY {GAME_COL} ORDER BY slot)"
        gap_ms_sql = (
            f"unix_millis(first_time) - unix_millis(lag(last_time) {over_clause})"
        )
        sessions_sql = f"""
            SELECT {GAME_COL}, min(first_time) AS first_time, max(last_time) AS last_time,
                   sum(records) AS records, min(low_tick) AS low_tick, max(high_tick) AS high_tick
            FROM (
                SELECT *, count_if(silence > {gap_seconds * 1000}) {over_clause} AS session
                FROM (SELECT *, {gap_ms_sql} AS silence FROM latest)
            )
            GROUP BY {GAME_COL}, session
        """
        self.revisions = RevisionTable(
            destination, ddl, [GAME_COL, "slot"], sessions_sql
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            _extract_timestamped_inserts(df)
            .where(col(GAME_COL).isNotNull())
            .groupBy(GAME_COL, period_number("time", self.gap_seconds).alias("slot"))
            .agg(
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
                count("*").alias("records"),
                F.min(TICK_COL).alias("low_tick"),
                F.max(TICK_COL).alias("high_tick"),
            )
        )


class GameTotals(UpdatingJob):
    """Maintains per-game totals of the current state.

    Each game's record keys are hashed into ``shards`` to spread a skewed game over many tasks.
    A batch updates the totals of the affected shards, and the view sums them per game.
    """

    SUMMED = [*TOTALS, "short_keys"]
    RECENCY = ["is_timed", "event_time", TICK_COL, *MESSAGE_ID_COLUMNS]

    def __init__(self, destination: Destination, shards: int = DEFAULT_SHARDS):
        super().__init__(destination)
        destination.pin(shards=shards)
        self.shards = shards
        metric_cols = ["record_keys", *self.SUMMED]
        ddl = f"{GAME_COL} string, shard int, {', '.join(f'{name} bigint' for name in metric_cols)}"
        sums_sql = ", ".join(f"sum({name}) AS {name}" for name in metric_cols)
        totals_sql = f"SELECT {GAME_COL}, {sums_sql} FROM latest GROUP BY {GAME_COL}"
        self.revisions = RevisionTable(
            destination, ddl, [GAME_COL, "shard"], totals_sql
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        records = parse_accepted_changes(df).select(
            GAME_COL,
            compute_shard_id(RECORD_KEY_COL, self.shards).alias("shard"),
            RECORD_KEY_COL,
            col("event_time").isNotNull().alias("is_timed"),
            null_to_zero("event_time").alias("event_time"),
            *(TICK_COL, *MESSAGE_ID_COLUMNS),
            *(
                null_to_zero(column).cast("bigint").alias(name)
                for name, column in TOTALS.items()
            ),
        )
        records = records.withColumn(
            "short_keys", expr("CAST(demand > capacity AS bigint)")
        )
        state_dtypes = dict(records.drop(GAME_COL, "shard").dtypes)
        order_kwargs = {"recency": self.RECENCY}
        update_state = partial(
            total_current,
            held=[*state_dtypes],
            summed=self.SUMMED,
            keys=[RECORD_KEY_COL],
        )
        return (
            records.mapInPandas(
                partial(newest, keys=STATE_KEY, **order_kwargs), records.schema
            )
            .groupBy(GAME_COL, "shard")
            .applyInPandasWithState(
                partial(update_state, **order_kwargs),
                f"{records.schema.toDDL()}, record_keys bigint",
                ", ".join(
                    f"{name} array<{dtype}>" for name, dtype in state_dtypes.items()
                ),
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
