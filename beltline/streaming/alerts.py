"""Jobs that monitor the change stream for underperforming production lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_micros, unix_micros, when
from pyspark.sql.streaming.state import GroupStateTimeout

from beltline.changes.envelopes import parse_accepted_changes
from beltline.functions.times import utc_day
from beltline.operators.medians import exact_median
from beltline.records import GAME_COL, RECORD_KEY_COL, STATE_KEY
from beltline.sources.lake import Destination
from beltline.sources.storage import materialize
from beltline.sources.topics import MESSAGE_ID_COLUMNS
from beltline.streaming.job import AppendingJob
from beltline.streaming.keyed_state import CLEAR, RAISE, follow_alert, record_highs

# Fractions of capacity: an alert is raised below the first and cleared at or above the second.
ALERT_RAISE_THRESHOLD = 0.25
ALERT_CLEAR_THRESHOLD = 0.5


class ShortageAlerts(AppendingJob):
    """Raises an alert when a line falls far below capacity, and clears it once it has recovered.

    Records are processed in arrival order, skipping any that is no newer than one already seen.
    The state for each key holds its latest load time and whether its alert is raised.
    """

    DDL = f"""
        {GAME_COL} string, {RECORD_KEY_COL} string, event_time bigint, transition string,
        production_actual int, production_theoretical int
    """

    def prepare(self, df: DataFrame) -> DataFrame:
        required_cols = ["event_time", "production_actual", "production_theoretical"]
        output = col("production_actual")
        capacity = col("production_theoretical")
        alert_action = (
            when(output < ALERT_RAISE_THRESHOLD * capacity, RAISE)
            .when(output >= ALERT_CLEAR_THRESHOLD * capacity, CLEAR)
            .otherwise(0)
        )
        records = (
            parse_accepted_changes(df)
            .dropna(subset=required_cols)
            .where(capacity > 0)
            .select(
                *STATE_KEY,
                *required_cols,
                unix_micros("msg_time").alias("arrived"),
                *MESSAGE_ID_COLUMNS,
            )
            .withColumn("verdict", alert_action)
        )
        order_kwargs = {"keys": STATE_KEY, "arrival": ["arrived", *MESSAGE_ID_COLUMNS]}
        return (
            records.mapInPandas(
                partial(record_highs, value="event_time", **order_kwargs),
                records.schema,
            )
            .groupBy(STATE_KEY)
            .applyInPandasWithState(
                partial(follow_alert, arrival=order_kwargs["arrival"]),
                records.schema,
                "taken_until bigint, verdict int",
                "append",
                GroupStateTimeout.NoTimeout,
            )
            .withColumn(
                "transition", expr(f"IF(verdict = {RAISE}, 'raised', 'cleared')")
            )
            .withColumn("day", utc_day(timestamp_micros("arrived")))
        )


def compute_output_baselines(history: DataFrame, min_samples: int = 5) -> DataFrame:
    """Return the median output as ``baseline`` for keys with at least ``min_samples`` samples."""
    medians = exact_median(history, STATE_KEY, "production_actual")
    eligible_medians = medians.where(col("samples") >= min_samples)
    return eligible_medians.select(*STATE_KEY, col("median").alias("baseline"))


class BaselineDrops(AppendingJob):
    """Stores, exactly once, every record whose output is below half of its key's baseline."""

    DDL = f"""
        partition_id bigint, msg_offset bigint, {GAME_COL} string, {RECORD_KEY_COL} string,
        production_actual int, baseline double
    """

    def __init__(self, destination: Destination, baselines: DataFrame):
        super().__init__(destination)
        # Materialize the baselines to avoid recomputing them for every micro-batch.
        self.baselines = materialize(baselines)

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            parse_accepted_changes(df)
            .join(self.baselines, STATE_KEY)
            .where(col("production_actual") < col("baseline") / 2)
            .withColumn("day", utc_day("msg_time"))
        )
