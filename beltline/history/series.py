"""Time series in game time.

A reading is keyed by game, product, planet and tick. Duplicate readings are merged by taking the
maximum of each metric. A series is one product's readings on one planet.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    greatest,
    lag,
    lit,
    pmod,
    struct,
    try_divide,
    try_subtract,
    var_pop,
    when,
)

from beltline.functions.numbers import total
from beltline.functions.times import DAY, period_number
from beltline.history.state import filter_has_game, filter_has_game_and_time
from beltline.operators.medians import exact_median
from beltline.operators.sequences import (
    SEGMENT_WIDTH,
    compare_consecutive_versions,
    compute_segment_id,
    with_preceding_aggregates,
    with_previous,
    with_trailing_range,
)
from beltline.records import GAME_COL, TICK_COL, TICKS_PER_HOUR, TICKS_PER_MINUTE
from beltline.sources.storage import materialize

SERIES_KEY = [GAME_COL, "product", "planet"]
FIVE_MINUTES = 5 * TICKS_PER_MINUTE


def get_readings(history: DataFrame, *metrics: str) -> DataFrame:
    """Return one row per reading, with the maximum of each of the given ``metrics``."""
    max_metrics = (F.max(metric).alias(metric) for metric in metrics)
    return filter_has_game(history).groupBy(*SERIES_KEY, TICK_COL).agg(*max_metrics)


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Summarize additions, removals and capacity changes since each game's previous snapshot."""
    diffs = compare_consecutive_versions(
        filter_has_game(history),
        key=GAME_COL,
        tick=TICK_COL,
        identity=["product", "planet"],
        value=col("production_theoretical"),
        present=lit(True),
    )
    return diffs.groupBy(GAME_COL, TICK_COL, "previous_tick").agg(
        count_if(~col("was_present")).alias("added"),
        count_if(~col("is_present")).alias("dropped"),
        count_if(col("value_now") != col("value_before")).alias("resized"),
        (total("value_now") - total("value_before")).alias("capacity_change"),
    )


def find_stall_periods(history: DataFrame, min_readings: int = 3) -> DataFrame:
    """Find runs of at least ``min_readings`` readings with installed capacity but zero output."""
    is_stalled = (col("production_actual") == 0) & (col("production_theoretical") > 0)
    readings = get_readings(
        history, "production_actual", "production_theoretical"
    ).withColumn("stalled", is_stalled.eqNullSafe(True))
    # Gaps and islands: the tick of the next non-stalled reading identifies each stall period.
    with_next_tick = with_preceding_aggregates(
        readings,
        SERIES_KEY,
        [desc(TICK_COL)],
        -compute_segment_id(TICK_COL),
        next_tick=(F.min, when(~col("stalled"), col(TICK_COL))),
    )
    return (
        with_next_tick.filter("stalled")
        .groupBy(*SERIES_KEY, "next_tick")
        .agg(
            F.min(TICK_COL).alias("start_tick"),
            F.max(TICK_COL).alias("end_tick"),
            count("*").alias("readings"),
            F.max("production_theoretical").alias("peak_capacity"),
        )
        .filter(col("readings") >= min_readings)
        .select(
            *SERIES_KEY,
            "start_tick",
            "end_tick",
            "readings",
            "peak_capacity",
            "next_tick",
        )
    )


def cumulative_output(history: DataFrame, max_gap: int = FIVE_MINUTES) -> DataFrame:
    """Return total production, consumption and theoretical production per series.

    Each rate applies since the previous reading. Gaps above ``max_gap`` ticks are treated as
    unobserved and excluded.
    """
    rates = {
        "produced": "production_actual",
        "consumed": "consumption_actual",
        "possible": "production_theoretical",
    }
    gap = try_subtract(TICK_COL, "previous_tick")
    observed_ticks = when(gap <= max_gap, gap).cast("double")
    amounts = {
        "minutes": observed_ticks,
        **{name: observed_ticks * col(rate) for name, rate in rates.items()},
    }
    return (
        with_previous(
            get_readings(history, *rates.values()),
            SERIES_KEY,
            TICK_COL,
            "previous_tick",
        )
        .groupBy(SERIES_KEY)
        .agg(
            *(
                (total(amount) / TICKS_PER_MINUTE).alias(name)
                for name, amount in amounts.items()
            )
        )
    )


def moving_production(history: DataFrame, span: int = FIVE_MINUTES) -> DataFrame:
    """Return each reading's output change and rolling mean and peak output over ``span`` ticks."""
    output = col("production_actual")

    def build_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(1 - span, 0)
        return {
            "samples": count(output).over(trailing_window),
            "mean_output": avg(output).over(trailing_window),
            "peak_output": F.max(output).over(trailing_window),
            "output_change": output.cast("bigint") - lag(output).over(window),
        }

    return with_trailing_range(
        get_readings(history, "production_actual"),
        SERIES_KEY,
        TICK_COL,
        span,
        build_rolling_metrics,
    )


def capacity_trend(history: DataFrame, min_readings: int = 3) -> DataFrame:
    """Compute least-squares slopes of capacity and demand per hour of game time, for each series.

    Moments are computed per tick segment, relative to the segment start, and then pooled. This
    avoids converting large ticks to floating point and needs only one pass over the readings.
    """
    metrics = {
        "capacity": "production_theoretical",
        "demand": "consumption_theoretical",
    }
    offset = pmod(TICK_COL, lit(SEGMENT_WIDTH))

    def compute_moments(metric: str) -> Column:
        return struct(
            avg(metric).alias("mean"),
            covar_pop(offset, metric).alias("covariance"),
            F.min(metric).alias("low"),
            F.max(metric).alias("high"),
        )

    segments = (
        get_readings(history, *metrics.values())
        .dropna()
        .groupBy(*SERIES_KEY, (col(TICK_COL) - offset).alias("start"))
        .agg(
            count("*").alias("weight"),
            avg(offset).alias("centre"),
            var_pop(offset).alias("variance"),
            *(compute_moments(metric).alias(name) for name, metric in metrics.items()),
        )
    )
    series_window = Window.partitionBy(SERIES_KEY)
    weight = col("weight")
    shift = col("shift")
    centre = col("centre")
    series_centre = F.sum(weight * centre).over(series_window) / F.sum(weight).over(
        series_window
    )

    def compute_slope(moments: Column) -> Column:
        sum_of_products = F.sum(
            weight * (moments["covariance"] + shift * moments["mean"])
        )
        sum_of_squares = F.sum(weight * (col("variance") + shift * shift))
        is_constant = F.min(moments["low"]) == F.max(moments["high"])
        slope_per_tick = when(is_constant, 0.0).otherwise(
            try_divide(sum_of_products, sum_of_squares)
        )
        return slope_per_tick * TICKS_PER_HOUR

    return (
        segments.withColumn(
            "centre", col("start") - F.min("start").over(series_window) + centre
        )
        .withColumn("shift", centre - series_centre)
        .groupBy(SERIES_KEY)
        .agg(
            F.sum(weight).alias("readings"),
            *(compute_slope(col(name)).alias(f"{name}_slope") for name in metrics),
        )
        .filter(col("readings") >= min_readings)
    )


def detect_production_anomalies(
    history: DataFrame, mad_threshold: int = 5, min_readings: int = 5
) -> DataFrame:
    """Return readings more than ``mad_threshold`` MADs from their series' median.

    The MAD (median absolute deviation) is clamped to at least 1, so that minor fluctuations in a
    steady series are not flagged.
    """
    readings = get_readings(history, "production_actual").dropna()
    medians = (
        exact_median(readings, SERIES_KEY, "production_actual")
        .filter(col("samples") >= min_readings)
        .select(*SERIES_KEY, col("median").alias("median_output"))
    )
    with_median = materialize(readings.join(medians, SERIES_KEY))
    deviation = col("production_actual") - col("median_output")
    # A median of integers is a multiple of 0.5, so doubling the deviations makes them integers.
    doubled_deviations = with_median.withColumn(
        "doubled", F.abs(2 * deviation).cast("bigint")
    )
    series_mad = exact_median(doubled_deviations, SERIES_KEY, "doubled").select(
        *SERIES_KEY, (col("median") / 2).alias("spread")
    )
    return (
        with_median.join(series_mad, SERIES_KEY)
        .filter(F.abs(deviation) > mad_threshold * greatest("spread", lit(1)))
        .withColumn("kind", when(deviation > 0, "spike").otherwise("dip"))
    )


def find_out_of_order_snapshots(history: DataFrame) -> DataFrame:
    """Find snapshots first loaded after one with a higher tick: reloaded saves or late arrivals."""
    snapshots = (
        filter_has_game_and_time(history)
        .groupBy(GAME_COL, TICK_COL)
        .agg(F.min("event_time").alias("loaded_at"))
    )
    load_order = ["loaded_at", TICK_COL]
    return (
        with_preceding_aggregates(
            snapshots,
            [GAME_COL],
            load_order,
            period_number("loaded_at", DAY),
            previous=(F.max, struct(*load_order)),
            high_tick=(F.max, col(TICK_COL)),
        )
        .withColumn("previous_tick", col("previous")[TICK_COL])
        .filter(col(TICK_COL) < col("previous_tick"))
        .select(GAME_COL, TICK_COL, "loaded_at", "previous_tick", "high_tick")
    )
