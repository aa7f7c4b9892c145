"""Skew-resistant window operations that never sort all rows of a key in one task.

A standard window shuffles all rows of a key to one task. These operators split each key's rows
into segments, process the segments in parallel, and exchange only a few rows per segment.
The results match the standard window exactly for any segmentation, provided that each segment
is a contiguous range in the sort order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    when,
)

from beltline.functions.numbers import total, integer_divide
from beltline.operators.skew import compute_task_count
from beltline.sources.storage import materialize

# About 19 hours of game time, or four million message offsets.
SEGMENT_WIDTH = 1 << 22
# Inventory entries compared per task, sized to keep the hash table under 100 MB.
ENTRIES_PER_TASK = 1_000_000

_SEGMENT_COL = "_segment"

Ordering = Sequence[Column | str]
Aggregate = tuple[Callable[[str], Column], Column]


def compute_segment_id(position: Column | str, width: int = SEGMENT_WIDTH) -> Column:
    """Map an integer position, such as a tick, to a monotonically non-decreasing segment ID."""
    return integer_divide(position, width)


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    segment: Column,
    columns: Callable[[WindowSpec], dict[str, Column]],
    depth: int = 1,
    near_edge: Column | None = None,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``depth`` rows within each key.

    For a range-based lookback, pass ``near_edge``. It must be -1 for rows within that range of
    a segment's start and 1 for rows within that range of its end.
    """
    segment_window = Window.partitionBy(*keys, _SEGMENT_COL).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    is_head = row_number().over(segment_window) <= depth
    is_tail = lead(lit(False), depth, True).over(segment_window)
    if near_edge is not None:
        is_head = is_head | near_edge.eqNullSafe(-1)
        is_tail = is_tail | near_edge.eqNullSafe(1)

    segmented_df = df.withColumn(_SEGMENT_COL, segment).withColumns(
        {"_opens": is_head, "_closes": is_tail, **columns(segment_window)}
    )
    # A segment's head rows look back into earlier segments, but only need their tail rows.
    head_df = (
        segmented_df.filter("_opens OR _closes")
        .withColumns(columns(key_window))
        .filter("_opens")
    )
    return (
        segmented_df.filter("NOT _opens")
        .unionByName(head_df)
        .drop(_SEGMENT_COL, "_opens", "_closes")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], position: str, name: str
) -> DataFrame:
    """Add column ``name`` with the key's previous integer ``position``, null on its first row."""
    return with_lookback(
        df,
        keys,
        [position],
        compute_segment_id(position),
        lambda window: {name: lag(position).over(window)},
    )


def with_trailing_range(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    span: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    width: int = SEGMENT_WIDTH,
) -> DataFrame:
    """Add window ``columns`` that look back one row, or up to ``span`` along ``position``."""
    width = max(width, 2 * span)
    offset = pmod(position, lit(width))
    near_edge = when(offset < span, -1).when(offset >= width - span, 1)
    return with_lookback(
        df, keys, [position], col(position) - offset, columns, near_edge=near_edge
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    segment: Column,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, null if there is no prior value.

    Each keyword maps a new column name to ``(function, value)``, where the function is
    ``F.sum``, ``F.min`` or ``F.max``. ``segment`` must be non-decreasing along ``order_by``.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregates.items()
        }

    value_cols = {name: value for name, (_, value) in aggregates.items()}
    segmented_df = df.withColumns(
        {_SEGMENT_COL: segment, "_is_own": lit(True), **value_cols}
    )
    # Prepend one extra row to each segment, holding the aggregates of all earlier segments.
    prefix_df = (
        segmented_df.groupBy(*keys, _SEGMENT_COL)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(_SEGMENT_COL))
        )
        .withColumn("_is_own", lit(False))
    )
    segment_window = Window.partitionBy(*keys, _SEGMENT_COL).orderBy(
        "_is_own", *order_by
    )
    return (
        segmented_df.unionByName(prefix_df, allowMissingColumns=True)
        .withColumns(aggregate_preceding(segment_window))
        .filter("_is_own")
        .drop(_SEGMENT_COL, "_is_own")
    )


def compare_consecutive_versions(
    df: DataFrame,
    key: str,
    tick: str,
    identity: Sequence[str],
    value: Column,
    present: Column,
) -> DataFrame:
    """Compare each version of a key's inventory with the previous version.

    A version is the set of rows sharing a ``key`` and ``tick``; its entries are the rows matching
    ``present``. For every version after the first, the result has one row per ``identity`` found
    in it or its predecessor, with ``previous_tick``, the flags ``is_present`` and ``was_present``,
    and the maximum ``value`` in each version as ``value_now`` and ``value_before``.
    """
    versions_df = materialize(
        df.groupBy(key, tick).agg(count_if(present).alias("_entries"))
    )
    (entry_count,) = versions_df.select(total("_entries")).first()
    pairs_df = with_previous(versions_df.drop("_entries"), [key], tick, "previous_tick")
    # A version appears in two comparisons: once as the current version and once as the previous.
    pair_sides_df = pairs_df.filter(col("previous_tick").isNotNull()).withColumn(
        "_side", explode(array(tick, "previous_tick"))
    )
    entries_df = df.filter(present).select(
        key, col(tick).alias("_side"), *identity, value.alias("_value")
    )
    is_current = col("_side") == col(tick)
    task_count = compute_task_count(df.sparkSession, 2 * entry_count, ENTRIES_PER_TASK)
    # Repartition first: map-side aggregation would hold a whole input split's entries in memory.
    return (
        entries_df.join(materialize(pair_sides_df), [key, "_side"])
        .repartition(task_count, key, tick, *identity)
        .groupBy(key, tick, "previous_tick", *identity)
        .agg(
            bool_or(is_current).alias("is_present"),
            bool_or(~is_current).alias("was_present"),
            F.max(when(is_current, col("_value"))).alias("value_now"),
            F.max(when(~is_current, col("_value"))).alias("value_before"),
        )
    )
