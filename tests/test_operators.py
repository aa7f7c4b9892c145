"""Verify that operators that split skewed keys match their unsplit equivalents."""

from collections import defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from beltline.operators.medians import exact_median
from beltline.operators.sampling import sample_min_gap, sampling_report
from beltline.operators.sequences import (
    compute_segment_id,
    with_lookback,
    with_preceding_aggregates,
    with_trailing_range,
)
from beltline.operators.skew import even_task_count
from tests.support import assert_same_rows, to_sorted_tuples


def key_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(scope="module")
def points(spark):
    """Return a DataFrame with dense, sparse, null and single-row keys, and some null values."""
    rng = Random(2)
    row_counts = {"dense": 500, "sparse": 25, None: 60, "single": 1}
    rows = [
        (key, at, rng.choice([None, *range(-20, 20)]))
        for key, row_count in row_counts.items()
        for at in rng.sample(range(-150, 450), row_count)
    ]
    return spark.createDataFrame(rows, "key string, at bigint, value int")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_lookback_matches_native_window(points, width):
    def build_columns(window):
        return {
            "third_last": lag("value", 3).over(window),
            "recent_sum": F.sum("value").over(window.rowsBetween(-3, 0)),
        }

    actual_df = with_lookback(
        points, ["key"], ["at"], compute_segment_id("at", width), build_columns, depth=3
    )
    assert_same_rows(actual_df, points.withColumns(build_columns(key_window())))


@pytest.mark.parametrize("width", [1, 25, 1000])
def test_trailing_range_matches_native_window(points, width):
    def build_columns(window):
        return {
            "previous": lag("value").over(window),
            "in_range": F.sum("value").over(window.rangeBetween(-10, 0)),
        }

    actual_df = with_trailing_range(points, ["key"], "at", 10, build_columns, width)
    assert_same_rows(actual_df, points.withColumns(build_columns(key_window())))


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_preceding_aggregates_match_native_window(points, width):
    agg_funcs = {"total": F.sum, "low": F.min, "high": F.max}
    aggregates = {name: (func, col("value")) for name, func in agg_funcs.items()}
    window = key_window().rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_preceding_aggregates(
            points, ["key"], ["at"], compute_segment_id("at", width), **aggregates
        ),
        points.withColumns(
            {name: func("value").over(window) for name, func in agg_funcs.items()}
        ),
    )


@pytest.mark.parametrize("bucket_width", [1, 4, 1000])
def test_exact_median(spark, bucket_width):
    rng = Random(4)
    groups = {n: rng.choices(range(-n * n, n * n + 1), k=n % 9 + 1) for n in range(60)}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    input_df = spark.createDataFrame(
        [*rows, (None, 1), (99, None)], "key int, value int"
    )
    assert_same_rows(
        exact_median(input_df, ["key"], "value", bucket_width),
        [(key, float(median(group)), len(group)) for key, group in groups.items()],
    )


@pytest.mark.parametrize(
    ("gap", "gaps_per_block"), [(1, 3), (7, 1), (7, 2), (7, 5), (40, 256)]
)
def test_blockwise_sampling_matches_sequential_scan(points, gap, gaps_per_block):
    last_sampled_at, expected = defaultdict(int), []
    for key, at, _ in points.filter("key IS NOT NULL").orderBy("at").collect():
        if at - last_sampled_at[key] >= gap:
            last_sampled_at[key] = at
            expected.append((key, at))
    sampled_df = sample_min_gap(points.union(points), "key", "at", gap, gaps_per_block)
    assert_same_rows(sampled_df, expected)


def test_sampling_measures_gap_from_last_sampled_tick_and_is_idempotent(spark):
    ticks = [("g", tick) for tick in (1799, 1900, 3650, 3700, 3700, 5400, 5500, 5501)]
    captures_df = spark.createDataFrame(ticks, "game string, tick bigint")
    report_df = sampling_report(captures_df, "game", "tick")
    assert to_sorted_tuples(report_df) == [
        ("g", 1900, 1900, 1),
        ("g", 3700, 1800, 1),
        ("g", 5500, 1800, 1),
    ]
    assert_same_rows(
        sample_min_gap(report_df, "game", "tick"), report_df.select("game", "tick")
    )


def test_sampling_handles_game_captured_at_every_tick(spark):
    ticks_df = spark.range(500_000).select(lit("hot").alias("game"), "id")
    sampled_df = sample_min_gap(ticks_df, "game", "id", gaps_per_block=50)
    assert_same_rows(sampled_df, [("hot", tick) for tick in range(1800, 500_000, 1800)])


def test_even_task_count_returns_none_for_skewed_key(spark):
    ids_df = spark.range(90_000)
    assert even_task_count(ids_df.selectExpr("id % 100 AS key"), ["key"]) >= 1
    assert (
        even_task_count(ids_df.selectExpr("greatest(id, 30000) AS key"), ["key"])
        is None
    )
