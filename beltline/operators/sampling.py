"""Downsample each key's ticks so that consecutive samples are a minimum gap apart.

Each sample depends on the previous one, but the scan can still be parallelized. Ticks are split
into blocks of bounded size, and only the first few ticks of a block can be its entry point (its
first sample). Each block precomputes the last sample for every candidate entry point; a
sequential pass with one step per block resolves the actual entry points; and all blocks are then
sampled from those entry points in parallel.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array

from beltline.operators.sequences import compute_segment_id
from beltline.records import SNAPSHOT_GAP_TICKS
from beltline.sources.storage import materialize

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAPS_PER_BLOCK = 1024


def sample_min_gap(
    df: DataFrame,
    key: str,
    tick: str,
    gap: int = SNAPSHOT_GAP_TICKS,
    gaps_per_block: int = GAPS_PER_BLOCK,
) -> DataFrame:
    """Return ``(key, tick)`` pairs at least ``gap`` after the last sampled tick (initially 0)."""
    return sampling_report(df, key, tick, gap, gaps_per_block).select(key, tick)


def sampling_report(
    df: DataFrame,
    key: str,
    tick: str,
    gap: int = SNAPSHOT_GAP_TICKS,
    gaps_per_block: int = GAPS_PER_BLOCK,
) -> DataFrame:
    """Return sampled ticks with the ``gap`` and ``skipped`` count since the previous sample."""
    ticks_df = df.select(
        col(key).alias("key"), col(tick).cast("bigint").alias("tick")
    ).dropna()
    blocks_df = materialize(
        ticks_df.groupBy(
            "key", compute_segment_id("tick", gap * gaps_per_block).alias("block")
        )
        .agg(sort_array(collect_set("tick")).alias("ticks"))
        .withColumn("routes", _build_block_transitions("ticks", gap))
    )
    with_entry_df = blocks_df.drop("routes").join(
        _resolve_block_entry_points(blocks_df, gap), ["key", "block"]
    )
    sampled_df = with_entry_df.withColumn(
        "places", _compute_sampled_indices("ticks", "entry", gap)
    )
    samples_expr = """
        inline(transform(places, (place, turn) -> (
            ticks[place] AS tick,
            ticks[place] - IF(turn = 0, mark, ticks[places[turn - 1]]) AS gap,
            place + IF(turn = 0, passed, -1 - places[turn - 1]) AS skipped)))
    """
    return sampled_df.selectExpr("key", samples_expr).toDF(key, tick, "gap", "skipped")


def _find_next_indices(ticks: np.ndarray, gap: int) -> np.ndarray:
    """Map each index to that of the first tick at least ``gap`` later, or to itself if none."""
    offsets = ticks - ticks[0]
    next_indices = np.searchsorted(offsets, offsets + gap)
    return np.where(next_indices < len(ticks), next_indices, np.arange(len(ticks)))


def _build_block_transitions(ticks_col: str, gap: int) -> Column:
    """Map each candidate ``first`` sample of a block to the resulting ``last`` sample.

    ``left`` counts the ticks after ``last``, and ``size`` counts all ticks in the block.
    """

    def compute_transitions(ticks: np.ndarray) -> dict:
        last_idx = _find_next_indices(ticks, gap)
        while not np.array_equal(last_idx, last_idx[last_idx]):
            last_idx = last_idx[last_idx]
        last_idx = last_idx[: bisect_left(ticks, max(int(ticks[0]), 0) + gap) + 1]
        transitions = {
            "first": ticks[: len(last_idx)],
            "last": ticks[last_idx],
            "left": len(ticks) - 1 - last_idx,
        }
        return transitions | {"size": len(ticks)}

    @arrow_udf(
        "first array<bigint>, last array<bigint>, left array<bigint>, size bigint"
    )
    def transitions_udf(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [compute_transitions(block.values.to_numpy()) for block in blocks]
        )

    return transitions_udf(ticks_col)


def _resolve_block_entry_points(blocks_df: DataFrame, gap: int) -> DataFrame:
    """Return the index of each block's first sample, omitting blocks that have no samples.

    ``mark`` is the previous sampled tick, and ``passed`` counts the ticks skipped since then in
    earlier blocks. Blocks are streamed in order, so a task never holds a whole key in memory.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, last_sample, skipped = None, 0, 0
        for batch in batches:
            entry_states = np.full((3, len(batch)), -1)
            for row_idx, block in enumerate(batch.to_pylist()):
                if block["key"] != current_key:
                    current_key = block["key"]
                    last_sample = 0
                    skipped = 0
                if (entry_idx := bisect_left(block["first"], last_sample + gap)) < len(
                    block["first"]
                ):
                    entry_states[:, row_idx] = entry_idx, last_sample, skipped
                    last_sample = block["last"][entry_idx]
                    skipped = block["left"][entry_idx]
                else:
                    skipped += block["size"]
            column_names = ["key", "block", "entry", "mark", "passed"]
            yield pa.record_batch(
                [batch["key"], batch["block"], *entry_states], column_names
            )

    transitions_df = blocks_df.select("key", "block", "routes.*")
    sorted_df = transitions_df.repartition("key").sortWithinPartitions("key", "block")
    schema = f"{blocks_df.select('key', 'block').schema.toDDL()}, entry long, mark long, passed long"
    return sorted_df.mapInArrow(scan_blocks, schema).filter("entry >= 0")


def _compute_sampled_indices(ticks_col: str, entry_col: str, gap: int) -> Column:
    """Find a block's sampled indices by pointer jumping, doubling the known prefix each step."""

    def sample_block(ticks: np.ndarray, entry_idx: int) -> np.ndarray:
        indices = np.array([entry_idx])
        jump = _find_next_indices(ticks, gap)
        while jump[indices[-1]] != indices[-1]:
            indices = np.concatenate((indices, jump[indices]))
            jump = jump[jump]
        return indices[: indices.argmax() + 1]

    @arrow_udf("array<bigint>")
    def sampled_indices_udf(blocks: pa.Array, entry_indices: pa.Array) -> pa.Array:
        pairs = zip(blocks, entry_indices.to_pylist())
        return pa.array(
            [
                sample_block(block.values.to_numpy(), entry_idx)
                for block, entry_idx in pairs
            ]
        )

    return sampled_indices_udf(ticks_col, entry_col)
