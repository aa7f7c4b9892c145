"""Per-key state update functions for the stateful streaming jobs. They run on executors.

Each has a reduction that is also applied map-side, so a hot key shuffles only the rows that can
affect the result. Numeric columns are never null, so pandas preserves their exact values.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Chunks = Iterator[pd.DataFrame]

RAISE, CLEAR = 1, -1


def record_highs(
    chunks: Chunks, keys: list[str], arrival: list[str], value: str
) -> Chunks:
    """Yield each chunk's rows that set a new maximum ``value`` for their key, in ``arrival`` order.

    If ``keys`` is empty, each chunk belongs to a single key. Such chunks are usually so small that
    pandas sort and groupby overhead would dominate, so NumPy is used instead.
    """
    for pdf in chunks:
        if keys:
            pdf = pdf.sort_values(arrival, ignore_index=True)
            running_max = pdf.groupby(keys, dropna=False)[value].cummax()
            yield pdf[pdf[value] == running_max].drop_duplicates([*keys, value])
        else:
            order = np.lexsort([pdf[name].to_numpy() for name in reversed(arrival)])
            running_max = np.maximum.accumulate(pdf[value].to_numpy()[order])
            _, first_indices = np.unique(running_max, return_index=True)
            yield pdf.take(order[first_indices])


def newest(chunks: Chunks, keys: list[str], recency: list[str]) -> Chunks:
    """Deduplicate each chunk, keeping the latest row per key according to ``recency``."""
    for pdf in chunks:
        yield pdf.sort_values(recency).drop_duplicates(keys, keep="last")


def follow_alert(
    _: tuple, chunks: Chunks, state: GroupState, arrival: list[str]
) -> Chunks:
    """Yield records that raise or clear an alert. State holds the last event time and verdict."""
    first_chunk, *other_chunks = chunks
    pdf = pd.concat([first_chunk, *other_chunks]) if other_chunks else first_chunk
    (in_order_pdf,) = record_highs([pdf], keys=[], arrival=arrival, value="event_time")
    event_times = in_order_pdf["event_time"].to_numpy()
    verdicts = in_order_pdf["verdict"].to_numpy()
    start, last_verdict = 0, CLEAR
    if state.exists:
        last_event_time, last_verdict = state.get
        start = event_times.searchsorted(last_event_time, side="right")
    if start < len(event_times):
        verdict_indices = start + np.flatnonzero(verdicts[start:])
        verdict_history = np.append(last_verdict, verdicts[verdict_indices])
        state.update((int(event_times[-1]), int(verdict_history[-1])))
        transition_indices = verdict_indices[
            verdict_history[1:] != verdict_history[:-1]
        ]
        if len(transition_indices):
            yield in_order_pdf.take(transition_indices)


def throttle(
    _: tuple, chunks: Chunks, state: GroupState, gap: int, **order: list[str]
) -> Chunks:
    """Yield captures at least ``gap`` ticks after the last one emitted.

    State holds the tick and sequence number of the last emitted capture.
    """
    (in_order_pdf,) = record_highs([pd.concat(chunks)], value="tick", **order)
    last_tick, prev_count = state.get if state.exists else (0, 0)
    ticks, indices = in_order_pdf["tick"].tolist(), []
    while (next_index := bisect_left(ticks, last_tick + gap)) < len(ticks):
        last_tick = ticks[next_index]
        indices.append(next_index)
    state.update((last_tick, prev_count + len(indices)))
    yield in_order_pdf.iloc[indices].assign(
        kept_no=range(prev_count + 1, prev_count + 1 + len(indices))
    )


def total_current(
    _: tuple,
    chunks: Chunks,
    state: GroupState,
    held: list[str],
    summed: list[str],
    **order,
) -> Chunks:
    """Yield one row of sums over a group's latest records. State stores their ``held`` columns."""
    (incoming_pdf,) = newest([pd.concat(chunks)], **order)
    state_pdfs = [pd.DataFrame(dict(zip(held, state.get)))] if state.exists else []
    (current_pdf,) = newest([pd.concat([*state_pdfs, incoming_pdf[held]])], **order)
    state.update(tuple(current_pdf[name].tolist() for name in held))
    yield incoming_pdf.head(1).assign(
        record_keys=len(current_pdf), **current_pdf[summed].sum()
    )
