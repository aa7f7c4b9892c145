"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous supersteps.

Each superstep range-sorts the pending pieces together with the gaps (free space) of the open
sequences, largest first. Bracket matching over the sorted rows, with gaps as opening brackets and
pieces as closing brackets, pairs each piece with the smallest gap that fits and is not taken by
an earlier piece. Each task sweeps its own partition and needs only its starting bracket depth.
The longest unmatched pieces open new sequences, and the gaps are updated for the next superstep.
The number of supersteps is logarithmic in the capacity and does not grow with the data size.

A gap that can hold several pieces of the longest pending length exposes that many slots at once,
so that short pieces do not need one superstep each.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from beltline.llm.texts import spare_name
from beltline.operators.joins import union_all
from beltline.sources.storage import MaterializationScope, materialize

# A piece is large if at most this many fit in a sequence. Large pieces leave gaps big enough to
# justify deferring shorter pieces.
LARGE_PIECES = 4


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack ``pieces`` by their ``length`` column, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and are filled contiguously.
    Pieces of equal length are assigned in input order, and duplicate rows are packed separately.
    Both added columns are null if the length is null or not positive. A piece longer than
    ``capacity`` raises ``ValueError``. Empty input gives empty output. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    id_col = spare_name("piece")
    with MaterializationScope(pieces.sparkSession) as scope:
        pieces_with_id = scope.keep(
            pieces.drop("sequence_id", "offset").withColumn(
                id_col, monotonically_increasing_id()
            )
        )
        state = pieces_with_id.filter("length > 0").selectExpr(
            "CAST(length AS long) AS size", "false AS is_gap", f"{id_col} AS id"
        )
        batches = [
            state.selectExpr("id", "id AS sequence_id", "size AS offset").limit(0)
        ]
        n_sequences, sorted_df = 0, None
        while True:
            sorted_df = scope.keep(
                _range_partition_and_sort(state), replacing=sorted_df
            )
            runs = _runs(sorted_df)
            if all(run.is_gap for run in runs):
                break
            plan = _plan_sweep(runs, capacity, n_sequences)
            step_df = scope.keep(_run_superstep(sorted_df, plan, capacity))
            batches.append(
                step_df.filter("offset IS NOT NULL").select(
                    "id", "sequence_id", "offset"
                )
            )
            if plan.is_last:
                break
            state, n_sequences = _next_state(step_df, plan.shortest), plan.sequences
        assignments = union_all(batches).withColumnRenamed("id", id_col)
        return materialize(
            pieces_with_id.join(assignments, id_col, "left").drop(id_col)
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id``, concatenated ``token_ids`` and piece ``offsets`` for each sequence.

    ``packed`` is the output of ``pack_best_fit`` and must have a binary ``token_ids`` column.
    """
    parts = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("p"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("p.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        col("p.offset").alias("offsets"),
    )


def _range_partition_and_sort(state: DataFrame) -> DataFrame:
    """Sort globally, adding the partition id as ``task`` and a row id as ``place``.

    ``place`` increases in sort order and is consecutive within a partition.
    """
    sort_keys = desc("size"), desc("is_gap"), asc("id")
    return (
        state.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"task": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )


def _runs(sorted_df: DataFrame) -> list[Row]:
    """Collect each partition's runs of rows with equal ``size`` and ``is_gap``, in sort order.

    The number of runs is at most twice the capacity plus one per partition.
    """
    runs = sorted_df.groupBy("task", "size", "is_gap").agg(
        F.min("place").alias("first"), count("*").alias("rows")
    )
    return sorted(runs.collect(), key=lambda run: run.first)


@dataclass(frozen=True)
class _SweepPlan:
    """Cross-partition state needed by the tasks of a superstep."""

    carries: pa.Table
    longest: int
    shortest: int
    sequences: int  # total number of sequences after this superstep
    is_last: bool


def _plan_sweep(runs: list[Row], capacity: int, n_sequences: int) -> _SweepPlan:
    """Compute the running count of free slots across runs and assign ids to new sequences.

    The longest unmatched pieces open new sequences, each with as many as are guaranteed to fit.
    Large pieces do so one size class at a time: two per sequence, then three, and so on. For
    shorter pieces, the range of eligible lengths widens towards a factor of two.
    """
    lengths = [run.size for run in runs if not run.is_gap]
    longest = lengths[0]
    if longest > capacity:
        raise ValueError(f"a piece of {longest} tokens does not fit into {capacity}")
    size_class = capacity // longest
    length_cutoff = capacity // (size_class + max(1, size_class - LARGE_PIECES))

    carries, depth, pending = [], 0, 0
    per_sequence = 0
    first_sequence = n_sequences
    n_assigned = 0
    for run in runs:
        carry = {
            "task": run.task,
            "size": run.size,
            "is_gap": run.is_gap,
            "first": run.first,
        }
        carry |= {"depth": depth, "slots": 1, "first_sequence": -1, "opened": 0}
        if run.is_gap:
            carry["slots"] = max(1, run.size // longest)
            depth += carry["slots"] * run.rows
        else:
            unmatched = max(0, run.rows - depth)
            depth = max(0, depth - run.rows)
            if run.size > length_cutoff:
                if capacity // run.size != per_sequence:
                    per_sequence = capacity // run.size
                    first_sequence = n_sequences
                    n_assigned = 0
                carry |= {"first_sequence": first_sequence, "opened": n_assigned}
                n_assigned += unmatched
                n_sequences = first_sequence - (-n_assigned // per_sequence)
            else:
                pending += unmatched
        carries.append(carry)
    return _SweepPlan(
        pa.Table.from_pylist(carries), longest, lengths[-1], n_sequences, not pending
    )


def _run_superstep(sorted_df: DataFrame, plan: _SweepPlan, capacity: int) -> DataFrame:
    """Run one superstep and return all pieces and gaps, with ``offset`` set for assigned pieces.

    The last row of each sequence also holds its remaining capacity in ``left``.
    """
    carries = broadcast(sorted_df.sparkSession.createDataFrame(plan.carries))
    brackets = (
        sorted_df.join(carries, ["task", "size", "is_gap"])
        .withColumn("slot", explode(expr("sequence(1, slots)")))
        .withColumn(
            "level",
            expr("depth + IF(is_gap, (place - first) * slots + slot, first - place)"),
        )
    )
    # Gaps and pieces alternate within a level, and each run crosses a level at most once.
    # There are no gaps below level 1, so those pieces need not share a window partition.
    level_window = Window.partitionBy(expr("IF(level > 0, level, -id)")).orderBy(
        "place"
    )
    matched_gap = lag(struct("id", "size")).over(level_window)
    new_sequence = struct(
        expr(f"first_sequence + (opened - level) DIV ({capacity} DIV size)").alias(
            "id"
        ),
        lit(capacity).cast("long").alias("size"),
    )
    target = (
        when(col("is_gap"), struct("id", "size"))
        .when(col("level") > 0, matched_gap)
        .when(col("first_sequence") >= 0, new_sequence)
    )
    matched = brackets.select(
        "id", "size", "is_gap", "place", "slot", target.alias("home")
    )

    # Each unassigned piece gets its own window partition.
    window = Window.partitionBy("home.id", expr("IF(home IS NULL, id, NULL)")).orderBy(
        "place"
    )
    used = F.sum(expr("IF(is_gap, 0, size)")).over(window)
    remaining = col("home.size") - used
    return matched.filter("slot = 1").select(
        "id",
        "size",
        col("home.id").alias("sequence_id"),
        when(~col("is_gap"), capacity - remaining - col("size")).alias("offset"),
        when(lead("place").over(window).isNull(), remaining).alias("left"),
    )


def _next_state(step_df: DataFrame, min_length: int) -> DataFrame:
    """Return the unassigned pieces and the gaps of at least ``min_length`` tokens."""
    return step_df.filter(f"sequence_id IS NULL OR left >= {min_length}").selectExpr(
        "coalesce(left, size) AS size",
        "sequence_id IS NOT NULL AS is_gap",
        "coalesce(sequence_id, id) AS id",
    )
