"""Graph algorithms applied independently to each graph identified by the non-null ``keys``.

Telemetry contains many graphs, nearly all small. Graphs within a size threshold are shuffled once
and processed inside tasks, regardless of iteration count. Larger graphs fall back to distributed
joins, which give the same result. Node ids are non-null 64-bit integers.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beltline.graphs import by_joins, in_task
from beltline.sources.storage import materialize

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(in_task)

# Maximum rows per graph for in-task processing; lower where the output can be quadratic.
MAX_TASK_ROWS = 200_000
MAX_TASK_ROWS_FOR_PAIRS = 2_000


def reachable(
    links: DataFrame, keys: Sequence[str], max_task_rows: int = MAX_TASK_ROWS_FOR_PAIRS
) -> DataFrame:
    """Return each ``target`` reachable from each start node (``source``), with minimum ``hops``.

    ``links`` has ``source``, ``target`` and ``is_start``, which marks the sources to search
    from. A start node reaches itself only through a cycle.
    """
    return _dispatch_by_graph_size(
        links.select(*keys, "source", "target", "is_start"),
        keys,
        "source bigint, target bigint, hops int",
        in_task.reachable,
        by_joins.reachable,
        max_task_rows,
    )


def find_cycles(
    links: DataFrame, keys: Sequence[str], max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return each ``node`` that lies on a cycle of edges from ``source`` to ``target``.

    Its ``loop_id`` is the minimum node id in its strongly connected component.
    """
    return _dispatch_by_graph_size(
        links.select(*keys, "source", "target"),
        keys,
        "node bigint, loop_id bigint",
        in_task.loops,
        by_joins.loops,
        max_task_rows,
    )


def leaf_amounts(
    links: DataFrame, keys: Sequence[str], max_task_rows: int = MAX_TASK_ROWS_FOR_PAIRS
) -> DataFrame:
    """Return the total ``amount`` of each leaf (``target``) required per unit of each ``source``.

    ``links`` is a bill of materials: the ``amount`` of a ``target`` used directly by a ``source``.
    Nodes whose expansion reaches a cycle are omitted.
    """
    return _dispatch_by_graph_size(
        links.select(*keys, "source", "target", col("amount").cast("double")),
        keys,
        "source bigint, target bigint, amount double",
        in_task.leaf_amounts,
        by_joins.leaf_amounts,
        max_task_rows,
    )


def page_rank(
    links: DataFrame,
    keys: Sequence[str],
    iterations: int = 20,
    damping: float = 0.85,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node``, given distinct ``source`` to ``target`` edges.

    A dangling node (one with no outgoing edges) distributes its score evenly across its graph.
    """
    return _dispatch_by_graph_size(
        links.select(*keys, "source", "target"),
        keys,
        "node bigint, score double",
        partial(in_task.page_rank, iterations=iterations, damping=damping),
        partial(by_joins.page_rank, iterations=iterations, damping=damping),
        max_task_rows,
    )


def derivation_depth(
    rules: DataFrame, keys: Sequence[str], max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return the minimum derivation ``depth`` of each ``node``, or null if it is not derivable.

    A rule derives its ``outputs`` once all its ``inputs`` have a depth. The resulting depth is
    the maximum input depth plus ``steps``.
    """
    return _dispatch_by_graph_size(
        rules.select(*keys, "inputs", "outputs", "steps"),
        keys,
        "node bigint, depth int",
        in_task.derivation_depth,
        by_joins.derivation_depth,
        max_task_rows,
    )


def throttled_supply(
    lines: DataFrame,
    keys: Sequence[str],
    iterations: int,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Return ``capacity`` per produced ``node``, and its ``supply`` after propagating shortages.

    Each row holds the amount of a ``node`` that is ``produced`` and ``consumed`` by machines that
    consume exactly the nodes in ``inputs``. Each iteration throttles those machines to the lowest
    supply-to-demand ratio among their inputs.
    """
    return _dispatch_by_graph_size(
        lines.select(*keys, "inputs", "node", "produced", "consumed"),
        keys,
        "node bigint, capacity bigint, supply double",
        partial(in_task.throttled_supply, iterations=iterations),
        partial(by_joins.throttled_supply, iterations=iterations),
        max_task_rows,
    )


def sharing_groups(
    usage: DataFrame, keys: Sequence[str], max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Find the connected components of the bipartite graph of ``member`` and ``resource`` pairs.

    Returns every member and resource once, as ``node`` and ``is_member``, with the minimum member
    id in its component as ``group_id``.
    """
    return _dispatch_by_graph_size(
        usage.select(*keys, "member", "resource"),
        keys,
        "node bigint, is_member boolean, group_id bigint",
        in_task.sharing_groups,
        by_joins.sharing_groups,
        max_task_rows,
    )


def _dispatch_by_graph_size(
    df: DataFrame,
    keys: Sequence[str],
    result_ddl: str,
    kernel: in_task.Kernel,
    solve_by_joins: Callable[[DataFrame, list[str]], DataFrame],
    max_task_rows: int,
) -> DataFrame:
    keys = list(keys)
    schema = StructType(
        [*df.select(keys).schema.toNullable(), *StructType.fromDDL(result_ddl)]
    )
    solve_batches = partial(
        in_task.solve_batches,
        kernel=kernel,
        schema=to_arrow_schema(schema),
        rows_per_call=max_task_rows,
    )

    def solve_in_tasks(small_df: DataFrame) -> DataFrame:
        graph_rows = collect_list(struct(*small_df.drop(*keys).columns)).alias("rows")
        return small_df.groupBy(keys).agg(graph_rows).mapInArrow(solve_batches, schema)

    df = materialize(df)
    oversized_keys = df.groupBy(keys).count().where(col("count") > max_task_rows)
    if oversized_keys.isEmpty():
        return solve_in_tasks(df)
    large_df = materialize(df.join(oversized_keys, keys, "semi"))
    return solve_in_tasks(df.join(oversized_keys, keys, "anti")).unionByName(
        solve_by_joins(large_df, keys)
    )
