"""Graph algorithms implemented as iterative joins, for graphs too large for one task.

Every iteration is materialized to shared storage, which truncates lineage and bounds recomputation
after an executor is lost. An iteration's output is released once the next one supersedes it.
See ``algorithms`` for what each function computes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    least,
    lit,
    size,
)

from beltline.functions.numbers import null_to_zero
from beltline.sources.storage import MaterializationScope, materialize


def _distinct_nodes(df: DataFrame, keys: list[str], ids: Column) -> DataFrame:
    return df.select(*keys, explode(ids).alias("node")).distinct()


def reachable(links: DataFrame, keys: list[str]) -> DataFrame:
    """Run a breadth-first search from all start nodes in parallel, one hop per iteration."""
    pair_key = [*keys, "source", "target"]
    outgoing = links.select(*keys, col("source").alias("via"), "target")
    visited = frontier = (
        links.filter("is_start").select(pair_key).distinct().withColumn("hops", lit(1))
    )
    while not frontier.isEmpty():
        candidates = frontier.withColumnRenamed("target", "via").join(
            outgoing, [*keys, "via"]
        )
        candidates = candidates.select(
            *pair_key, (col("hops") + 1).alias("hops")
        ).distinct()
        frontier = materialize(candidates.join(visited, pair_key, "anti"))
        visited = visited.unionByName(frontier)
    return visited


def _find_min_ancestors(
    links: DataFrame, keys: list[str], src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` with the minimum id (``least``) among itself and its ancestors."""
    node_key = [*keys, "node"]
    labels = _distinct_nodes(links, keys, array(src_col, dst_col)).withColumn(
        "least", col("node")
    )
    with MaterializationScope(links.sparkSession) as scope:
        while True:
            propagated = labels.join(links.withColumnRenamed(src_col, "node"), node_key)
            candidates = labels.union(propagated.select(*keys, dst_col, "least"))
            new_labels = scope.keep(
                candidates.groupBy(node_key).agg(F.min("least").alias("least"))
            )
            if new_labels.join(labels, [*node_key, "least"], "anti").isEmpty():
                return materialize(new_labels)
            scope.release(labels)
            labels = new_labels


def loops(links: DataFrame, keys: list[str]) -> DataFrame:
    """Find nodes on cycles using forward-backward colouring.

    Nodes in a strongly connected component share their minimum ancestor and minimum descendant,
    so edges between nodes with different labels are dropped. When both labels are the same node,
    they identify a complete component.
    """
    node_key = [*keys, "node"]
    cycle_nodes = links.limit(0).toDF(*node_key, "loop_id")
    while not links.isEmpty():
        min_ancestors = _find_min_ancestors(links, keys, "source", "target").toDF(
            *node_key, "above"
        )
        min_descendants = _find_min_ancestors(links, keys, "target", "source").toDF(
            *node_key, "below"
        )
        labels = min_ancestors.join(min_descendants, node_key)
        label_key = [*keys, "above", "below"]
        labelled_edges = links.join(
            labels.withColumnRenamed("node", "source"), [*keys, "source"]
        )
        internal_edges = materialize(
            labelled_edges.join(
                labels.withColumnRenamed("node", "target"), [*label_key, "target"]
            )
        )
        cycle_nodes = cycle_nodes.union(
            internal_edges.filter("above = below").select(*keys, "source", "above")
        )
        links = internal_edges.filter("above != below").select(
            *keys, "source", "target"
        )
    return cycle_nodes.distinct()


def leaf_amounts(links: DataFrame, keys: list[str]) -> DataFrame:
    """Iteratively expand the nodes whose children are all leaves or already expanded."""
    expanded, pending = links.limit(0), links
    while True:
        pending_nodes = pending.select(*keys, col("source").alias("target"))
        blocked = pending.join(pending_nodes, [*keys, "target"], "semi").select(
            *keys, "source"
        )
        ready = materialize(pending.join(blocked, [*keys, "source"], "anti"))
        if ready.isEmpty():
            return expanded
        child_leaves = expanded.select(
            *keys,
            col("source").alias("target"),
            col("target").alias("leaf"),
            col("amount").alias("each"),
        )
        newly_expanded = (
            ready.join(child_leaves, [*keys, "target"], "left")
            .groupBy(*keys, "source", coalesce("leaf", "target").alias("target"))
            .agg(F.sum(col("amount") * coalesce("each", lit(1.0))).alias("amount"))
        )
        expanded = expanded.unionByName(materialize(newly_expanded))
        pending = links.join(expanded, [*keys, "source"], "anti")


def page_rank(
    links: DataFrame, keys: list[str], iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank by power iteration."""
    node_key = [*keys, "node"]
    outgoing = links.withColumnRenamed("source", "node")
    nodes = _distinct_nodes(links, keys, array("source", "target"))
    scores = (
        nodes.join(nodes.groupBy(keys).agg(count("*").alias("size")), keys)
        .join(
            outgoing.groupBy(node_key).agg(count("*").alias("out_links")),
            node_key,
            "left",
        )
        .withColumn("score", 1 / col("size"))
    )
    incoming_score = null_to_zero("passed") + null_to_zero("spread") / col("size")
    with MaterializationScope(links.sparkSession) as scope:
        checkpoint = None
        for _ in range(iterations):
            scores = checkpoint = scope.keep(scores, replacing=checkpoint)
            contributions = (
                scores.join(outgoing, node_key)
                .groupBy(*keys, col("target").alias("node"))
                .agg(F.sum(col("score") / col("out_links")).alias("passed"))
            )
            dangling_nodes = scores.filter(col("out_links").isNull())
            scores = (
                scores.join(contributions, node_key, "left")
                .join(
                    dangling_nodes.groupBy(keys).agg(F.sum("score").alias("spread")),
                    keys,
                    "left",
                )
                .withColumn(
                    "score", (1 - damping) / col("size") + damping * incoming_score
                )
                .drop("passed", "spread")
            )
        return materialize(scores.select(*node_key, "score"))


def derivation_depth(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Apply all rules repeatedly until the minimum depths converge."""
    node_key = [*keys, "node"]
    rule_inputs = rules.distinct().withColumn("node", explode_outer("inputs"))
    nodes = _distinct_nodes(rules, keys, concat("inputs", "outputs"))
    depths = nodes.withColumn("depth", lit(0)).limit(0)
    with MaterializationScope(rules.sparkSession) as scope:
        while True:
            new_depths = scope.keep(
                rule_inputs.join(depths, node_key, "left")
                .groupBy(rules.columns)
                .agg(
                    count("depth").alias("at_hand"),
                    null_to_zero(F.max("depth")).alias("ready_at"),
                )
                .filter(col("at_hand") == size("inputs"))
                .withColumn("node", explode("outputs"))
                .groupBy(node_key)
                .agg(F.min(col("ready_at") + col("steps")).alias("depth"))
            )
            if new_depths.join(depths, [*node_key, "depth"], "anti").isEmpty():
                return materialize(nodes.join(new_depths, node_key, "left"))
            scope.release(depths)
            depths = new_depths


def throttled_supply(lines: DataFrame, keys: list[str], iterations: int) -> DataFrame:
    """Propagate shortages by alternately updating supply and machine utilization."""
    node_key = [*keys, "node"]
    line_key = [*keys, "inputs"]
    line_inputs = (
        lines.select(line_key).distinct().withColumn("node", explode("inputs"))
    )

    def aggregate_supply_and_demand(active_lines: DataFrame) -> DataFrame:
        return active_lines.groupBy(node_key).agg(
            F.sum("produced").alias("capacity"),
            F.sum(least("cover", lit(1.0)) * col("produced")).alias("supply"),
            F.sum("consumed").alias("demand"),
        )

    node_totals = aggregate_supply_and_demand(lines.withColumn("cover", lit(1.0)))
    with MaterializationScope(lines.sparkSession) as scope:
        checkpoint = None
        for _ in range(iterations):
            min_supply_ratio = F.min(col("supply") / col("demand")).alias("cover")
            checkpoint = scope.keep(node_totals, replacing=checkpoint)
            supply_ratios = (
                line_inputs.join(checkpoint, node_key)
                .groupBy(line_key)
                .agg(min_supply_ratio)
            )
            node_totals = aggregate_supply_and_demand(
                lines.join(supply_ratios, line_key, "left")
            )
        return materialize(node_totals.filter(col("capacity") > 0).drop("demand"))


def sharing_groups(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Find connected components by alternating large-star and small-star (Kiveris et al., 2014).

    Edges always point from a ``high`` member id to a ``low`` one. They are rewired until each
    component is a star around its minimum member, which takes few iterations even for long chains.
    """
    high_key = [*keys, "high"]
    low_key = [*keys, "low"]

    def find_min_neighbours(links: DataFrame) -> DataFrame:
        return links.groupBy(high_key).agg(F.min("low").alias("lowest"))

    def drop_self_loops_and_duplicates(links: DataFrame) -> DataFrame:
        return links.filter("high != low").select(*high_key, "low").distinct()

    min_members = usage.groupBy(*keys, "resource").agg(F.min("member").alias("low"))
    member_pairs = usage.join(min_members, [*keys, "resource"]).withColumnRenamed(
        "member", "high"
    )
    with MaterializationScope(usage.sparkSession) as scope:
        links = scope.keep(drop_self_loops_and_duplicates(member_pairs))
        while True:
            min_neighbours = find_min_neighbours(links).withColumnRenamed("high", "low")
            large_star = links.join(min_neighbours, low_key, "left").select(
                *high_key, coalesce("lowest", "low").alias("low")
            )
            small_star = large_star.join(
                find_min_neighbours(large_star), high_key
            ).select(
                *keys,
                explode(array("high", "low")).alias("high"),
                col("lowest").alias("low"),
            )
            new_links = scope.keep(drop_self_loops_and_duplicates(small_star))
            if new_links.join(links, [*high_key, "low"], "anti").isEmpty():
                break
            scope.release(links)
            links = new_links
        roots = materialize(find_min_neighbours(new_links))

    members = usage.selectExpr(
        *keys, "member AS node", "true AS is_member", "member AS high"
    )
    nodes = members.distinct().union(
        min_members.selectExpr(*keys, "resource", "false", "low")
    )
    return nodes.join(roots, high_key, "left").select(
        *keys, "node", "is_member", coalesce("lowest", "high").alias("group_id")
    )
