"""Compute each game's research backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
)

from beltline.capacity.bonuses import unlocked_tech_ids
from beltline.functions.numbers import null_to_zero
from beltline.graphs.algorithms import reachable
from beltline.operators.ranking import latest_per_key
from beltline.sources.storage import materialize


def research_backlog(game_states_df: DataFrame, techs_df: DataFrame) -> DataFrame:
    """Summarize the research needed to unlock each locked technology, per game.

    A backlog includes the technology itself and its locked transitive prerequisites. Games with
    the same set of locked technologies have the same backlogs, so prerequisites are traversed once
    per distinct set, for one ``example`` game.
    """
    all_tech_ids = techs_df.select(sort_array(collect_list("tech_id"))).scalar()
    progress_df = game_states_df.select(
        "game_id", "tick", unlocked_tech_ids().alias("unlocked")
    )
    games_df = materialize(
        latest_per_key(progress_df, ["game_id"], ["tick"]).select(
            "game_id", array_except(all_tech_ids, "unlocked").alias("locked")
        )
    )
    locked_sets_df = games_df.groupBy("locked").agg(F.min("game_id").alias("example"))

    blockers = array_intersect(coalesce("pre_techs", array()), "locked")
    points = aggregate(
        "item_points", lit(0).cast("bigint"), lambda acc, x: acc + null_to_zero(x)
    )
    locked_df = (
        locked_sets_df.withColumn("tech_id", explode("locked"))
        .join(techs_df.withColumn("points", null_to_zero(points)), "tech_id")
        .select("example", "tech_id", blockers.alias("blockers"), "points")
    )
    edges_df = locked_df.select(
        "example",
        col("tech_id").alias("source"),
        explode(array_append("blockers", col("tech_id"))).alias("target"),
        lit(True).alias("is_start"),
    )
    backlogs_df = (
        reachable(edges_df, ["example"])
        .join(locked_df.withColumnRenamed("tech_id", "target"), ["example", "target"])
        .groupBy("example", col("source").alias("tech_id"))
        .agg(
            count("*").alias("backlog_techs"),
            count_if(size("blockers") == 0).alias("ready_techs"),
            F.sum("points").alias("backlog_points"),
        )
    )
    game_examples_df = games_df.join(locked_sets_df, "locked").select(
        "game_id", "example"
    )
    return game_examples_df.join(backlogs_df, "example").drop("example")
