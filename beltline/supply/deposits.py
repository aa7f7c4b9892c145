"""Find miners that compete for the same deposits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode

from beltline.capacity.captures import (
    SITE_KEY,
    live_machines,
    build_lookup,
    distinct_valid_ids,
)
from beltline.functions.numbers import total
from beltline.graphs.algorithms import sharing_groups


def mining_fields(machines_df: DataFrame, veins_df: DataFrame) -> DataFrame:
    """Group miners connected by shared veins and sum each group's remaining ore.

    Each group is identified by its lowest miner slot.
    """
    miner_veins_df = live_machines(machines_df, "miner").select(
        *SITE_KEY,
        col("slot").alias("member"),
        explode(distinct_valid_ids("vein_ids")).alias("resource")
    )
    amounts_df = build_lookup(
        veins_df.withColumnRenamed("vein_id", "node"), [*SITE_KEY, "node"], "amount"
    )
    is_vein = ~col("is_member")
    return (
        sharing_groups(miner_veins_df, SITE_KEY)
        .join(amounts_df, [*SITE_KEY, "node"], "left")
        .groupBy(*SITE_KEY, col("group_id").alias("field_id"))
        .agg(
            count_if("is_member").alias("miners"),
            count_if(is_vein).alias("distinct_veins"),
            total("amount", is_vein).alias("amount_left"),
        )
    )
