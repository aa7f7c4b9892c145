"""Queries over each game's recipes, deposits and research tree."""

from pyspark.sql import DataFrame, SparkSession

from beltline.sources.tables import TableFolder
from beltline.supply import deposits, rebalancing, recipes, research


def research_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the research still required for each locked technology in each game."""
    tables = TableFolder(spark, folder)
    return research.research_backlog(tables["game_states"], tables["techs"])


def supply_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's distance from raw resources in recipe steps; null if unreachable."""
    return recipes.supply_chain_depth(TableFolder(spark, folder))


def shortage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find the downstream items that each shortage affects, directly or transitively."""
    return recipes.shortage_impact(TableFolder(spark, folder))


def recipe_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Find items in recipe dependency cycles, which can deadlock a production line."""
    return recipes.recipe_loops(TableFolder(spark, folder)["machines"])


def raw_material_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each assembled item's bill of materials down to raw inputs."""
    return recipes.raw_material_cost(TableFolder(spark, folder)["machines"])


def item_criticality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each game's items with PageRank; items with many dependents score highest."""
    return recipes.item_criticality(TableFolder(spark, folder)["machines"])


def mining_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Group miners connected by shared veins, since they run out of resources together."""
    tables = TableFolder(spark, folder)
    return deposits.mining_fields(tables["machines"], tables["veins"])


def sustainable_production(spark: SparkSession, folder: str) -> DataFrame:
    """Compare nominal capacity with output when each machine is limited by its scarcest input."""
    return recipes.sustainable_production(TableFolder(spark, folder))


def factory_rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the assemblers to reassign or add, and the extra raw supply, to end all shortages."""
    return rebalancing.rebalancing_plan(TableFolder(spark, folder))
