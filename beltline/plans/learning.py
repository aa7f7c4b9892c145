"""Machine learning queries over the metric history of all games."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beltline.learning import archetypes, forecasts, profiles, similarity, suggestions
from beltline.sources.tables import TableFolder

TRAIN_CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)


def _read_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder)["metric_history"]


def colocated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of products made on the same planets."""
    return profiles.colocated_products(
        profiles.build_planet_profiles(_read_metric_history(spark, folder))
    )


def similar_planets(spark: SparkSession, folder: str) -> DataFrame:
    """Match each planet to a similar planet from another game for benchmarking."""
    return similarity.find_similar_planets(
        profiles.build_planet_profiles(_read_metric_history(spark, folder))
    )


def planet_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster planets into six archetypes with k-means and score how well each fits its cluster."""
    return archetypes.planet_archetypes(
        profiles.build_planet_profiles(_read_metric_history(spark, folder))
    )


def next_product_suggestions(
    spark: SparkSession, folder: str, train_cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Recommend three new products for each planet based on what similar planets produce."""
    train_df = _read_metric_history(spark, folder).filter(
        col("event_time") < lit(train_cutoff)
    )
    return suggestions.suggest_products(profiles.build_planet_profiles(train_df))


def utilization_forecast(
    spark: SparkSession, folder: str, train_cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Forecast utilization one step ahead for each reading after the training period."""
    return forecasts.forecast_utilization(
        _read_metric_history(spark, folder), train_cutoff
    )


def stall_risk(
    spark: SparkSession, folder: str, train_cutoff: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Predict the stall probability of running lines for each reading after the training period."""
    return forecasts.stall_risk(_read_metric_history(spark, folder), train_cutoff)
