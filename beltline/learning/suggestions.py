"""Recommendations for the products a planet is likely to produce next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from beltline.learning.profiles import PLANET_KEY, count_product_pairs, product_counts
from beltline.operators.ranking import top_per_key

# Added to each product's planet count to down-weight rare products.
SMOOTHING_PLANETS = 2


def fit_affinities(profiles: DataFrame) -> DataFrame:
    """Estimate the smoothed probability of a planet producing ``product_b`` given ``product_a``."""
    counts = product_counts(profiles).withColumnRenamed("product", "product_a")
    affinity = col("together") / (col("planets") + SMOOTHING_PLANETS)
    return (
        count_product_pairs(profiles)
        .join(counts, "product_a")
        .select("product_a", "product_b", affinity.alias("affinity"))
    )


def suggest_products(profiles: DataFrame, top_n: int = 3) -> DataFrame:
    """Recommend ``top_n`` new products per planet, ranked by affinity to its existing products.

    If too few products have any affinity, pad with the most popular ones at a score of 0.
    """
    by_popularity = sort_array(collect_list(struct(-col("planets"), "product")))
    popular_products = (
        product_counts(profiles).select(by_popularity["product"]).scalar()
    )
    unique_profiles = profiles.select("products").distinct()
    candidates = (
        unique_profiles.withColumn("product_a", explode("products"))
        .join(fit_affinities(profiles), "product_a")
        .select("products", col("product_b").alias("product"), "affinity")
        .filter(~array_contains("products", col("product")))
    )
    fallbacks = (
        unique_profiles.withColumn(
            "unmade", F.slice(array_except(popular_products, "products"), 1, top_n)
        )
        .select("products", explode("unmade").alias("product"))
        .withColumn("affinity", lit(0.0))
    )
    # Decimal addition is exact, so tie-breaking does not depend on summation order.
    score = F.sum(col("affinity").cast("decimal(8, 7)")).cast("double")
    scores = (
        candidates.unionByName(fallbacks)
        .groupBy("products", "product")
        .agg(score.alias("score"))
    )
    suggestions = top_per_key(
        scores, ["products"], [desc("score"), "product"], top_n, "suggestion_rank"
    )
    return profiles.join(suggestions, "products").select(
        *PLANET_KEY, "suggestion_rank", "product", "score"
    )
