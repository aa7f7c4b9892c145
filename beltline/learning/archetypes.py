"""Clustering of planets into factory archetypes by product mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, size, sqrt

from beltline.learning.profiles import PLANET_KEY, distinct_profiles
from beltline.sources.storage import materialize


def planet_archetypes(
    profiles: DataFrame, max_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Return each planet's k-means cluster and its squared ``distance`` to the centroid.

    Profiles are normalized to unit vectors, so similar factories cluster together at any size.
    Identical profiles are deduplicated and weighted by planet count.
    """
    assignments = materialize(
        _assign_clusters(distinct_profiles(profiles), max_clusters, seed)
    )
    return profiles.join(_with_centroid_distance(assignments), "products").select(
        *PLANET_KEY,
        size("products").cast("bigint").alias("products_made"),
        "archetype",
        "distance"
    )


def _assign_clusters(
    unique_profiles: DataFrame, max_clusters: int, seed: int
) -> DataFrame:
    num_clusters = unique_profiles.limit(max_clusters).count()
    if num_clusters < 2:
        return unique_profiles.withColumn("archetype", lit(0))
    vectorizer = CountVectorizer(inputCol="products", outputCol="makes").fit(
        unique_profiles
    )
    vectors = Normalizer(inputCol="makes", outputCol="features").transform(
        vectorizer.transform(unique_profiles)
    )
    # One initialization step per cluster finds enough centroids even with very few profiles.
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        seed=seed,
        weightCol="planets",
        predictionCol="archetype",
    )
    return (
        kmeans.fit(vectors)
        .transform(vectors)
        .select(*unique_profiles.columns, "archetype")
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Compute squared distances to the final assignments' centroids: 1 - 2 x.m + m.m for unit x."""
    vector_entries = assignments.withColumn(
        "entry", 1 / sqrt(size("products"))
    ).withColumn("product", explode("products"))
    cluster_sizes = assignments.groupBy("archetype").agg(
        F.sum("planets").alias("members")
    )
    centroids = (
        vector_entries.groupBy("archetype", "product")
        .agg(F.sum(col("planets") * col("entry")).alias("mass"))
        .join(cluster_sizes, "archetype")
        .select("archetype", "product", (col("mass") / col("members")).alias("mean"))
    )
    squared_norms = centroids.groupBy("archetype").agg(
        F.sum(F.pow("mean", 2)).alias("squared_length")
    )
    distance = 1 - 2 * col("overlap") + col("squared_length")
    return (
        vector_entries.join(centroids, ["archetype", "product"])
        .groupBy("products", "archetype")
        .agg(F.sum(col("entry") * col("mean")).alias("overlap"))
        .join(squared_norms, "archetype")
        .select("products", "archetype", greatest(distance, lit(0.0)).alias("distance"))
    )
