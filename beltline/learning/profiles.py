"""Planet profiles (the set of products each planet produces) and product co-occurrence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, sort_array

from beltline.history.state import filter_has_game
from beltline.records import GAME_COL, UNKNOWN_PRODUCT
from beltline.sources.storage import materialize

PLANET_KEY = [GAME_COL, "planet"]

# Product names come from a catalog of a few hundred items. Far more indicates corrupt names.
MAX_PRODUCTS = 5_000

_PROFILES_PER_MATRIX = 1024


def build_planet_profiles(history: DataFrame) -> DataFrame:
    """Return one row per producing planet, with a sorted array of its ``products``.

    Raises ``ValueError`` above ``MAX_PRODUCTS``, because the models hold arrays and matrices over
    all products. The result is materialized, since it is small and read often.
    """
    is_produced = (col("producers") > 0) & (col("product") != UNKNOWN_PRODUCT)
    planet_products = materialize(
        filter_has_game(history)
        .filter(is_produced)
        .select(*PLANET_KEY, "product")
        .distinct()
    )
    if (count := planet_products.select("product").distinct().count()) > MAX_PRODUCTS:
        raise ValueError(
            f"the history names {count} products; at most {MAX_PRODUCTS} are expected"
        )
    products = sort_array(collect_list("product")).alias("products")
    return materialize(planet_products.groupBy(PLANET_KEY).agg(products))


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Count the ``planets`` with each distinct ``products`` array."""
    return profiles.groupBy("products").agg(F.count("*").alias("planets"))


def product_counts(profiles: DataFrame) -> DataFrame:
    """Count the ``planets`` that produce each ``product``."""
    exploded = profiles.select(explode("products").alias("product"))
    return exploded.groupBy("product").agg(F.count("*").alias("planets"))


def count_product_pairs(profiles: DataFrame) -> DataFrame:
    """Count the planets producing each ordered pair of distinct products, as ``together``.

    To avoid exploding pairs per planet, each task multiplies an indicator matrix of profiles by
    its transpose and emits the co-occurrence counts.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PROFILES_PER_MATRIX):
                product_lists = batch["products"].slice(start, _PROFILES_PER_MATRIX)
                encoded = product_lists.flatten().dictionary_encode()
                indicators = np.zeros(
                    (len(product_lists), len(encoded.dictionary)), np.float32
                )
                indicators[
                    np.repeat(
                        np.arange(len(product_lists)), product_lists.value_lengths()
                    ),
                    encoded.indices,
                ] = 1
                cooccurrence = indicators.T @ indicators
                np.fill_diagonal(cooccurrence, 0)
                a, b = np.nonzero(cooccurrence)
                yield pa.record_batch(
                    {
                        "product_a": encoded.dictionary.take(a),
                        "product_b": encoded.dictionary.take(b),
                        "together": cooccurrence[a, b].astype(np.int64),
                    }
                )

    return (
        profiles.select("products")
        .mapInArrow(count_pairs, "product_a string, product_b string, together bigint")
        .groupBy("product_a", "product_b")
        .agg(F.sum("together").alias("together"))
    )


def colocated_products(profiles: DataFrame, min_planets: int = 3) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_planets`` planets, with their lift."""
    counts = product_counts(profiles)
    num_planets = profiles.select(F.count("*")).scalar()
    lift_denominator = col("planets_a").cast("double") * col("planets_b")
    return (
        count_product_pairs(profiles)
        .filter(
            (col("product_a") < col("product_b")) & (col("together") >= min_planets)
        )
        .join(counts.toDF("product_a", "planets_a"), "product_a")
        .join(counts.toDF("product_b", "planets_b"), "product_b")
        .withColumn(
            "lift", col("together").cast("double") * num_planets / lift_denominator
        )
        .select("product_a", "product_b", "together", "planets_a", "planets_b", "lift")
    )
