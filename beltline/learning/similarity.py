"""Approximate nearest-neighbor search for planets in other games with a similar product mix.

Among planets that share a given subset of products with a query planet, the one with the fewest
products has the highest lower bound on Jaccard similarity. Planets are therefore bucketed by
product subsets, and each bucket is reduced to its smallest profile. This avoids pairwise
comparisons within a bucket, so the cost is linear in the number of planets.

Each profile is bucketed by its prefixes under several random permutations. Two profiles with
similarity J have the same first k products in one permutation with a probability of about J ** k.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_prepend,
    col,
    concat,
    desc,
    explode,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from beltline.learning.profiles import PLANET_KEY
from beltline.operators.ranking import top_per_key
from beltline.records import GAME_COL
from beltline.sources.storage import materialize

# Two profiles with similarity LEAST_SIMILARITY should share a subset of size TELLING_PRODUCTS
# with probability RECALL. Subsets of that size produce few false positives.
RECALL = 0.95
LEAST_SIMILARITY = 0.5
TELLING_PRODUCTS = 4
NUM_PERMUTATIONS = math.ceil(
    math.log(1 - RECALL, 1 - LEAST_SIMILARITY**TELLING_PRODUCTS)
)

_MATCH_KEY = ["match_game", "match_planet"]


def find_similar_planets(profiles: DataFrame) -> DataFrame:
    """Return each planet's match and exact Jaccard ``similarity``; null only if none exists."""
    # Deduplicate profiles before searching. Keeping two games gives any planet a cross-game match.
    representatives = _top_two_from_distinct_games(profiles, "products", [])
    match_profiles = representatives.select(
        *_match_key_columns(), col("products").alias("match_products")
    )
    candidates = (
        _candidates(representatives)
        .join(representatives, PLANET_KEY)
        .join(match_profiles, _MATCH_KEY)
    )
    intersection_size = size(array_intersect("products", "match_products"))
    similarity = intersection_size / (
        size("products") + size("match_products") - intersection_size
    )
    match_order = [desc("similarity"), *_MATCH_KEY]
    best_candidates = top_per_key(
        candidates.withColumn("similarity", similarity), PLANET_KEY, match_order, 1
    )

    exact_matches = representatives.select(
        "products", *_match_key_columns(), lit(1.0).alias("similarity")
    )
    matches = exact_matches.unionByName(best_candidates.select(exact_matches.columns))
    cross_game_matches = profiles.join(matches, "products").filter(
        col(GAME_COL) != col("match_game")
    )
    with_null_fallback = cross_game_matches.unionByName(
        profiles, allowMissingColumns=True
    )
    return top_per_key(with_null_fallback, PLANET_KEY, match_order, 1).select(
        *PLANET_KEY, *_MATCH_KEY, "similarity"
    )


def _match_key_columns() -> list[Column]:
    return [
        col(planet_col).alias(match_col)
        for planet_col, match_col in zip(PLANET_KEY, _MATCH_KEY)
    ]


def _top_two_from_distinct_games(
    planets: DataFrame, key: str, order_by: list[str]
) -> DataFrame:
    """Return the top-ranked planet per ``key``, plus the top-ranked one from a different game."""
    sort_cols = [*order_by, *PLANET_KEY]
    return top_per_key(
        top_per_key(planets, [key, GAME_COL], sort_cols, 1), [key], sort_cols, 2
    )


def _candidates(planets: DataFrame) -> DataFrame:
    """Pair each planet with the smallest profiles from other games in each of its buckets."""
    hashed = planets.select(
        *PLANET_KEY, transform("products", lambda p: xxhash64(p)).alias("codes")
    )
    bucketed = materialize(
        hashed.select(
            *PLANET_KEY,
            size("codes").alias("size"),
            explode(_subset_hashes("codes")).alias("subset")
        )
    )
    smallest_per_bucket = _top_two_from_distinct_games(
        bucketed, "subset", ["size"]
    ).select("subset", *_match_key_columns())
    return (
        bucketed.join(smallest_per_bucket, "subset")
        .filter(col(GAME_COL) != col("match_game"))
        .select(*PLANET_KEY, *_MATCH_KEY)
        .distinct()
    )


def _subset_hashes(hashes_col: str) -> Column:
    """Return a profile's bucket keys, each the XOR of a subset of its product hashes."""
    zero = lit(0).cast("bigint")
    empty_subset = array(zero)

    def hash_prefixes(seed: Column) -> Column:
        sort_entries = transform(
            hashes_col, lambda h: struct(xxhash64(seed, h), h.alias("code"))
        )
        return aggregate(
            sort_array(sort_entries)["code"],
            empty_subset,
            lambda acc, h: array_prepend(acc, acc[0].bitwiseXOR(h)),
        )

    profile_hash = aggregate(hashes_col, zero, lambda acc, h: acc.bitwiseXOR(h))
    # Singletons guarantee a match if one exists; leave-one-out subsets catch every near-duplicate.
    bucket_keys = concat(
        hashes_col,
        transform(hashes_col, lambda h: profile_hash.bitwiseXOR(h)),
        flatten(transform(sequence(lit(1), lit(NUM_PERMUTATIONS)), hash_prefixes)),
    )
    return array_except(bucket_keys, empty_subset)
