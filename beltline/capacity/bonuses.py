"""Productivity and speed bonuses unlocked through research."""

import warnings

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    udf,
    when,
)

from beltline.capacity.captures import CAPTURE_KEY, build_lookup
from beltline.graphs import chains
from beltline.sources.tables import Tables

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(chains)

# Name substring that identifies a bonus technology, and each tier's bonus index, highest first.
TIER_MARKER = "增产剂"
TIER_BONUS_INDEXES = (4, 2, 1)


class MissingTiersWarning(UserWarning):
    """The technology catalog has too few bonus tiers, so no bonus applies."""


def unlocked_tech_ids() -> Column:
    """Return the IDs of the unlocked technologies in a ``game_states`` row."""
    unlocked = F.filter(
        "tech_states", lambda state: state.unlocked & state.tech_id.isNotNull()
    )
    return coalesce(unlocked["tech_id"], array().cast("array<bigint>"))


def rank_tier_techs(techs: DataFrame, name_contains: str = TIER_MARKER) -> DataFrame:
    """Rank the bonus tiers, returning ``tier_rank``, ``tech_id``, ``depth`` and ``bonus_index``.

    Only technologies matching ``name_contains`` are ranked, by depth descending and then by ID.
    Depth is the longest chain of matching prerequisites. The result is empty if too few match.
    """
    num_tiers = len(TIER_BONUS_INDEXES)
    prerequisites = map_from_entries(collect_list(struct("tech_id", "pre_techs")))
    # The catalog has a fixed size and only a few technologies match, so they fit in one row.
    return (
        techs.filter(col("tech_name").contains(name_contains))
        .agg(prerequisites.alias("prerequisites"))
        .filter(size("prerequisites") >= num_tiers)
        .select(sort_array(_negated_tech_depths("prerequisites")).alias("ranked"))
        .select(posexplode(F.slice("ranked", 1, num_tiers)).alias("place", "tier"))
        .select(
            (col("place") + 1).alias("tier_rank"),
            "tier.tech_id",
            (-col("tier.height")).alias("depth"),
            get(lit(list(TIER_BONUS_INDEXES)), "place")
            .cast("bigint")
            .alias("bonus_index"),
        )
    )


def get_tier_bonus_indexes(tiers: DataFrame) -> dict[int, int]:
    """Map each tier's technology ID to its bonus index. Warn if ``tiers`` is empty."""
    rows = tiers.take(len(TIER_BONUS_INDEXES))
    if not rows:
        warnings.warn(
            f"fewer than {len(TIER_BONUS_INDEXES)} technologies are marked as bonus tiers, "
            "so there are no tiers and every capture gets bonus index 0",
            MissingTiersWarning,
            stacklevel=2,
        )
    return {row.tech_id: row.bonus_index for row in rows}


def _negated_tech_depths(prerequisites_col: str) -> Column:
    """Convert a prerequisite map to an array of ``height`` (negated depth) and ``tech_id``."""
    longest_chains = chains.longest_chains

    @udf("array<struct<height int, tech_id bigint>>", useArrow=False)
    def negated_depths_udf(
        prerequisites: dict[int, list[int] | None],
    ) -> list[tuple[int, int]]:
        return [
            (-depth, tech_id)
            for tech_id, depth in longest_chains(prerequisites).items()
        ]

    return negated_depths_udf(prerequisites_col)


def max_unlocked_tier(tiers: DataFrame, game_states: DataFrame) -> DataFrame:
    """Return the ``bonus_index`` of each capture's highest unlocked tier, or 0 if there is none."""
    unlocked_indexes = (
        when(array_contains("unlocked", tech_id), bonus_index)
        for tech_id, bonus_index in get_tier_bonus_indexes(tiers).items()
    )
    max_index = array_max(array(lit(0), *unlocked_indexes)).cast("bigint")
    states = game_states.withColumn("unlocked", unlocked_tech_ids())
    return build_lookup(states, CAPTURE_KEY, max_index.alias("bonus_index"))


def lookup_bonuses(levels: DataFrame, bonus_table: DataFrame) -> DataFrame:
    """Add the productivity bonus ``inc`` and the speed bonus ``acc`` for each ``bonus_index``."""
    bonuses = build_lookup(bonus_table, ["bonus_index"], "inc", "acc")
    return levels.join(bonuses, "bonus_index", "left").select(
        *levels.columns, "inc", "acc"
    )


def get_capture_bonuses(tables: Tables) -> DataFrame:
    """Return the bonus index, productivity bonus and speed bonus for each capture."""
    levels = max_unlocked_tier(rank_tier_techs(tables["techs"]), tables["game_states"])
    return lookup_bonuses(levels, tables["bonus_table"])
