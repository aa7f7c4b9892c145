"""Tests for rate formulas against hand-computed values and NumPy float32 arithmetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from beltline.capacity import flows
from beltline.capacity.bonuses import MissingTiersWarning
from beltline.functions.metric_records import record_key
from beltline.functions.numbers import divide32, round_rate
from beltline.plans import capacity
from tests.builders import SITE, assembler, catalogs, game_state, machine, planet
from tests.support import assert_same_rows, to_sorted_tuples

ORE_MINER = {
    "miner_type": "Vein",
    "mining_period": 1_200_000,
    "speed": 10_000,
    "product_id": 1,
}
LAB = {"family": "lab", "matrix_mode": True, "time_spend": 14_400_000}
RECEIVER = {
    "product_id": 1,
    "capacity_current_tick": 2_000_000,
    "product_heat": 1_200_000_000,
}

# (machine, expected rates with inputs first), at the top bonus tier and a mining speed of 1.5.
WORKED_EXAMPLES = [
    (
        machine(
            "miner", **ORE_MINER | {"miner_type": "Water", "mining_period": 720_000}
        ),
        [75],
    ),
    (machine("miner", **ORE_MINER | {"miner_type": "Oil"}, vein_count=0), [90]),
    (machine("miner", **ORE_MINER, vein_count=6), [270]),
    (machine("miner", **ORE_MINER, vein_count=80), [1800]),
    (machine("miner", **ORE_MINER, vein_count=80, entity_id=5), [3600]),
    (machine("miner", **ORE_MINER | {"mining_period": 0}, vein_count=6), [None]),
    (machine("miner", miner_type="None", product_id=1), [0]),
    (assembler(1, [1], [2], speed=15_000, require_counts=[2]), [225, 112]),
    (assembler(1, [1], [2], speed_override=15_000, force_acc_mode=True), [180, 180]),
    (
        assembler(1, [], [2], time_spend=8_100_000, speed=7_500, product_counts=[3]),
        [13],
    ),
    (assembler(1, [1], [2], require_counts=[]), [None, 75]),
    (assembler(1, [1], [2], speed_override=None), [None, None]),
    (assembler(1, [1], [2], recipe_id=0), []),
    (assembler(1, [], [2]) | LAB, [3]),
    (assembler(1, [], [2], force_acc_mode=True) | LAB, [5]),
    (machine("lab", research_mode=True, tech_id=4), [3]),
    (machine("lab", research_mode=True, tech_id=77), []),
    (
        machine(
            "station", is_collector=True, collection_ids=[1], collection_per_tick=[0.01]
        ),
        [72],
    ),
    (machine("fractionator", fluid_id=1, product_id=2, produce_prob=0.01), [18, 18]),
    (machine("ejector", charge_spend=1_200_000, cold_spend=600_000), [20]),
    (machine("silo", charge_spend=5, cold_spend=-5), [None]),
    (machine("power", fuel_id=1, use_fuel_per_tick=45_000, fuel_heat=2_700_000), [60]),
    (machine("power", **RECEIVER, catalyst_id=2), [0, 6]),
]


def test_machine_rates_match_worked_examples(world_of):
    tech_states = [
        {"tech_id": 3, "unlocked": True},
        {"tech_id": 4, "hash_needed": 36_000, "level_hash_needed": 36_000},
    ]
    cases_by_slot = dict(enumerate(WORKED_EXAMPLES, 1))
    world = world_of(
        machines=[
            row | {"slot": slot, "machine_id": slot}
            for slot, (row, _) in cases_by_slot.items()
        ],
        game_states=[
            game_state(mining_speed_scale=1.5, tech_speed=4, tech_states=tech_states)
        ],
        planets=[planet()],
        veins=[SITE | {"vein_id": 0, "product_id": 1, "amount": 50_000}],
        entities=[SITE | {"entity_id": 5, "station_id": 1, "miner_id": 1}],
        **catalogs(),
    )
    flow_rows = world.run(capacity.machine_flows).orderBy("direction").collect()
    rates = {
        slot: [flow.rate for flow in flow_rows if flow.slot == slot]
        for slot in cases_by_slot
    }
    assert rates == {slot: expected for slot, (_, expected) in cases_by_slot.items()}


def test_snapshot_rounds_each_flow_before_summing_and_falls_back_on_missing_lookups(
    world_of,
):
    labs = [assembler(slot, [], [2]) | LAB for slot in (1, 2, 2)]
    world = world_of(
        machines=[*labs, labs[0] | {"planet_id": 404}],
        game_states=[game_state()],
        planets=[planet()],
        item_stats=[
            SITE | {"item_id": 2, "total": [0, 7]},
            SITE | {"item_id": 3, "total": [1] * 9},
        ],
        **catalogs(),
    )
    assert to_sorted_tuples(world.run(capacity.production_snapshot)) == [
        ("invalid", "Home", "Sun", 7, 0, 4, 0, 2, 0, 1800, "007", "invalid-Home-007")
    ]


def test_assembler_rates_match_float32_not_float64(world_of):
    grid = list(
        product(
            range(300_000, 9_000_000, 300_000), range(2_500, 22_500, 2_500), (1, 3, 7)
        )
    )
    world = world_of(
        machines=[
            assembler(
                slot,
                [],
                [2],
                time_spend=time_spend,
                speed=speed,
                product_counts=[count],
            )
            for slot, (time_spend, speed, count) in enumerate(grid, 1)
        ],
        game_states=[game_state(tech_states=[{"tech_id": 3, "unlocked": True}])],
        **catalogs(),
    )
    time_spend, speed, count = np.array(grid).T

    def compute_rates(dtype):
        cycles = dtype(60) / dtype(time_spend / 600_000)
        boosted = cycles + cycles * dtype(0.25)
        return np.rint(boosted * dtype(0.0001 * speed) * dtype(count)).tolist()

    actual = [
        flow.rate
        for flow in world.run(capacity.assembler_flows).orderBy("slot").collect()
    ]
    assert actual == compute_rates(np.float32) != compute_rates(np.float64)


def test_integers_are_cast_to_float32_before_division(spark):
    row = (
        spark.range(140_430_600, 140_430_601).select(divide32("id", 1_560_340)).first()
    )
    assert row[0] == np.float32(140_430_600) / np.float32(1_560_340) != 90


def test_rates_round_half_to_even_and_are_null_outside_int32_range(spark):
    raw_rates = [0.5, 1.5, 2.5, -2.5, 2.0**31, -(2.0**31), float("inf"), float("nan")]
    rounded = (
        spark.range(1).select(*(round_rate(lit(rate)) for rate in raw_rates)).first()
    )
    assert list(rounded) == [0, 2, 2, -2, None, -(2**31), None, None]


def test_record_key_keeps_separators_around_nulls(spark):
    assert (
        spark.range(1).select(record_key(*map(lit, ("a", None, "7")))).first()[0]
        == "a--7"
    )


@pytest.mark.parametrize(
    ("whole", "parts"),
    [
        (flows.launcher_flows, [flows.ejector_flows, flows.silo_flows]),
        (
            flows.power_flows,
            [
                flows.generator_fuel_flows,
                flows.generator_product_flows,
                flows.generator_catalyst_flows,
            ],
        ),
    ],
)
def test_family_flows_equal_union_of_component_flows(awkward, whole, parts):
    machines = awkward.tables["machines"]
    assert_same_rows(
        flows.union_flows(*(flow_fn(machines) for flow_fn in parts)), whole(machines)
    )


def test_tier_depth_visits_each_technology_at_most_once(world_of):
    prerequisites = {1: [2], 2: [1, 1, 2], 3: [None, 9], 4: [1], 5: None}
    techs = [
        {"tech_id": t, "tech_name": "增产剂", "pre_techs": p}
        for t, p in prerequisites.items()
    ]
    non_tier_tech = {"tech_id": 9, "tech_name": "Plain", "pre_techs": [4]}
    ranking = world_of(techs=[*techs, non_tier_tech]).run(capacity.tier_tech_ranking)
    assert to_sorted_tuples(ranking) == [(1, 4, 2, 4), (2, 1, 1, 2), (3, 2, 1, 1)]


def test_missing_tiers_warn_and_yield_zero_bonus(world_of):
    tables = catalogs()
    world = world_of(
        techs=tables["techs"][1:],
        bonus_table=tables["bonus_table"],
        game_states=[game_state(tech_states=[{"tech_id": 3, "unlocked": True}])],
    )
    with pytest.warns(MissingTiersWarning, match="fewer than 3"):
        assert world.run(capacity.tier_tech_ranking).isEmpty()
    with pytest.warns(MissingTiersWarning):
        assert to_sorted_tuples(world.run(capacity.capture_bonuses)) == [
            ("007", 1800, 0, 0.0, 0.0)
        ]
