"""Test supply-chain queries that have no SQL equivalent against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import count
from random import Random

import pytest

from beltline.plans import capacity_sql, supply, supply_sql
from tests.builders import assembler, catalogs, game_state, machine
from tests.support import assert_same_rows, collect_dicts, to_sorted_tuples


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def latest_capture_sql(query):
    captures_sql = supply_sql.LATEST_MACHINE_CAPTURES_SQL
    return f"FROM ({query}) JOIN ({captures_sql}) USING (game_id, tick)"


def ids(values):
    return {value for value in values or [] if value}


def test_supply_chain_depth(world):
    raw_items = defaultdict(set)
    miner_rows = world.rows(capacity_sql.MINER_PRODUCTS_SQL)
    for row in miner_rows + world.rows(capacity_sql.COLLECTOR_FLOWS_SQL):
        raw_items[row["game_id"], row["tick"]] |= ids([row["item_id"]])
    crafters = group_rows(world.rows(supply_sql.CRAFTERS_SQL), "game_id", "tick")
    expected = []
    for capture in raw_items.keys() | crafters.keys():
        recipes = [
            (ids(row["requires"]), ids(row["products"])) for row in crafters[capture]
        ]
        depths = dict.fromkeys(raw_items[capture], 0)
        for level in range(1, len(recipes) + 1):
            reachable = [
                item
                for inputs, outputs in recipes
                if inputs <= depths.keys()
                for item in outputs
            ]
            depths = dict.fromkeys(reachable, level) | depths
        items = raw_items[capture].union(
            *(inputs | outputs for inputs, outputs in recipes)
        )
        expected += [(*capture, item, depths.get(item)) for item in items]
    assert_same_rows(world.run(supply.supply_chain_depth), expected)


def test_chains_have_no_depth_limit(world_of):
    chain = [assembler(item, [item], [item + 1]) for item in range(1, 1201)]
    world = world_of(machines=[machine("miner", product_id=1), *chain])
    depths_df = world.run(supply.supply_chain_depth).select("item_id", "depth")
    assert_same_rows(depths_df, [(item, item - 1) for item in range(1, 1202)])
    costs_df = world.run(supply.raw_material_cost)
    assert_same_rows(costs_df, [("007", item, 1, 1.0) for item in range(2, 1202)])


def test_cycles_have_no_length_limit(world_of):
    cycle = [assembler(item, [item], [item % 5000 + 1]) for item in range(1, 5001)]
    loops_df = world_of(machines=cycle).run(supply.recipe_loops)
    assert_same_rows(loops_df, [("007", item, 1, 5000) for item in range(1, 5001)])


def raw_inputs(item, recipes, path=()):
    """Return raw material amounts per unit of ``item``, or None if its expansion hits a cycle."""
    if item in path:
        return None
    if item not in recipes:
        return {item: 1.0}
    recipe, amounts = recipes[item], Counter()
    for ingredient, quantity in zip(recipe["requires"], recipe["require_counts"]):
        unit_costs = raw_inputs(ingredient, recipes, (*path, item))
        if unit_costs is None:
            return None
        amounts.update(
            {
                raw: n * quantity / recipe["product_counts"][0]
                for raw, n in unit_costs.items()
            }
        )
    return amounts


def test_raw_material_cost(world):
    def is_complete(items, counts):
        valid_items = [
            item for item, n in zip(items or [], counts or []) if item and (n or 0) > 0
        ]
        return bool(items) and valid_items == items

    assemblers_sql = latest_capture_sql(
        capacity_sql.live_machines_sql("family = 'assembler' AND recipe_id <> 0")
    )
    rows = world.rows(
        f"{assemblers_sql} ORDER BY recipe_id DESC, planet_id DESC, slot DESC"
    )
    expected = []
    for (game,), machines in group_rows(rows, "game_id").items():
        recipes = {
            row["products"][0]: row
            for row in machines
            if is_complete(row["requires"], row["require_counts"])
            and is_complete(row["products"], row["product_counts"])
        }
        for item in recipes:
            expected += [
                (game, item, *pair)
                for pair in (raw_inputs(item, recipes) or {}).items()
            ]
    assert expected
    assert_same_rows(world.run(supply.raw_material_cost), expected)


def test_item_criticality(world):
    expected = []
    for (game,), rows in group_rows(
        world.rows(supply_sql.RECIPE_LINKS_SQL), "game_id"
    ).items():
        items = {row[column] for row in rows for column in ("made", "needed")}
        inputs = {
            item: {row["needed"] for row in rows if row["made"] == item}
            for item in items
        }
        scores = dict.fromkeys(items, 1 / len(items))
        for _ in range(20):
            contributions = Counter()
            for item, score in scores.items():
                targets = inputs[item] or items
                contributions.update(dict.fromkeys(targets, score / len(targets)))
            scores = {
                item: 0.15 / len(items) + 0.85 * contributions[item] for item in items
            }
        assert sum(scores.values()) == pytest.approx(1)
        expected += [(game, *pair) for pair in scores.items()]
    assert_same_rows(world.run(supply.item_criticality), expected)


def test_sustainable_production(world):
    def sum_rates(machines, direction, utilization):
        totals = Counter()
        for machine_key, flows in machines.items():
            for flow in flows:
                if flow["direction"] == direction:
                    totals[flow["item_id"]] += (
                        utilization.get(machine_key, 1) * flow["rate"]
                    )
        return totals

    latest_flows_sql = latest_capture_sql(capacity_sql.MACHINE_FLOWS_SQL)
    rows = world.rows(f"{latest_flows_sql} WHERE item_id <> 0 AND rate > 0")
    expected = []
    for (game,), flows in group_rows(rows, "game_id").items():
        machines, utilization = group_rows(flows, "planet_id", "family", "slot"), {}
        capacity, demand = (
            sum_rates(machines, direction, {}) for direction in ("produce", "consume")
        )
        for _ in range(10):
            production = sum_rates(machines, "produce", utilization)
            for machine_key, machine_flows in machines.items():
                inputs = [
                    flow["item_id"]
                    for flow in machine_flows
                    if flow["direction"] == "consume"
                ]
                utilization[machine_key] = min(
                    [1.0, *(production[item] / demand[item] for item in inputs)]
                )
        production = sum_rates(machines, "produce", utilization)
        expected += [
            (game, item, capacity[item], production[item]) for item in capacity
        ]
    assert_same_rows(world.run(supply.sustainable_production), expected)


def deficits(world):
    return world.sql(f"""
        SELECT game_id, item_id,
               sum(consumption_theoretical - production_theoretical)::BIGINT AS short
        {latest_capture_sql(capacity_sql.CAPACITY_ROLLUP_SQL)}
        WHERE item_id <> 0 GROUP BY ALL HAVING short > 0
    """)


def apply_plan(plan, machines):
    """Return the machines after applying the recipe switches and additions in ``plan``."""
    array_columns = ("requires", "require_counts", "products", "product_counts")
    recipe_columns = ("recipe_id", "time_spend", *array_columns)
    recipes = {
        row["recipe_id"]: {name: row[name] for name in recipe_columns}
        for row in machines
    }
    machines_by_key = {
        (row["game_id"], row["planet_id"], row["slot"]): row for row in machines
    }
    for step in plan:
        game = step["game_id"]
        recipe = recipes.get(step["to_recipe_id"])
        if step["action"] == "switch":
            machine_key = game, step["planet_id"], step["slot"]
            assert machines_by_key[machine_key]["recipe_id"] == step["from_recipe_id"]
            machines_by_key[machine_key] = machines_by_key[machine_key] | recipe
        for _ in range(step["machines"] if step["action"] == "add" else 0):
            slot = len(machines_by_key) + 1
            settings = {
                n: step[n] for n in ("game_id", "planet_id", "speed", "force_acc_mode")
            }
            machines_by_key[game, step["planet_id"], slot] = (
                assembler(slot, [], []) | recipe | settings
            )
    return list(machines_by_key.values())


def test_applying_plan_leaves_only_reported_raw_material_shortages(world_of):
    rng = Random(6)
    recipes = [
        assembler(0, rng.sample(range(1, item), 2), [item])
        | {"time_spend": 300_000 * rng.randint(1, 9)}
        for item in range(4, 12)
    ]
    recipes += [
        assembler(0, [11], [3, 12]),
        assembler(0, [13, 1], [13], product_counts=[2]),
    ]
    machines = [
        rng.choice(recipes[game:])
        | {
            "game_id": str(game),
            "planet_id": slot % 3,
            "slot": slot,
            "machine_id": slot,
        }
        | {"speed": rng.choice([7_500, 15_000]), "force_acc_mode": rng.random() < 0.3}
        for game in range(5)
        for slot in range(1, 41)
    ]
    tech_states = [{"tech_id": 2, "unlocked": True}]
    states = [
        game_state(game_id=str(game), tech_states=tech_states) for game in range(5)
    ]
    base_tables = catalogs() | {"game_states": states}

    plan = collect_dicts(
        world_of(machines=machines, **base_tables).run(supply.factory_rebalancing_plan)
    )
    assert {step["action"] for step in plan} == {"switch", "add", "supply", "give_up"}
    shortages = [
        (s["game_id"], s["item_id"], s["rate"]) for s in plan if s["action"] == "supply"
    ]
    assert_same_rows(
        deficits(world_of(machines=apply_plan(plan, machines), **base_tables)),
        shortages,
    )


def test_plan_switches_spare_assembler_instead_of_adding_one(world_of):
    miner = machine("miner", miner_type="Vein", product_id=1, vein_count=2)
    miner |= {"mining_period": 600_000, "speed": 10_000}
    machines = [
        miner,
        assembler(1, [1], [2]),
        assembler(2, [1], [9]),
        assembler(3, [2, 2], [3]),
    ]
    world = world_of(machines=machines, game_states=[game_state()], **catalogs())
    assert to_sorted_tuples(world.run(supply.factory_rebalancing_plan)) == [
        ("007", 1800, "give_up", 9, *[None] * 7, 60),
        ("007", 1800, "switch", 2, 1, 2, 9, 2, 10_000, False, 1, 60),
    ]


def test_plan_handles_invalid_machines_without_duplicate_switches(world):
    plan = collect_dicts(world.run(supply.factory_rebalancing_plan))
    switched = [
        (s["game_id"], s["planet_id"], s["slot"])
        for s in plan
        if s["action"] == "switch"
    ]
    assert len(switched) == len(set(switched))
    assert all(step["rate"] > 0 for step in plan)
    assert {step["game_id"] for step in plan} == set(
        deficits(world)["game_id"].to_pylist()
    )


def build_factory(game, *recipes):
    """Build one assembler per (inputs, product) pair; repeat an input to require more units."""
    return [
        assembler(
            slot, inputs, [product], game_id=game, recipe_id=100 * product + inputs[0]
        )
        for slot, (inputs, product) in enumerate(recipes, 1)
    ]


def run_rebalancing_plan(world_of, machines):
    states = [game_state(game_id=game) for game in {row["game_id"] for row in machines}]
    world = world_of(machines=machines, game_states=states, **catalogs())
    return collect_dicts(world.run(supply.factory_rebalancing_plan))


def find_min_changes(recipes):
    """Find the fewest switches and additions that balance the factory, by breadth-first search."""
    distinct_recipes = sorted({(tuple(inputs), product) for inputs, product in recipes})
    frontier = {tuple(sorted((tuple(inputs), product) for inputs, product in recipes))}
    for num_changes in count():
        for machines in frontier:
            demand = Counter(item for inputs, _ in machines for item in inputs)
            if not (demand - Counter(product for _, product in machines)).keys() - {1}:
                return num_changes
        frontier = {
            tuple(sorted((*machines[:index], *machines[index + 1 :], recipe)))
            for machines in frontier
            for index in range(len(machines) + 1)
            for recipe in distinct_recipes
        }


def test_small_plans_are_near_optimal(world_of):
    rng, factories = Random(2), {}
    for game in map(str, range(40)):
        distinct_recipes = [
            (rng.choices(range(1, item), k=2), item) for item in range(2, 6)
        ]
        factories[game] = distinct_recipes + rng.choices(distinct_recipes, k=3)
    machines = [
        row
        for game, recipes in factories.items()
        for row in build_factory(game, *recipes)
    ]
    planned_changes = Counter()
    for step in run_rebalancing_plan(world_of, machines):
        planned_changes[step["game_id"]] += step["machines"] or 0
    min_changes = Counter(
        {game: find_min_changes(recipes) for game, recipes in factories.items()}
    )
    assert (
        min_changes <= planned_changes
        and planned_changes.total() <= 1.25 * min_changes.total()
    )


def test_plan_covers_large_deficit_using_recipe_with_lowest_upstream_cost(world_of):
    high_demand_machine = machine("fractionator", fluid_id=3, produce_prob=100_000.0)
    machines = build_factory("007", ([1], 2), ([1], 3), ([2] * 9, 3))
    machines[2] |= {"product_counts": [2]}
    plan = run_rebalancing_plan(world_of, [high_demand_machine, *machines])
    assert {step["item_id"] for step in plan if step["action"] == "supply"} == {1}
    largest_step = max(plan, key=lambda step: step["machines"] or 0)
    assert (
        largest_step["to_recipe_id"] == 301
        and 2_999_990 < largest_step["machines"] < 3_000_000
    )
