"""Small synthetic input tables with a high density of edge cases.

Malformed messages and documents are intentional. A fixed seed makes the tables reproducible.
"""

import json
from random import Random

from tests import builders
from tests.builders import START_MS, timestamp_at

# Game ids that are easily corrupted by directory name encoding and type inference.
GAME_IDS = ["007", "7", "", "a/b: c%20", "é 游戏😀", "__HIVE_DEFAULT_PARTITION__"]
ITEM_NAMES = [
    "Gear",
    "gear",
    "Gear ",
    "Gear-Home",
    'Quo"te\\',
    "x" * 41,
    "😀" * 40,
    "￮",
]
PLANET_NAMES = ["Home", "Home-Far", "Far", " Far", "y" * 41]
INT_MAX = 2**31 - 1
# Segment boundary at which the ordered operators split their sequences.
SEGMENT = 2**22


class RandomDataGenerator(Random):
    def of(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def item(self):
        return self.mostly(self.randint(1, 10), 0, None, 999)

    def some(self, factory, max_size=3):
        return self.mostly(
            [factory() for _ in range(self.randint(1, max_size))], None, []
        )

    def delivered(self, rows, lost=0.06):
        """Simulate unreliable delivery by randomly dropping, duplicating and shuffling ``rows``."""
        delivered_rows = [row for row in rows if self.random() >= lost]
        delivered_rows += self.sample(delivered_rows, len(delivered_rows) // 8)
        self.shuffle(delivered_rows)
        return delivered_rows


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return (
        _generate_catalogs(rng)
        | _generate_captures(rng)
        | {
            "metric_history": _generate_history(rng),
            "change_events": _generate_messages(rng),
            "snapshot_exports": _generate_uploads(rng),
        }
    )


def _generate_catalogs(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    catalogs = builders.catalogs()
    catalogs["techs"] += [
        {
            "tech_id": tech_id,
            "tech_name": rng.of("Plain", "Plain", "x增产剂"),
            "pre_techs": rng.some(lambda: rng.mostly(rng.randint(1, 12), None, 77), 2),
            "item_ids": rng.some(rng.item),
            "item_points": rng.some(
                lambda: rng.mostly(rng.randint(1, 30), None, 0, INT_MAX)
            ),
        }
        for tech_id in range(5, 13)
    ]
    items = [{"item_id": n, "item_name": name} for n, name in enumerate(ITEM_NAMES, 1)]
    return catalogs | {"item_catalog": items}


def _generate_machine(
    rng: RandomDataGenerator, site: dict, slot: int, family: str
) -> dict:
    def random_duration():
        return rng.mostly(300_000 * rng.randint(1, 29), 0, None, 1, -600_000, INT_MAX)

    def random_count():
        return rng.mostly(rng.randint(1, 3), 0, None, INT_MAX)

    def random_energy():
        return rng.mostly(9_000 * rng.randint(1, 500), 0, None, -5, 2**60 + 1)

    def random_flag():
        return rng.of(True, True, False, None)

    return site | {
        "family": family,
        "slot": slot,
        "machine_id": rng.mostly(slot, 0, None, slot + 1),
        "miner_type": rng.mostly(
            rng.of("Vein", "Vein", "Water", "Oil"), "None", "vein", None
        ),
        "vein_count": rng.of(0, None, 3, 6, 80, 200),
        "vein_ids": rng.some(lambda: rng.mostly(rng.randint(1, 7), 0, None)),
        "current_vein_index": rng.mostly(0, 1, 5, -1, None),
        "entity_id": rng.mostly(rng.randint(1, 3), 0, None, 50),
        "recipe_id": rng.mostly(rng.randint(1, 3), 0, None),
        "tech_id": rng.mostly(rng.randint(3, 12), 0, None, -1, 77),
        "speed": rng.mostly(2_500 * rng.randint(3, 8), 0, None),
        "speed_override": rng.mostly(5_000 * rng.randint(0, 4), None),
        "produce_prob": rng.mostly(rng.randint(1, 8) / 400, None, 3e30),
        "collection_per_tick": rng.some(
            lambda: rng.mostly(rng.randint(1, 7) / 256, None)
        ),
        "product_id": rng.of(0, rng.item()),
        **{
            name: rng.item()
            for name in ("fluid_id", "bullet_id", "fuel_id", "catalyst_id")
        },
        **{
            name: rng.some(rng.item, 2)
            for name in ("requires", "products", "collection_ids")
        },
        **{
            name: rng.some(random_count, 4)
            for name in ("require_counts", "product_counts")
        },
        **{
            name: random_duration()
            for name in ("mining_period", "time_spend", "charge_spend", "cold_spend")
        },
        **{
            name: random_flag()
            for name in ("force_acc_mode", "matrix_mode", "research_mode")
        },
        **{
            name: random_energy()
            for name in ("fuel_heat", "use_fuel_per_tick", "product_heat")
        },
        "capacity_current_tick": random_energy(),
        "is_collector": random_flag(),
    }


def _generate_game_state(rng: RandomDataGenerator, capture: dict) -> dict:
    def random_hash_count():
        return rng.mostly(1_800 * rng.randint(1, 200_000), None, 0, -36_000, 2**62)

    tech_states = [
        {
            "tech_id": tech_id,
            "unlocked": rng.of(True, False, False, None),
            "hash_needed": random_hash_count(),
            "level_hash_needed": random_hash_count(),
        }
        for tech_id in rng.sample([*range(1, 13), 77, None], 11)
    ]
    return capture | {
        "captured_at": timestamp_at(
            hours=rng.randint(0, 3) * 9, microseconds=rng.of(0, 999_999)
        ),
        "mining_speed_scale": rng.of(1.0, 1.1, 2.7),
        "tech_speed": rng.mostly(rng.randint(1, 7), 0),
        "oil_speed_multiplier": 0.00004,
        "tech_states": rng.mostly(tech_states, None, [], [None, *tech_states]),
    }


def _generate_captures(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    ticks = [
        -5,
        1799,
        1900,
        3650,
        3700,
        SEGMENT - 900,
        SEGMENT + 899,
        SEGMENT + 900,
        2**40,
    ]
    captures = [
        {"game_id": g, "tick": t} for g in GAME_IDS for t in rng.sample(ticks, 5)
    ]
    sites = [
        capture | {"planet_id": planet_id}
        for capture in captures
        for planet_id in (1, 2)
    ]
    pool_sizes = {"miner": 5, "assembler": 6, "lab": 3, "station": 2, "power": 2}
    pool_sizes |= dict.fromkeys(("fractionator", "ejector", "silo", "Miner"), 1)
    machines = [
        _generate_machine(rng, site, slot, family)
        for site in sites
        for family, size in pool_sizes.items()
        for slot in rng.sample([0, 1, 2, 3, 63, 64, 65, 2**40], size)
    ]
    planets = [
        site
        | {
            "planet_name": rng.choice(PLANET_NAMES),
            "star_name": rng.mostly("Sun", None, "z" * 41),
            "water_item_id": rng.of(0, 1, 2),
            "gas_total_heat": rng.of(10.0, 20.0, 40.0),
            "collectors_work_cost": 20.0,
        }
        for site in sites
    ]
    amounts = (0, -1, 50_000, INT_MAX)
    veins = [
        site
        | {"vein_id": n, "product_id": rng.randint(0, 3), "amount": rng.choice(amounts)}
        for site in sites
        for n in range(7)
    ]
    entities = [
        site
        | {
            "entity_id": n,
            "station_id": rng.randint(0, 1),
            "miner_id": rng.randint(0, 2),
        }
        for site in sites
        for n in range(4)
    ]
    stats = [
        site
        | {"item_id": n, "total": rng.some(lambda: rng.of(0, 7, -3, None, 2**31), 12)}
        for site in sites
        for n in (0, 1, 2, 3, 4, 40, 999)
    ]
    tables = {
        "machines": machines,
        "game_states": [_generate_game_state(rng, capture) for capture in captures],
        "planets": planets,
        "veins": veins,
        "entities": entities,
        "item_stats": stats,
    }
    return {name: rng.delivered(rows) for name, rows in tables.items()}


def _generate_metrics(rng: RandomDataGenerator) -> dict:
    return {
        "Star": rng.mostly("Sun", None, "Twin"),
        "production_actual": rng.mostly(
            rng.of(0, 0, 0, 14, 15, 29, 30, 60), None, -4, INT_MAX
        ),
        "consumption_actual": rng.of(0, 5, None),
        "production_theoretical": rng.mostly(60, None, 0, 90, INT_MAX),
        "consumption_theoretical": rng.mostly(rng.of(30, 30, 90), None, 120),
        "producers": rng.mostly(1, 0, None),
    }


def _generate_history(rng: RandomDataGenerator) -> list[dict]:
    ticks = [SEGMENT + 6_000 * step for step in range(-5, 5)] + [
        -1,
        0,
        3 * SEGMENT,
        2**40,
    ]
    load_times = [
        timestamp_at(days=-day, minutes=minute)
        for day in (0, 6, 10, 13)
        for minute in (-1, 0, 20)
    ]
    series_keys = [
        {"unique_game_identifier": game_id, "Planet": planet, "Product": product}
        for game_id in [*GAME_IDS, None]
        for planet in PLANET_NAMES[:4]
        for product in rng.sample([*ITEM_NAMES, "invalid"], 3)
    ]
    rows = [
        builders.history_row(
            rng.mostly(rng.choice(load_times), None),
            game_time_elapsed=tick,
            **series_key,
            **_generate_metrics(rng),
        )
        for series_key in series_keys
        for tick in rng.choices(ticks, k=rng.randint(1, 16))
    ]
    return rng.delivered(rows, lost=0)


def _generate_record(rng: RandomDataGenerator) -> dict:
    load_time = START_MS + rng.of(
        -60_000, 0, 0, 1, 600_000, 600_001, 1_200_001, 86_400_000
    )
    record = builders.record(
        Product=rng.mostly(rng.choice(ITEM_NAMES[:2]), None, "", *ITEM_NAMES),
        unique_game_identifier=rng.choice([*GAME_IDS, None]),
        game_time_elapsed=rng.mostly(rng.of(0, SEGMENT), None, 2**40),
        event_time=rng.mostly(load_time, None, -1, 253_402_300_800_000),
        **_generate_metrics(rng),
    )
    if rng.random() < 0.12:
        record[rng.of("consumers", "event_time")] = rng.of(
            "7", 1.0, 2**31, 2**63, True, {}, [1]
        )
    if rng.random() < 0.12:
        record[rng.of("product", "extra")] = record.pop(
            rng.of("Star", "Planet", "producers")
        )
    return record


def _generate_message_value(rng: RandomDataGenerator) -> bytes | None:
    op = rng.mostly(rng.of("c", "c", "c", "r", "u", "d"), None, "x")
    source = {
        "ts_ms": rng.mostly(START_MS + rng.randint(0, 3), None, "5", -1),
        "server_id": rng.mostly(1, None, 1.5),
        "file": rng.mostly("log.1", None, "log.2"),
        "pos": rng.randint(0, 3),
        "row": rng.mostly(0, None, 2**31),
    }
    value = builders.envelope(
        (
            None
            if op == "d"
            else rng.mostly(
                _generate_record(rng), _generate_record(rng), "{}", [], {}, 5
            )
        ),
        op,
        before=_generate_record(rng) if op in ("u", "d") else None,
        source=rng.mostly(source, None, 3),
        ts_ms=rng.mostly(START_MS, 1e3),
        transaction=rng.mostly(None, {"id": "t1"}),
    )
    invalid_utf8 = value.replace(b"struct", b"\xed\xa0\x80")
    malformed = (
        None,
        b"",
        value[:-1],
        value + b"x",
        value * 2,
        b"[" + value + b"]",
        invalid_utf8,
    )
    return rng.mostly(
        value, *malformed, b"{}", b'{"payload":"{}"}', b"\n " + value + b" "
    )


def _generate_messages(rng: RandomDataGenerator) -> list[dict]:
    values = rng.delivered([_generate_message_value(rng) for _ in range(700)], lost=0)
    offsets = rng.sample(range(SEGMENT - 450, SEGMENT + 450), len(values))
    minutes = (-30, 0, 30, 60, 1500, 7000)
    arrival_times = [
        timestamp_at(minutes=minute, microseconds=micro)
        for minute in minutes
        for micro in (0, 1)
    ]
    return [
        builders.message(offset, value, rng.choice(arrival_times), rng.mostly(0, 1))
        for offset, value in zip(offsets, values)
    ]


def _generate_uploads(rng: RandomDataGenerator) -> list[dict]:
    def random_body():
        text = json.dumps(
            [_generate_record(rng) for _ in range(4)], indent=rng.of(None, 1)
        )
        malformed = (
            None,
            "",
            " ",
            "[]",
            "{}",
            "[1]",
            text[:-1],
            text + "]",
            text[:-1] + ",null]",
        )
        return rng.of(text, text, rng.choice(malformed))

    def random_timestamp():
        return timestamp_at(minutes=rng.of(-30, 0, 30, 1470), microseconds=rng.of(0, 1))

    uploads = [(random_body(), random_timestamp(), rng.of(*"aAbc")) for _ in range(50)]
    duplicate_body = json.dumps([_generate_record(rng)])
    uploads = rng.delivered(
        uploads + [(duplicate_body, timestamp_at(days=day), "d") for day in (2, 3)],
        lost=0,
    )
    return [
        builders.upload(export_id, *upload) for export_id, upload in enumerate(uploads)
    ]
