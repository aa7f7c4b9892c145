"""Builders for synthetic rows, with simple defaults that tests override as needed."""

import json
from datetime import UTC, datetime, timedelta

from beltline.records import FIELDS

START = datetime(2025, 3, 21, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
SITE = {"game_id": "007", "tick": 1800, "planet_id": 1}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def machine(family: str, slot: int = 1, **overrides: object) -> dict:
    return SITE | {"family": family, "slot": slot, "machine_id": slot} | overrides


def assembler(slot: int, requires: list, products: list, **overrides: object) -> dict:
    """Build an assembler row that turns one of each input into one of each product per second."""
    recipe = {
        "recipe_id": products[0] if products else 999,
        "requires": requires,
        "require_counts": [1] * len(requires),
        "products": products,
        "product_counts": [1] * len(products),
    }
    timing = {
        "time_spend": 600_000,
        "speed": 10_000,
        "speed_override": 0,
        "force_acc_mode": False,
    }
    return machine("assembler", slot, **(recipe | timing | overrides))


def game_state(**values: object) -> dict:
    speeds = {
        "mining_speed_scale": 1.0,
        "tech_speed": 1,
        "oil_speed_multiplier": 0.00004,
    }
    return {"game_id": "007", "tick": 1800, "captured_at": START} | speeds | values


def planet(**values: object) -> dict:
    gas = {"gas_total_heat": 40.0, "collectors_work_cost": 20.0}
    return (
        SITE
        | {"planet_name": "Home", "star_name": "Sun", "water_item_id": 9}
        | gas
        | values
    )


def record(**values: object) -> dict:
    """Build a metric record keyed by JSON field name."""
    dimensions = {
        "Product": "Gear",
        "Planet": "Home",
        "Star": "Sun",
        "unique_game_identifier": "007",
    }
    fields = (
        {field.json_name: 1 for field in FIELDS}
        | dimensions
        | {"event_time": START_MS}
        | values
    )
    key = "-".join(
        fields[name] or "" for name in ("Product", "Planet", "unique_game_identifier")
    )
    return fields | {
        "Product_Planet_elapsed": values.get("Product_Planet_elapsed", key)
    }


def history_row(load_time: datetime | None = START, **values: object) -> dict:
    columns = {name.lower(): value for name, value in record(**values).items()}
    return columns | {"event_time": load_time}


def envelope(after: object, op: str | None = "c", **payload: object) -> bytes:
    body = {
        "schema": {"type": "struct"},
        "payload": {"after": after, "op": op} | payload,
    }
    return json.dumps(body).encode()


def message(
    offset: int, value: bytes | None, timestamp: datetime = START, partition: int = 0
) -> dict:
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "msg_time": timestamp,
        "msg_value": value,
    }


def upload(
    export_id: int,
    body: list | str | None,
    uploaded_at: datetime = START,
    object_key: str = "a",
) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "export_id": export_id,
        "object_key": object_key,
        "uploaded_at": uploaded_at,
        "body": text,
    }


def catalogs() -> dict[str, list[dict]]:
    """Build catalogs with three chained bonus tiers, one research target, and the bonus levels."""
    tiers = [
        {"tech_id": n, "tech_name": f"增产剂 {n}", "pre_techs": [n - 1]}
        for n in (1, 2, 3)
    ]
    target = {"tech_id": 4, "tech_name": "Optics", "item_ids": [5], "item_points": [20]}
    levels = ((0, 0.0, 0.0), (1, 0.125, 0.25), (2, 0.2, 0.5), (4, 0.25, 1.0))
    return {
        "techs": [*tiers, target],
        "bonus_table": [
            dict(zip(("bonus_index", "inc", "acc"), level)) for level in levels
        ],
    }
