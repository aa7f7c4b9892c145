"""The input tables and their declared schemas."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from beltline.records import HISTORY_FIELDS, table_ddl

Tables = Mapping[str, DataFrame]

_CAPTURE_KEY_DDL = "game_id string, tick bigint"
_PLANET_KEY_DDL = f"{_CAPTURE_KEY_DDL}, planet_id bigint"

SCHEMAS = {
    "metric_history": table_ddl(HISTORY_FIELDS),
    "change_events": "partition_id bigint, msg_offset bigint, msg_time timestamp, msg_value binary",
    "snapshot_exports": "export_id bigint, object_key string, uploaded_at timestamp, body string",
    "machines": f"""
        {_PLANET_KEY_DDL}, family string, slot bigint, machine_id bigint, product_id bigint, speed int,
        miner_type string, vein_count int, vein_ids array<bigint>, current_vein_index int,
        mining_period int, entity_id bigint,
        recipe_id bigint, time_spend int, speed_override int, force_acc_mode boolean,
        requires array<bigint>, require_counts array<int>,
        products array<bigint>, product_counts array<int>,
        matrix_mode boolean, research_mode boolean, tech_id bigint,
        fluid_id bigint, produce_prob float,
        bullet_id bigint, charge_spend int, cold_spend int,
        is_collector boolean, collection_ids array<bigint>, collection_per_tick array<float>,
        fuel_id bigint, fuel_heat bigint, use_fuel_per_tick bigint, product_heat bigint,
        capacity_current_tick bigint, catalyst_id bigint
    """,
    "game_states": f"""
        {_CAPTURE_KEY_DDL}, captured_at timestamp, mining_speed_scale float, tech_speed int,
        oil_speed_multiplier float,
        tech_states array<struct<
            tech_id bigint, unlocked boolean, hash_needed bigint, level_hash_needed bigint>>
    """,
    "planets": f"""
        {_PLANET_KEY_DDL}, planet_name string, star_name string, water_item_id bigint,
        gas_total_heat double, collectors_work_cost double
    """,
    "veins": f"{_PLANET_KEY_DDL}, vein_id bigint, product_id bigint, amount int",
    "entities": f"{_PLANET_KEY_DDL}, entity_id bigint, station_id bigint, miner_id bigint",
    "item_stats": f"{_PLANET_KEY_DDL}, item_id bigint, total array<bigint>",
    "item_catalog": "item_id bigint, item_name string",
    "techs": """
        tech_id bigint, tech_name string, pre_techs array<bigint>,
        item_ids array<bigint>, item_points array<int>
    """,
    "bonus_table": "bonus_index bigint, inc float, acc float",
}


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder, reading at most ``files_per_batch`` files per batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    folder, separator, name = as_pattern(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")


class TableFolder(Tables):
    """The input tables, each stored as ``<folder>/<name>.parquet``.

    A table's files are listed once, on first use, so all parts of a query see the same files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def path(self, name: str) -> str:
        """Return the storage path of table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read table ``name`` as a stream that picks up files as they are added."""
        return stream_parquet(
            self.spark, self.path(name), SCHEMAS[name], files_per_batch
        )
