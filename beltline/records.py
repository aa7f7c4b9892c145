"""Schema of a metric record: the metrics for one product on one planet at one game tick."""

from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A record field and its constraints in the history table."""

    json_name: str
    sql_type: str
    required: bool = False
    max_length: int | None = None

    @property
    def column(self) -> str:
        """The field's table column name."""
        return self.json_name.lower()

    @property
    def is_number(self) -> bool:
        """Whether the field has an integer type."""
        return self.sql_type in ("int", "bigint")


# The wire format of a record, in field order. In JSON, event_time is epoch milliseconds.
FIELDS = (
    Field("Product", "string", required=True, max_length=40),
    Field("Planet", "string", required=True, max_length=40),
    Field("Star", "string", max_length=40),
    Field("production_actual", "int"),
    Field("consumption_actual", "int"),
    Field("production_theoretical", "int"),
    Field("consumption_theoretical", "int"),
    Field("producers", "int"),
    Field("consumers", "int"),
    Field("game_time_elapsed", "bigint", required=True),
    Field("unique_game_identifier", "string", max_length=40),
    Field("event_time", "bigint"),
    Field("Product_Planet_elapsed", "string", required=True, max_length=120),
)

# Snapshots are not loaded yet, so they have no event_time; history stores it as a timestamp.
SNAPSHOT_FIELDS = tuple(field for field in FIELDS if field.column != "event_time")
HISTORY_FIELDS = tuple(
    replace(field, sql_type="timestamp") if field.column == "event_time" else field
    for field in FIELDS
)

RECORD_COLUMNS = [field.column for field in FIELDS]
SNAPSHOT_COLUMNS = [field.column for field in SNAPSHOT_FIELDS]

GAME_COL = "unique_game_identifier"
TICK_COL = "game_time_elapsed"
RECORD_KEY_COL = "product_planet_elapsed"
STATE_KEY = [GAME_COL, RECORD_KEY_COL]

# A total order on each key's records, so ties in load time are broken deterministically.
RECENCY = [
    "event_time",
    TICK_COL,
    *(
        column
        for column in RECORD_COLUMNS
        if column not in ("event_time", TICK_COL, *STATE_KEY)
    ),
]

UNKNOWN_PRODUCT = "invalid"

TICKS_PER_MINUTE = 3600
TICKS_PER_HOUR = 60 * TICKS_PER_MINUTE
SNAPSHOT_GAP_TICKS = 1800


def table_ddl(fields: Iterable[Field]) -> str:
    """Build a DDL schema string for ``fields`` using their table column names."""
    return ", ".join(f"{field.column} {field.sql_type}" for field in fields)


def json_ddl(fields: Iterable[Field]) -> str:
    """Build a DDL schema string for ``fields`` using their JSON names."""
    return ", ".join(f"{field.json_name} {field.sql_type}" for field in fields)
