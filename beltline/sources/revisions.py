"""A merge-on-read table whose upsert cost scales with the micro-batch rather than the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from beltline.operators.ranking import latest_per_key
from beltline.sources.lake import Destination

# Number of partitions on one level that are compacted into a single partition on the next.
FAN_IN = 8


class RevisionTable:
    """Stores the latest revision per key, exposed through ``view_sql`` over the CTE ``latest``.

    Each batch writes only its own rows, to a separate partition. Every ``FAN_IN`` batches those
    partitions are compacted into one, and likewise on higher levels, so a row is rewritten once
    per level and the partition count stays low. Compacted partitions are reused round-robin.
    Until then their rows are duplicated, which does not affect the latest revision.
    """

    def __init__(
        self,
        destination: Destination,
        ddl: str,
        keys: Sequence[str],
        view_sql: str = "SELECT * FROM latest",
        sorted_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        latest_sql = f"""
            SELECT * EXCEPT (revision, part, age) FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(keys)} ORDER BY revision DESC) AS age
                FROM stored
            ) WHERE age = 1
        """
        ddl = f"{ddl}, revision bigint, part int"
        full_view_sql = f"(WITH latest AS ({latest_sql}) {view_sql})"
        self.table = destination.table(ddl, "part", full_view_sql, sorted_by)

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key, and compact any full levels.

        Batch IDs must be sequential from 0. Replaying the latest batch is safe.
        """
        self._fill(batch_id % FAN_IN, df.withColumn("revision", lit(batch_id)))
        level_start, write_index = 0, batch_id
        while write_index % FAN_IN == FAN_IN - 1:
            level_df = self.table.read().filter(
                col("part").between(level_start, level_start + FAN_IN - 1)
            )
            level_start = level_start + FAN_IN
            write_index = write_index // FAN_IN
            self._fill(
                level_start + write_index % FAN_IN,
                latest_per_key(level_df, self.keys, ["revision"]),
            )

    def _fill(self, partition_id: int, df: DataFrame) -> None:
        self.table.replace_partitions(
            df.withColumn("part", lit(partition_id)), expendable=True
        )
