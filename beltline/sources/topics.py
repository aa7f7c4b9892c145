"""The change topic, backed by Kafka or by a folder of Parquet files.

Both provide ``partition_id``, ``msg_offset``, ``msg_time`` and ``msg_value``. Kafka also provides
``topic``, which is needed to distinguish messages when subscribing to multiple topics.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from beltline.sources import storage
from beltline.sources.tables import SCHEMAS, stream_parquet

MESSAGE_ID_COLUMNS = ["partition_id", "msg_offset"]

# Spark numbers a task's rows in the lower bits of ``monotonically_increasing_id``.
_ROWS_PER_TASK = 1 << 33
_TASKS_PER_JOB = 1 << 31


def with_topic(messages: DataFrame) -> DataFrame:
    """Add a null ``topic`` column if it is missing, as it is for single-topic sources."""
    if "topic" in messages.columns:
        return messages
    return messages.withColumn("topic", lit(None).cast("string"))


@dataclass(frozen=True)
class KafkaTopic:
    """Comma-separated brokers and topics. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topics: str
    messages_per_batch: int | None = None

    def reader_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topics,
            "startingOffsets": starting_offsets,
        }
        if self.messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``msg_value`` with at-least-once delivery."""
        writer = messages.select(col("msg_value").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topics
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic to which producers append messages as Parquet files."""

    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append each row's ``msg_value`` to the topic.

        Each task writes a new partition with offsets starting at 0, so assigning offsets needs
        no read or shuffle. Later calls get higher partition ids.
        """
        publish_id = storage.allocate_sequence_number(
            messages.sparkSession, f"{self.path}/_published"
        )
        messages.select(
            (spark_partition_id() + lit(publish_id * _TASKS_PER_JOB)).alias(
                "partition_id"
            ),
            (monotonically_increasing_id() % _ROWS_PER_TASK).alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "msg_value",
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the folder."""
        return spark.read.schema(SCHEMAS["change_events"]).parquet(self.path)


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the change message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("value").alias("msg_value"),
        "topic",
    )


def read_change_stream(
    spark: SparkSession, topic: Topic, checkpoint: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Subscribe to ``topic`` for the query whose checkpoint location is ``checkpoint``.

    ``starting_offsets`` is ``earliest`` or ``latest`` and applies only to the first start;
    restarts resume from the checkpoint.
    """
    if isinstance(topic, KafkaTopic):
        options = topic.reader_options(starting_offsets)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(
            f"a folder starts at 'earliest' or 'latest', not {starting_offsets!r}"
        )
    stream = stream_parquet(
        spark, topic.path, SCHEMAS["change_events"], topic.files_per_batch
    )
    # No batch is committed for an empty folder, so a separate marker records the first start.
    marker_path = f"{checkpoint}/subscribed"
    if not storage.exists(spark, marker_path):
        if starting_offsets == "latest" and not storage.exists(
            spark, f"{checkpoint}/commits/0"
        ):
            _skip_existing_files(stream, checkpoint)
        storage.make_folder(spark, marker_path)
    return stream


def _skip_existing_files(stream: DataFrame, checkpoint: str) -> None:
    """Mark existing files as processed in the checkpoint without reading them."""
    writer = stream.writeStream.foreachBatch(lambda batch_df, batch_id: None)
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
