"""Topics of keyed JSON messages, backed by Kafka or a directory.

Both backends stream the same schema (`schemas.TOPIC`) and accept `msg_key` and `msg_value` columns.
"""

import uuid
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from kerbside import schemas
from kerbside.files import Folder

# A Kafka message ID packs the partition into the high bits and the offset into the low bits.
_OFFSET_BITS = 48

# monotonically_increasing_id() uses this many low bits for the row and the rest for the partition.
_ROW_BITS = 33
_PUBLISH_PREFIX = "from-partition-"


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish messages to the topic and return them."""


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at or below `path`."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # Spark treats a plain path as a directory; a glob pattern can also match a single file.
    pattern = f"{parent or '.'}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(pattern)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. `options` are reader options, such as maxBytesPerTrigger."""

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, schemas.TOPIC, **self.options)

    def publish(self, messages: DataFrame) -> DataFrame:
        """Publish messages atomically by writing to a hidden directory and then renaming it.

        Each task writes a new topic partition, so IDs and offsets never repeat. Existing message
        IDs are preserved. If two publishers write concurrently, the slower one fails.
        """
        spark = messages.sparkSession
        topic = Folder(spark, self.path)
        first_partition = _next_partition(topic)
        staging = topic / f"_{uuid.uuid4().hex}"
        target = topic / f"{_PUBLISH_PREFIX}{first_partition:010}"
        metadata = {
            "message_id": col("_number"),
            "topic_partition": shiftright("_number", _ROW_BITS).cast("int"),
            "topic_offset": col("_number") % 2**_ROW_BITS,
            "received_at": current_timestamp(),
        }
        missing = {
            name: expr
            for name, expr in metadata.items()
            if name not in messages.columns
        }
        row_id = monotonically_increasing_id() + (first_partition << _ROW_BITS)
        enriched = (
            messages.withColumn("_number", row_id).withColumns(missing).drop("_number")
        )
        enriched.write.parquet(staging.path)
        staging.move_to(target)
        return spark.read.schema(messages.schema).parquet(target.path)


def _next_partition(topic: Folder) -> int:
    """Return the next unused topic partition number.

    Each published directory is named after its first partition, and each file after its task.
    """
    latest = [name for name in topic.names() if name.startswith(_PUBLISH_PREFIX)][-1:]
    if not latest:
        return 0
    files = [name for name in (topic / latest[0]).names() if name.startswith("part-")]
    last_task = max((int(name.split("-")[1]) for name in files), default=0)
    return int(latest[0].removeprefix(_PUBLISH_PREFIX)) + last_task + 1


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic schema."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which `options` are passed."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | defaults | self.options

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic without failing on lost offsets; `audits.offset_gaps` reports them."""
        settings = self._settings(
            subscribe=self.name, startingOffsets="earliest", failOnDataLoss="false"
        )
        return from_kafka_records(spark.readStream.load(format="kafka", **settings))

    def publish(self, messages: DataFrame) -> DataFrame:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.save(format="kafka", **self._settings(topic=self.name))
        return messages


def open_topic(uri: str) -> Topic:
    """Open a topic from a kafka://host:port[,host:port]/name URI or a directory path.

    Spark options may be given as a query string, such as ?maxOffsetsPerTrigger=1000000.
    """
    location, _, query = uri.partition("?")
    parts = urlsplit(location)
    options = dict(parse_qsl(query, strict_parsing=True))
    if parts.scheme != "kafka":
        return FolderTopic(location, options)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, not {location!r}")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), options)
