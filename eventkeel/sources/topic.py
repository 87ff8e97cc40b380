"""Message topics: Kafka when its connector is installed, else a folder of Parquet files.

The folder stand-in holds the columns a Kafka source delivers (key and value as strings,
topic, partition, offset, timestamp, timestampType). It replays from the start, so reading
from the earliest offset and restarting from a checkpoint behave as with Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "key string, value string, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)
TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def _decode_kafka(frame: DataFrame) -> DataFrame:
    return frame.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType",
    )


def publish_to_topic(messages: DataFrame, path: str | None = None, kafka: dict[str, str] | None = None) -> None:
    """Write (key, value) messages to a Kafka topic (``kafka`` options) or to a folder stand-in."""
    if kafka:
        messages.select("key", "value").write.format("kafka").options(**kafka).save()
        return
    messages.select(F.col("key").cast("string"), F.col("value").cast("string")).write.mode("append").parquet(path)


def read_topic(spark: SparkSession, path: str | None = None, kafka: dict[str, str] | None = None) -> DataFrame:
    """Read a topic whole as a batch, from the earliest offset."""
    if kafka:
        options = {"startingOffsets": "earliest", **kafka}
        return _decode_kafka(spark.read.format("kafka").options(**options).load())
    return spark.read.parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a topic from the earliest offset; progress lives in the query's checkpoint.

    A micro-batch of the folder stand-in takes a limited number of files or of bytes, not both.
    """
    if kafka:
        options = {"startingOffsets": "earliest", **kafka}
        return _decode_kafka(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path).select(*TOPIC_COLUMNS)
