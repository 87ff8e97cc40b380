"""Line streams: a TCP socket, or a replayable folder stand-in with arrival times.

Socket streams cannot replay after a restart; the folder stand-in (Parquet files of
``value, received_at``) can, so it is the source for restartable jobs and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value string, received_at timestamp"


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, each stamped with its arrival time."""
    frame = (
        spark.readStream.format("socket").option("host", host).option("port", str(port))
        .option("includeTimestamp", "true").load()
    )
    return frame.select(F.col("value"), F.col("timestamp").alias("received_at"))


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Lines (with arrival times) from a folder of Parquet files, in file arrival order; a micro-batch takes limited files or bytes."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)
