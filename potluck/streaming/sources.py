"""Streaming sources: a topic, a folder of message files, a folder of batch files.

Every source yields the same columns as the batch readers, so the decoding
and cleaning expressions are shared between tables and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from potluck.session import table_path
from potluck.sources.batch_files import named_file
from potluck.sources.messages import from_kafka


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table (``<name>.parquet``, a file or a folder of parts)."""
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream takes a folder or a pattern; the pattern matches one file as well as a folder of parts.
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")


def folder_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in a folder, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def kafka_messages(spark: SparkSession, servers: str, topic: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic from its earliest offset as message rows.

    Needs the Spark Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_kafka(reader.load())


def batch_file_stream(spark: SparkSession, folder: str, pattern: str = r"\.json$",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream whole JSON batch files from a folder and below as (file_path, body) rows."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select(named_file(F.col("path")).alias("file_path"), F.col("content").cast("string").alias("body")) \
        .where(F.col("file_path").rlike(pattern))
