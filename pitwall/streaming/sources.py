"""Streaming sources of topic records and audit rows.

Topics are read with Spark's Kafka source when a broker is configured
(``fmt="kafka"``), or, offline, from a folder of Parquet files holding
Kafka's record columns (``key, value, topic, partition, offset,
timestamp``).  Either way the stream is filtered to one topic, so each
topic has its own query, checkpoint and consumer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import specs


def topic_records(
    spark: SparkSession,
    source: str,
    topic: str | None,
    fmt: str = "files",
    max_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A stream of one topic's records, or of all records of the source if ``topic`` is None (files only).

    ``source`` is a folder or glob of record files (``fmt="files"``) or the
    Kafka bootstrap servers (``fmt="kafka"``).  ``max_per_trigger`` caps a
    micro-batch (files, or offsets for Kafka) so a backlog drains in paced steps.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source).option("subscribe", topic)
        reader = reader.option("startingOffsets", "earliest")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.options(**(options or {})).load().select(*specs.TOPIC_RECORD_SCHEMA.fieldNames())
    if fmt != "files":
        raise ValueError("fmt must be 'files' or 'kafka'")
    reader = spark.readStream.schema(specs.TOPIC_RECORD_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.options(**(options or {})).parquet(source).where(F.lit(True) if topic is None else F.col("topic") == topic)


def table_stream(spark: SparkSession, source: str, spec: specs.TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows appended to a stored table (Parquet files under ``source``, at any depth)."""
    reader = spark.readStream.schema(spec.schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*spec.names)
