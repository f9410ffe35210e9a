"""A log of how a consumer gets on, which can be queried while it runs.

Every micro-batch notes, for each topic partition, how many records it read,
how far it came and which record it could not read last.  The log holds one
small folder a batch, so asking for the position never reads the topic again,
and a batch that is repeated after a stop replaces its own note.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.messages import parse_values
from pitwall.session import path_exists

NOTE_SCHEMA = (
    "run string, topic string, partition int, messages bigint, last_offset bigint, last_timestamp timestamp, "
    "parse_errors bigint, last_error_offset bigint, batch bigint"
)


def note_of(records: DataFrame) -> DataFrame:
    """One row per topic partition of a batch of records."""
    unreadable = ~F.col("parsed")
    return parse_values(records, []).groupBy("topic", "partition").agg(
        F.count("*").alias("messages"),
        F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(unreadable).alias("parse_errors"),
        F.max(F.when(unreadable, F.col("offset"))).alias("last_error_offset"),
    )


def start_log(records: DataFrame, log: str, checkpoint: str, run: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of topic records and log it under the name of this run; names sort in the order of the runs."""

    def note(batch: DataFrame, batch_id: int) -> None:
        note_of(batch).withColumn("run", F.lit(run)).coalesce(1).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    writer = records.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint).queryName("consumer_log")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def consumer_log(spark: SparkSession, log: str, run: str) -> DataFrame:
    """Where the consumer stood after a run, for each topic partition that it had read by then."""
    stored = spark.read.schema(NOTE_SCHEMA).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], NOTE_SCHEMA)
    return stored.where(F.col("run") <= run).groupBy("topic", "partition").agg(
        F.sum(F.when(F.col("run") == run, F.col("messages")).otherwise(0)).alias("messages_read"),
        F.max("last_offset").alias("last_offset"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("parse_errors").alias("parse_errors"),
        F.max("last_error_offset").alias("last_error_offset"),
    ).select(F.lit(run).alias("run"), "*")
