"""Landing topic records into raw tables, exactly once, with a quarantine for bad records.

Each micro-batch is decoded (fields bind by name, unknown fields are
ignored, ``12.0`` is accepted for an integer), the envelope is dropped and
``loaded_at`` is the record timestamp truncated to milliseconds.  Records
that parse and carry every NOT NULL column land; the rest go to the
quarantine with their topic, partition and offset.  Nothing is deduplicated:
repeats and corrections all land, and latest-version reads decide later.

Exactly-once on plain Parquet: a micro-batch writes into its own folder,
``<table>/source=topic/batch=<id>/``, in overwrite mode.  A batch retried after a failure
has the same id and the same offsets, so it replaces its own partial output
instead of adding rows twice; the query's checkpoint makes a restart resume
after the last committed batch.  Inside a batch folder rows are sorted
by ``race_id div 100`` and key.  Upkeep
compacts the table while landing goes on (see :mod:`pitwall.sources.growing`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall import specs
from pitwall.plans.messages import decode_rows, landed_rows_sql
from pitwall.sources.growing import add_arrival, read_arrivals

QUARANTINE_COLUMNS = ("topic", "partition", "offset", "timestamp", "parsed", "value")


def land(records: DataFrame, spec: specs.TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split a batch of records into landed raw rows and quarantined records."""
    return split_decoded(decode_rows(records, spec), spec)


def split_decoded(decoded: DataFrame, spec: specs.TableSpec) -> tuple[DataFrame, DataFrame]:
    """Landed rows and quarantined records of already decoded records."""
    rows = decoded.where(F.col("complete")).select(
        *[c.name for c in spec.data_columns], F.date_trunc("millisecond", F.col("timestamp")).alias(spec.version)
    )
    bad = decoded.where(~F.col("complete")).select(*QUARANTINE_COLUMNS)
    return rows, bad


def write_landed(rows: DataFrame, spec: specs.TableSpec, table_root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own batch folder.

    Overwrite mode only ever replaces this query's own output for the same
    batch id -- a failed earlier attempt of the batch being retried.
    """
    add_arrival(rows, spec, table_root, "topic", batch_id)


def write_quarantine(bad: DataFrame, quarantine_root: str, batch_id: int) -> None:
    bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")


def landing_batch(
    spec: specs.TableSpec, table_root: str, quarantine_root: str, notes: tuple[str, str] | None = None
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that lands one micro-batch.

    ``notes`` is a folder for the numbers of records landed and set aside, and the name of the run.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        # One task reads a topic partition or a small file; decoding is dealt to all cores.
        cores = batch.sparkSession.sparkContext.defaultParallelism
        if batch.rdd.getNumPartitions() < cores:
            batch = batch.repartition(cores, "partition", "offset")
        # Decode once; the landed write (sampling, then shuffle) and the quarantine reuse it.
        decoded = decode_rows(batch, spec).persist()
        try:
            rows, bad = split_decoded(decoded, spec)
            write_landed(rows, spec, table_root, batch_id)
            write_quarantine(bad, quarantine_root, batch_id)
            if notes is not None:
                folder, run_name = notes
                complete = F.coalesce("complete", F.lit(False))
                counts = decoded.agg(F.count_if(complete).alias("rows_added"), F.count_if(~complete).alias("set_aside"))
                counts.withColumn("run", F.lit(run_name)).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        finally:
            decoded.unpersist()

    return run


def start_ingest(
    records: DataFrame,
    spec: specs.TableSpec,
    table_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    notes: tuple[str, str] | None = None,
) -> StreamingQuery:
    """Start landing a topic stream into a raw table; returns the running query."""
    writer = records.writeStream.foreachBatch(landing_batch(spec, table_root, quarantine_root, notes)).option(
        "checkpointLocation", checkpoint
    ).queryName(f"ingest_{spec.name}")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed(spark: SparkSession, spec: specs.TableSpec, table_root: str, parts: list[int] | None = None) -> DataFrame:
    """The landed raw rows (all batches), or those of some storage partitions, with the declared columns."""
    return read_arrivals(spark, spec, table_root, parts).select(*spec.names)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return spark.read.parquet(quarantine_root).select(*QUARANTINE_COLUMNS)


# ---- the results as SQL ------------------------------------------------

INGEST_RESULTS_SQL = landed_rows_sql(specs.RESULTS)
INGEST_QUALIFYING_SQL = landed_rows_sql(specs.QUALIFYING)
INGEST_LAP_TIMES_SQL = landed_rows_sql(specs.LAP_TIMES)
INGEST_PIT_STOPS_SQL = landed_rows_sql(specs.PIT_STOPS)

