"""Keeping the lap-time mart current while lap records stream in.

A latest-version mart cannot be maintained by a streaming aggregation: a
correction must *replace* a lap's earlier value, so minima, maxima and means
need retraction.  Instead each micro-batch

1. lands its records exactly as the ingestion stream does
   (:mod:`pitwall.streaming.ingest`), then
2. recomputes the per-(race, driver) partial aggregates -- laps, min, max
   and integer sum of milliseconds over the latest version of each lap --
   for the races the batch touched, and writes them into the batch's own
   folder of the partials table.

The mart is then a cheap read: each race's partials from the newest batch
that has the race, joined to races, circuits and drivers and regrouped by
names.  Work per batch is proportional to the races it touches, late and
corrected laps update their old groups, readers never see a half-written
race, and a retried batch replaces its own folder with the same values.

Batches are kept in groups.  The first batch of a group carries the partials of all
earlier ones over into it, and readers open the newest group alone, so a read
stays as small as the mart however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall import specs
from pitwall.plans import marts, models
from pitwall.plans.messages import decode_rows
from pitwall.session import names_in, path_exists
from pitwall.streaming.ingest import read_landed, split_decoded, write_landed, write_quarantine

SPEC = specs.LAP_TIMES
BATCHES_A_GROUP = 50
#: Partials that a group took over from the one before; any batch of its own is newer.
CARRIED = "batch=-1"


def newest_group(spark: SparkSession, partials_root: str) -> str | None:
    """The last group that holds everything before it."""
    numbers = sorted((int(name.partition("=")[2]) for name in names_in(spark, partials_root) if name.startswith("group=")), reverse=True)
    groups = (f"{partials_root}/group={n}" for n in numbers)
    return next((g for g in groups if path_exists(spark, f"{g}/{CARRIED}/_SUCCESS")), None)


def refresh_partials(spark: SparkSession, table_root: str, partials_root: str, rows: DataFrame, batch_id: int) -> None:
    """Recompute the lap partials of all races that ``rows``, a landed batch, holds laps of."""
    # At most one value for each storage partition comes back.
    touched = rows.agg(F.collect_set(F.expr(SPEC.partition_expr)), F.min("race_id"), F.max("race_id")).first()
    parts, first, last = touched
    if not parts:
        return
    # Laps are stored by partition and sorted by race: the range lets Parquet skip other races.
    laps = read_landed(spark, SPEC, table_root, parts).where(F.col("race_id").between(first, last))
    laps = laps.join(rows.select("race_id").distinct(), "race_id", "left_semi").select(*SPEC.names)
    partials = marts.per_race_driver(models.fact_lap_times(laps).select("race_id", "driver_id", "milliseconds"))
    group = f"{partials_root}/group={batch_id // BATCHES_A_GROUP}"
    if newest_group(spark, partials_root) != group:
        read_partials(spark, partials_root).write.mode("overwrite").parquet(f"{group}/{CARRIED}")
    partials.write.mode("overwrite").parquet(f"{group}/batch={batch_id}")


def live_batch(spark: SparkSession, table_root: str, quarantine_root: str, partials_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_rows(batch, SPEC).persist()
        try:
            rows, bad = split_decoded(decoded, SPEC)
            write_landed(rows, SPEC, table_root, batch_id)
            write_quarantine(bad, quarantine_root, batch_id)
            refresh_partials(spark, table_root, partials_root, rows, batch_id)
        finally:
            decoded.unpersist()

    return run


def start_live(
    records: DataFrame, table_root: str, quarantine_root: str, partials_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    spark = records.sparkSession
    writer = records.writeStream.foreachBatch(live_batch(spark, table_root, quarantine_root, partials_root))
    writer = writer.option("checkpointLocation", checkpoint).queryName("live_lap_time_analysis")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_partials(spark: SparkSession, partials_root: str) -> DataFrame:
    """The maintained partials; none before the first lap has landed."""
    group = newest_group(spark, partials_root)
    if group is None:
        return marts.per_race_driver(spark.createDataFrame([], "race_id bigint, driver_id bigint, milliseconds bigint"))
    partials = spark.read.parquet(group)
    newest = partials.groupBy("race_id").agg(F.max("batch").alias("batch"))
    return partials.join(newest, ["race_id", "batch"], "left_semi").drop("batch")


def live_mart(spark: SparkSession, partials_root: str, races: DataFrame, circuits: DataFrame, drivers: DataFrame) -> DataFrame:
    """The lap-time mart from the maintained partials."""
    return marts.timing_by_names(read_partials(spark, partials_root), races, circuits, drivers, marts.LAP_MEASURES)


# ---- the results as SQL ------------------------------------------------


def _live_sql() -> str:
    from pitwall.plans.marts import LAP_MEASURES, _timing_sql
    from pitwall.plans.sqltext import latest_rows_sql
    from pitwall.streaming.ingest import INGEST_LAP_TIMES_SQL

    landed = latest_rows_sql(SPEC, source=f"({INGEST_LAP_TIMES_SQL})")
    fact = f"SELECT race_id, driver_id, lap, position, lap_time, milliseconds FROM {landed}"
    return _timing_sql(fact, LAP_MEASURES)


# The lap-time mart over the rows the lap topic lands as.
LIVE_LAP_TIME_ANALYSIS_SQL = _live_sql()
