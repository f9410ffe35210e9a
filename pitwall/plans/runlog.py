"""Reports on loader runs: their history, the errors of failed batches, and records waiting to land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_PREFIX = "run_id="
ERROR_MARK = "; error="


def load_errors_report(errors: DataFrame, batches: DataFrame) -> DataFrame:
    """Errors of failed batches with their batch's start and duration, newest first; copies count once."""
    failed = batches.where("status = 'failed'").select("batch_id", "started_at", "duration_ms").distinct()
    own = errors.select(
        "occurred_at", "error_id", "batch_id", "run_id", "source_name", "target_table", "error_message", "error_details"
    ).distinct()
    return own.join(failed, "batch_id").orderBy(F.col("occurred_at").desc(), "error_id").select(
        "occurred_at", "error_id", "batch_id", "run_id", "source_name", "target_table",
        "started_at", "duration_ms", "error_message", "error_details",
    )


def run_history(status: DataFrame) -> DataFrame:
    """One row per component and run: start, end, outcome, duration and error.

    A run that never reported an outcome has no end.  Of several outcomes the latest counts;
    at the same time a failure goes first, then the greatest details.
    """
    details = F.col("details")
    after_prefix = F.substring_index(F.substr(details, F.lit(len(RUN_PREFIX) + 1)), ";", 1)
    outcome = F.struct("status_time", (F.col("status") == "failed").alias("failed"), "details", "status")
    runs = (
        status.withColumn("run_id", F.when(details.startswith(RUN_PREFIX), after_prefix).otherwise(details))
        .groupBy("component", "run_id")
        .agg(
            F.min(F.when(F.col("status") == "started", F.col("status_time"))).alias("started_at"),
            F.max(F.when(F.col("status").isin("finished", "failed"), outcome)).alias("last"),
        )
    )
    mark = F.instr(F.col("last.details"), ERROR_MARK)
    error = F.substr(F.col("last.details"), mark + len(ERROR_MARK))
    micros = F.unix_micros("last.status_time") - F.unix_micros("started_at")
    return runs.select(
        "component", "run_id", "started_at",
        F.col("last.status_time").alias("ended_at"),
        F.col("last.status").alias("outcome"),
        F.call_function("div", micros, F.lit(1000)).alias("duration_ms"),
        F.when(F.col("last.failed") & (mark > 0), error).alias("error"),
    )


def topic_lag(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per topic partition: records published, landed and waiting, and since when they wait.

    Landed offsets are kept as the bits of one number for each block of 64, since offsets mostly follow
    one another: a task then holds a row for each block, not for each record.
    """
    block = ["topic", "partition", F.expr("shiftright(offset, 6)").alias("block")]
    bit = F.expr("CAST(offset & 63 AS INT)")
    landed_bits = landed.select(*block, F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    arrived = landed_bits.groupBy("topic", "partition", "block").agg(F.bit_or("bit").alias("bits"))
    # Only the blocks are held for the join; records pass by unsorted.
    joined = messages.select(*block, bit.alias("bit"), "timestamp").join(arrived.hint("shuffle_hash"), ["topic", "partition", "block"], "left")
    waiting = F.coalesce(F.getbit("bits", F.col("bit")) == 0, F.lit(True))
    records = joined.withColumn("arrived", F.when(~waiting, True))
    return records.groupBy("topic", "partition").agg(
        F.count("*").alias("published"),
        F.count("arrived").alias("landed"),
        F.count_if(waiting).alias("lag"),
        F.min(F.when(waiting, F.col("timestamp"))).alias("waiting_since"),
    )


def load_outages(batches: DataFrame) -> DataFrame:
    """Each unbroken series of failed batches of a table, with its last error and the recovery.

    The successful batches before a batch number its series; the success that ends a series has
    the same number.  They are counted day by day first, so a table with most of the
    log isn't put in order by one task.
    """
    logged = batches.where("status IN ('success', 'failed')").dropDuplicates(["batch_id"])
    loads = logged.select("target_table", "batch_id", "started_at", "finished_at", "error_message", F.to_date("started_at").alias("day"), (F.col("status") == "success").alias("good"))
    earlier = Window.partitionBy("target_table").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = loads.groupBy("target_table", "day").agg(F.count_if("good").alias("n")).select("target_table", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    same_day = Window.partitionBy("target_table", "day").orderBy("started_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    series = loads.withColumn("today", F.count_if("good").over(same_day)).join(days, ["target_table", "day"]).withColumn("series", F.col("before") + F.col("today"))
    failed = ~F.col("good")
    return (
        series.groupBy("target_table", "series")
        .agg(
            F.min(F.when(failed, F.struct("started_at", "batch_id"))).alias("first"),
            F.count_if(failed).alias("failed_batches"),
            F.max(F.when(failed, F.struct("started_at", "batch_id", "error_message"))).alias("last"),
            F.max(F.when(F.col("good"), F.col("finished_at"))).alias("recovered_at"),
        )
        .where("failed_batches > 0")
        .select(
            "target_table", F.col("first.batch_id").alias("first_batch_id"), "first.started_at", "failed_batches",
            F.col("last.error_message").alias("last_error"), "recovered_at",
        )
    )


# ---- the results as SQL ------------------------------------------------

LOAD_ERRORS_REPORT_SQL = """
SELECT DISTINCT e.occurred_at, e.error_id, e.batch_id, e.run_id, e.source_name, e.target_table,
       b.started_at, b.duration_ms, e.error_message, e.error_details
FROM load_errors e JOIN load_batches b ON b.batch_id = e.batch_id AND b.status = 'failed'
"""

RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT *, CASE WHEN details LIKE 'run_id=%' THEN split_part(details[8:], ';', 1) ELSE details END AS run_id FROM run_status),
ended AS (
  SELECT *, row_number() OVER (PARTITION BY component, run_id ORDER BY status_time DESC, status = 'failed' DESC, details DESC) AS nth
  FROM runs WHERE status IN ('finished', 'failed')),
started AS (
  SELECT component, run_id, min(status_time) FILTER (WHERE status = 'started') AS started_at FROM runs GROUP BY ALL)
SELECT s.component, s.run_id, s.started_at, e.status_time AS ended_at, e.status AS outcome,
       (epoch_us(e.status_time) - epoch_us(s.started_at)) // 1000 AS duration_ms,
       CASE WHEN e.status = 'failed' AND contains(e.details, '; error=') THEN e.details[instr(e.details, '; error=') + 8:] END AS error
FROM started s LEFT JOIN ended e ON e.component = s.component AND e.run_id = s.run_id AND e.nth = 1
"""

TOPIC_LAG_SQL = """
SELECT m.topic, m.partition, count(*) AS published, count(l.topic) AS landed, count(*) - count(l.topic) AS lag,
       min(m.timestamp) FILTER (WHERE l.topic IS NULL) AS waiting_since
FROM event_messages m LEFT JOIN (SELECT DISTINCT topic, partition, "offset" FROM landed_records) l
  ON l.topic = m.topic AND l.partition = m.partition AND l."offset" = m."offset"
GROUP BY 1, 2
"""

LOAD_OUTAGES_SQL = """
WITH loads AS (SELECT DISTINCT ON (batch_id) * FROM load_batches WHERE status IN ('success', 'failed')),
marked AS (
  SELECT *, lag(status) OVER w AS before,
         first_value(CASE WHEN status = 'success' THEN finished_at END IGNORE NULLS) OVER (
           PARTITION BY target_table ORDER BY started_at, batch_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
  FROM loads WINDOW w AS (PARTITION BY target_table ORDER BY started_at, batch_id)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS DISTINCT FROM 'failed') OVER (
    PARTITION BY target_table ORDER BY started_at, batch_id ROWS UNBOUNDED PRECEDING) AS outage
  FROM marked WHERE status = 'failed')
SELECT target_table, arg_min(batch_id, (started_at, batch_id)) AS first_batch_id, min(started_at) AS started_at, count(*) AS failed_batches,
       arg_max(error_message, (started_at, batch_id)) AS last_error, max(recovered_at) AS recovered_at
FROM numbered GROUP BY target_table, outage
"""
