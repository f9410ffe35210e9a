"""Load monitoring: the per-minute rollup, dashboard tiles and series, and log tails.

The rollup is additive: every counter is a sum, so partial rollups of any
split of the audit log (micro-batches, late arrivals, compacted
rows) add up to the rollup of the whole log.  Series therefore always
re-sum on read.  Time-range filters are stated on the minute and mirrored as
a coarse bound on ``started_at`` so Parquet can skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numbers import ratio, round_half_even

SUCCESS, FAILED = "success", "failed"
COUNTERS = ("rows_loaded", "batches_count", "success_count", "failed_count", "total_duration_ms")


def _status_is(value: str) -> Column:
    return F.col("status") == F.lit(value)


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def rollup_1m(load_batches: DataFrame) -> DataFrame:
    """Per minute of ``started_at``, source and target table: rows, batches, outcomes and duration."""
    return load_batches.groupBy(minute_of(F.col("started_at")).alias("minute"), "source_name", "target_table").agg(
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.count(F.lit(1)).alias("batches_count"),
        F.count_if(_status_is(SUCCESS)).alias("success_count"),
        F.count_if(_status_is(FAILED)).alias("failed_count"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("long").alias("total_duration_ms"),
    )


def sum_partials(partials: DataFrame) -> DataFrame:
    """Merge partial rollup rows into one row per key by summing the counters."""
    return partials.groupBy("minute", "source_name", "target_table").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS]
    )


def _in_range(load_batches: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Audit rows whose minute lies in ``[start, end]``, both inclusive; by default the 30 days up to now."""
    end = end or dt.datetime.now(dt.timezone.utc)
    start = start or end - dt.timedelta(days=30)
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    coarse = (F.col("started_at") >= F.date_trunc("minute", lo)) & (
        F.col("started_at") < F.date_trunc("minute", hi) + F.expr("INTERVAL 1 MINUTE")
    )
    exact = minute_of(F.col("started_at")).between(lo, hi)
    return load_batches.where(coarse & exact)


def _series(load_batches: DataFrame, start: dt.datetime | None, end: dt.datetime | None, by_table: bool) -> DataFrame:
    stats = rollup_1m(_in_range(load_batches, start, end))
    keys = [F.col("minute").alias("time")] + ([F.col("target_table")] if by_table else [])
    return stats.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])


def rows_per_minute(load_batches: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    s = _series(load_batches, start, end, True)
    return s.select("time", "target_table", F.col("rows_loaded").alias("rows_published")).orderBy("time", "target_table")


def batches_per_minute(load_batches: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    s = _series(load_batches, start, end, True)
    return s.select("time", "target_table", "batches_count").orderBy("time", "target_table")


def duration_per_minute(load_batches: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Mean batch duration per minute and table, failures included, 2 decimals."""
    s = _series(load_batches, start, end, True)
    avg = round_half_even(ratio(F.col("total_duration_ms"), F.col("batches_count")), 2)
    return s.select("time", "target_table", avg.alias("avg_duration_ms")).orderBy("time", "target_table")


def outcomes_per_minute(load_batches: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    s = _series(load_batches, start, end, False)
    return s.select("time", F.col("success_count").alias("successful_batches"), F.col("failed_count").alias("failed_batches")).orderBy("time")


def rows_published(load_batches: DataFrame) -> DataFrame:
    return load_batches.where(_status_is(SUCCESS)).agg(
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("rows_published")
    )


def successful_batches(load_batches: DataFrame) -> DataFrame:
    return load_batches.agg(F.count_if(_status_is(SUCCESS)).alias("successful_batches"))


def failed_batches(load_batches: DataFrame) -> DataFrame:
    return load_batches.agg(F.count_if(_status_is(FAILED)).alias("failed_batches"))


def avg_batch_duration(load_batches: DataFrame) -> DataFrame:
    """Unrounded mean duration of successful batches; NULL when there are none."""
    return load_batches.where(_status_is(SUCCESS)).agg(F.avg(F.col("duration_ms").cast("double")).alias("avg_duration_ms"))


def latest_batches(load_batches: DataFrame, n: int = 50) -> DataFrame:
    return load_batches.orderBy(F.col("started_at").desc(), F.col("batch_id").asc()).limit(n).select(
        "started_at", "source_name", "target_table", "rows_loaded", "duration_ms", "status", "error_message"
    )


def latest_status(run_status: DataFrame, n: int = 50) -> DataFrame:
    return run_status.orderBy(
        F.col("status_time").desc(), F.col("component").asc(), F.col("status").asc(), F.col("message").asc(), F.col("details").asc()
    ).limit(n).select("status_time", "component", "status", "message", "details")


def recent_batches_report(load_batches: DataFrame, n: int = 10) -> DataFrame:
    """Most recent batches with the start time as second-precision text (the sort key)."""
    text = F.date_format("started_at", "yyyy-MM-dd HH:mm:ss")
    return (
        load_batches.select(
            "source_name", "target_table", F.col("rows_loaded").alias("rows_published"), "duration_ms", "status",
            text.alias("started_at"), "batch_id",
        )
        .orderBy(F.col("started_at").desc(), F.col("batch_id").asc())
        .limit(n)
        .drop("batch_id")
    )


def producer_summary(load_batches: DataFrame) -> DataFrame:
    return load_batches.agg(
        F.count(F.lit(1)).alias("total_batches"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("total_rows_published"),
        F.count_if(_status_is(SUCCESS)).alias("successful_batches"),
        F.count_if(_status_is(FAILED)).alias("failed_batches"),
        round_half_even(F.avg(F.col("duration_ms").cast("double")), 2).alias("avg_duration_ms"),
    )


# ---- the results as SQL ------------------------------------------------

ROLLUP_1M_SQL = """
SELECT date_trunc('minute', started_at) AS minute, source_name, target_table,
       CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded, count(*) AS batches_count,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_count,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
FROM load_batches GROUP BY 1, 2, 3
"""

# The series over November 2026, both ends inclusive.
_RANGE_SQL = f"""
SELECT * FROM ({ROLLUP_1M_SQL})
WHERE minute BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""
ROWS_PER_MINUTE_SQL = f"""
SELECT minute AS time, target_table, CAST(sum(rows_loaded) AS BIGINT) AS rows_published
FROM ({_RANGE_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""
BATCHES_PER_MINUTE_SQL = f"""
SELECT minute AS time, target_table, CAST(sum(batches_count) AS BIGINT) AS batches_count
FROM ({_RANGE_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""
DURATION_PER_MINUTE_SQL = f"""
SELECT minute AS time, target_table,
       round_even(CAST(sum(total_duration_ms) AS DOUBLE) / nullif(sum(batches_count), 0) * 100, 0) / 100 AS avg_duration_ms
FROM ({_RANGE_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""
OUTCOMES_PER_MINUTE_SQL = f"""
SELECT minute AS time, CAST(sum(success_count) AS BIGINT) AS successful_batches,
       CAST(sum(failed_count) AS BIGINT) AS failed_batches
FROM ({_RANGE_SQL}) GROUP BY 1 ORDER BY 1
"""
ROWS_PUBLISHED_SQL = "SELECT CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS rows_published FROM load_batches WHERE status = 'success'"
SUCCESSFUL_BATCHES_SQL = "SELECT count(*) AS successful_batches FROM load_batches WHERE status = 'success'"
FAILED_BATCHES_SQL = "SELECT count(*) AS failed_batches FROM load_batches WHERE status = 'failed'"
AVG_BATCH_DURATION_SQL = "SELECT avg(duration_ms) AS avg_duration_ms FROM load_batches WHERE status = 'success'"
LATEST_BATCHES_SQL = """
SELECT started_at, source_name, target_table, rows_loaded, duration_ms, status, error_message
FROM load_batches ORDER BY started_at DESC, batch_id ASC LIMIT 50
"""
LATEST_STATUS_SQL = """
SELECT status_time, component, status, message, details FROM run_status
ORDER BY status_time DESC, component, status, message, details LIMIT 50
"""
RECENT_BATCHES_REPORT_SQL = """
SELECT source_name, target_table, rows_published, duration_ms, status, started_at FROM (
  SELECT source_name, target_table, rows_loaded AS rows_published, duration_ms, status,
         strftime(started_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS started_at, batch_id
  FROM load_batches ORDER BY 6 DESC, batch_id ASC LIMIT 10)
"""
PRODUCER_SUMMARY_SQL = """
SELECT count(*) AS total_batches, CAST(coalesce(sum(rows_loaded), 0) AS BIGINT) AS total_rows_published,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS successful_batches,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_batches,
       round_even(avg(duration_ms) * 100, 0) / 100 AS avg_duration_ms
FROM load_batches
"""
