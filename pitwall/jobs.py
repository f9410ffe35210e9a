"""Published queries: one function per query, taking ``(spark, folder)``.

``folder`` holds the platform's stored tables (``<name>.parquet`` files or
``<name>/`` directories).  Each function wires the readers to a plan and
returns the lazy result; nothing is collected.  Parameters take their
documented defaults; call the plan functions directly for other values.
Jobs that keep state write below the session's ``spark.checkpoint.dir``, into
a fresh folder, or into the folder given as ``target``: a later call with the
same target appends to its tables and goes on where the last one stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall import specs
from pitwall.plans import build, changes, comparisons, loading, maintenance, marts, messages, models, monitoring, quality, racing, reconcile, reports, runlog, walkthrough
from pitwall.plans.audit import AuditLog
from pitwall.session import new_work_dir, use_utc
from pitwall.sources.tables import Tables
from pitwall.streaming.ingest import read_landed, start_ingest
from pitwall.streaming.live import live_mart, start_live
from pitwall.streaming.rollup import read_rollup, start_rollup
from pitwall.streaming.sources import table_stream, topic_records

UTC = dt.timezone.utc


def _tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


# ---- staging, dimensions, facts ----------------------------------------------


def stg_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_drivers(_tables(spark, folder)("drivers"))


def stg_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_constructors(_tables(spark, folder)("constructors"))


def stg_circuits(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_circuits(_tables(spark, folder)("circuits"))


def stg_races(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_races(_tables(spark, folder)("races"))


def stg_results(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_results(_tables(spark, folder)("results"))


def stg_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_lap_times(_tables(spark, folder)("lap_times"))


def stg_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_pit_stops(_tables(spark, folder)("pit_stops"))


def stg_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_qualifying(_tables(spark, folder)("qualifying"))


def dim_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return models.dim_drivers(_tables(spark, folder)("drivers"))


def dim_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return models.dim_constructors(_tables(spark, folder)("constructors"))


def dim_races(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return models.dim_races(t("races"), t("circuits"))


def fact_race_results(spark: SparkSession, folder: str) -> DataFrame:
    return models.fact_race_results(_tables(spark, folder)("results"))


def fact_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    return models.fact_lap_times(_tables(spark, folder)("lap_times"))


def fact_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    return models.fact_pit_stops(_tables(spark, folder)("pit_stops"))


# ---- marts -----------------------------------------------------------------------


def mart_driver_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mart_driver_performance(t("results"), t("drivers"))


def mart_constructor_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mart_constructor_performance(t("results"), t("constructors"))


def mart_lap_time_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mart_lap_time_analysis(t("lap_times"), t("races"), t("circuits"), t("drivers"))


def mart_pit_stop_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mart_pit_stop_efficiency(t("pit_stops"), t("races"), t("circuits"), t("drivers"))


def mart_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mart_season_summary(t("races"), t("results"))


def mart_season_summary_standard(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mart_season_summary_standard(t("races"), t("results"))


def season_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return marts.mart_season_summary(t("races"), t("results"), approximate=True)


# ---- reports -----------------------------------------------------------------------


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_drivers(mart_driver_performance(spark, folder))


def top_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_constructors(mart_constructor_performance(spark, folder))


def season_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.season_trend(mart_season_summary(spark, folder))


def wins_podiums(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wins_podiums(mart_driver_performance(spark, folder))


def fastest_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fastest_pit_stops(mart_pit_stop_efficiency(spark, folder))


def best_laps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.best_laps(mart_lap_time_analysis(spark, folder))


def driver_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.driver_ratings(_tables(spark, folder)("results"))


def teammate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return comparisons.teammate_comparison(t("results"), t("qualifying"), t("races"))


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return comparisons.stint_pace(t("lap_times"), t("pit_stops"))


def result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return changes.result_corrections(_tables(spark, folder)("results"))


def unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return changes.unknown_keys({name: t(name) for name in specs.RAW_TABLES})


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return racing.driver_standings(t("results"), t("races"))


def race_lap_chart(spark: SparkSession, folder: str) -> DataFrame:
    return racing.race_lap_chart(_tables(spark, folder)("lap_times"))


# ---- monitoring ------------------------------------------------------------------


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)("load_batches")


def rollup_1m(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.rollup_1m(_batches(spark, folder))


def rows_per_minute(spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    return monitoring.rows_per_minute(_batches(spark, folder), start, end)


def batches_per_minute(spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    return monitoring.batches_per_minute(_batches(spark, folder), start, end)


def duration_per_minute(spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    return monitoring.duration_per_minute(_batches(spark, folder), start, end)


def outcomes_per_minute(spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    return monitoring.outcomes_per_minute(_batches(spark, folder), start, end)


def rows_published(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.rows_published(_batches(spark, folder))


def successful_batches(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.successful_batches(_batches(spark, folder))


def failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.failed_batches(_batches(spark, folder))


def avg_batch_duration(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.avg_batch_duration(_batches(spark, folder))


def latest_batches(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.latest_batches(_batches(spark, folder))


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.latest_status(_tables(spark, folder)("run_status"))


def recent_batches_report(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.recent_batches_report(_batches(spark, folder))


def producer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.producer_summary(_batches(spark, folder))


def load_errors_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return runlog.load_errors_report(t("load_errors"), t("load_batches"))


def load_outages(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.load_outages(_tables(spark, folder)("load_batches"))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.run_history(_tables(spark, folder)("run_status"))


def topic_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return runlog.topic_lag(t("event_messages"), t("landed_records"))


# ---- quality and reconciliation ----------------------------------------------------


def key_not_null_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_not_null_failures(quality.tested_models(_tables(spark, folder)))


def key_unique_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_unique_failures(quality.tested_models(_tables(spark, folder)))


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve key tests; failing rows are kept below the work folder for inspection."""
    built = quality.tested_models(_tables(spark, folder))
    return quality.run_quality_suite(built, new_work_dir(spark, "quality/failures"))


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.raw_row_counts(_tables(spark, folder))


def reconcile_published(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reconcile.reconcile_published(t("load_batches"), t)


def ingestion_complete(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reconcile.ingestion_complete(t("source_lines"), t)


# ---- topic records -----------------------------------------------------------------


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_messages(_tables(spark, folder)("event_messages"))


def consumer_progress(spark: SparkSession, folder: str) -> DataFrame:
    return messages.consumer_progress(_tables(spark, folder)("event_messages"))


def lap_time_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    return messages.lap_time_event_ids(_tables(spark, folder)("lap_times"))


# ---- upkeep ----------------------------------------------------------------------


def compact_results(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.compact_table(spark, specs.RESULTS, new_work_dir(spark, "compact"), _tables(spark, folder)("results"))


def compact_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.compact_table(spark, specs.LAP_TIMES, new_work_dir(spark, "compact"), _tables(spark, folder)("lap_times"))


def expire_load_batches(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    rows = _tables(spark, folder)("load_batches")
    return maintenance.expire_log(spark, "load_batches", now or dt.datetime.now(UTC), new_work_dir(spark, "retention"), rows)


def expire_run_status(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    rows = _tables(spark, folder)("run_status")
    return maintenance.expire_log(spark, "run_status", now or dt.datetime.now(UTC), new_work_dir(spark, "retention"), rows)


def table_upkeep(spark: SparkSession, folder: str, now: dt.datetime | None = None, target: str | None = None) -> DataFrame:
    """Compact the raw tables and expire old log rows.

    ``target`` is where the tables are kept from then on, and may be ``folder``; a fresh work folder by default.
    """
    root = target or new_work_dir(spark, "upkeep")
    return maintenance.table_upkeep(spark, _tables(spark, folder), root, now or dt.datetime.now(UTC))


# ---- loading ---------------------------------------------------------------------


def static_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the dimension CSV files held in ``source_lines`` into raw tables."""
    work = target or new_work_dir(spark, "static_load")
    lines = _tables(spark, folder)("source_lines")
    return loading.static_load(spark, lines, f"{work}/raw", AuditLog(spark, f"{work}/monitoring"))


def archive_import(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the CSV files held in ``source_lines`` straight into all eight raw tables."""
    work = target or new_work_dir(spark, "archive_import")
    return loading.archive_import(spark, _tables(spark, folder)("source_lines"), f"{work}/raw", AuditLog(spark, f"{work}/monitoring"))


def check_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return loading.check_source_files(_tables(spark, folder)("source_lines"))


def event_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the event CSV files held in ``source_lines`` to topics kept as files."""
    work = target or new_work_dir(spark, "event_backfill")
    lines = _tables(spark, folder)("source_lines")
    return loading.event_backfill(spark, lines, f"{work}/topics", AuditLog(spark, f"{work}/monitoring"))


def replay_batch_plan(spark: SparkSession, folder: str) -> DataFrame:
    return loading.replay_batch_plan(_tables(spark, folder)("source_lines"))


# ---- streaming -------------------------------------------------------------------


def _stored(folder: str, name: str) -> str:
    """All files of a table, as a file-stream source path."""
    return f"{folder.rstrip('/')}/{name}{{.parquet,}}"


def _ingest(spark: SparkSession, folder: str, spec: specs.TableSpec, target: str | None) -> DataFrame:
    use_utc(spark)
    work = target or new_work_dir(spark, f"ingest/{spec.name}")
    records = topic_records(spark, _stored(folder, "event_messages"), spec.topic)
    q = start_ingest(records, spec, f"{work}/raw/{spec.name}", f"{work}/quarantine/{spec.name}", f"{work}/checkpoints/{spec.name}")
    q.awaitTermination()
    return read_landed(spark, spec, f"{work}/raw/{spec.name}")


def ingest_results(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, specs.RESULTS, target)


def ingest_qualifying(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, specs.QUALIFYING, target)


def ingest_lap_times(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, specs.LAP_TIMES, target)


def ingest_pit_stops(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return _ingest(spark, folder, specs.PIT_STOPS, target)


def rollup_1m_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the batch audit log into per-minute partials, then read the summed rollup."""
    use_utc(spark)
    work = target or new_work_dir(spark, "rollup_1m_stream")
    rows = table_stream(spark, _stored(folder, "load_batches"), specs.LOAD_BATCHES)
    start_rollup(rows, work, f"{work}/checkpoint").awaitTermination()
    return read_rollup(spark, work)


def live_lap_time_analysis(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream lap records into raw laps and maintained partials, then read the live mart."""
    t = _tables(spark, folder)
    work = target or new_work_dir(spark, "live_lap_time_analysis")
    records = topic_records(spark, _stored(folder, "event_messages"), specs.LAP_TIMES.topic)
    q = start_live(records, f"{work}/raw/lap_times", f"{work}/quarantine/lap_times", f"{work}/partials", f"{work}/checkpoint")
    q.awaitTermination()
    return live_mart(spark, f"{work}/partials", t("races"), t("circuits"), t("drivers"))


# ---- build and reports -------------------------------------------------------------


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, test and publish all models from the raw tables under ``folder``."""
    result = build.warehouse_build(spark, _tables(spark, folder), new_work_dir(spark, "warehouse"))
    return build.build_report(spark, result)


def demo_report(spark: SparkSession, folder: str) -> DataFrame:
    """The walkthrough over the raw tables and batch audit log under ``folder``."""
    t = _tables(spark, folder)
    return walkthrough.demo_report(t, t("load_batches"))


def end_to_end_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the CSV sources under ``folder`` end to end and reconcile published against landed rows."""
    t = _tables(spark, folder)
    root = new_work_dir(spark, "end_to_end_replay")
    return walkthrough.end_to_end_replay(spark, t("source_lines"), t("event_messages"), t("load_batches"), root)
