"""Every query with a SQL statement of its result gives the same rows as that SQL on an embedded engine."""

import datetime as dt
import math
import os
from functools import partial

import duckdb
import pytest

from pitwall import jobs
from pitwall.plans import build, changes, comparisons, loading, maintenance, marts, messages, models, monitoring, quality, racing, reconcile, reports, runlog
from pitwall.streaming import ingest, live

# The range and the clock that the statements name.
FIRST, LAST, LATER = (dt.datetime(2026, m, d, tzinfo=dt.timezone.utc) for m, d in ((11, 1), (12, 1), (12, 10)))

CASES = {
    "stg_drivers": (jobs.stg_drivers, models.STG_DRIVERS_SQL),
    "stg_constructors": (jobs.stg_constructors, models.STG_CONSTRUCTORS_SQL),
    "stg_circuits": (jobs.stg_circuits, models.STG_CIRCUITS_SQL),
    "stg_races": (jobs.stg_races, models.STG_RACES_SQL),
    "stg_results": (jobs.stg_results, models.STG_RESULTS_SQL),
    "stg_lap_times": (jobs.stg_lap_times, models.STG_LAP_TIMES_SQL),
    "stg_pit_stops": (jobs.stg_pit_stops, models.STG_PIT_STOPS_SQL),
    "stg_qualifying": (jobs.stg_qualifying, models.STG_QUALIFYING_SQL),
    "dim_drivers": (jobs.dim_drivers, models.DIM_DRIVERS_SQL),
    "dim_constructors": (jobs.dim_constructors, models.DIM_CONSTRUCTORS_SQL),
    "dim_races": (jobs.dim_races, models.DIM_RACES_SQL),
    "fact_race_results": (jobs.fact_race_results, models.FACT_RACE_RESULTS_SQL),
    "fact_lap_times": (jobs.fact_lap_times, models.FACT_LAP_TIMES_SQL),
    "fact_pit_stops": (jobs.fact_pit_stops, models.FACT_PIT_STOPS_SQL),
    "mart_driver_performance": (jobs.mart_driver_performance, marts.MART_DRIVER_PERFORMANCE_SQL),
    "mart_constructor_performance": (jobs.mart_constructor_performance, marts.MART_CONSTRUCTOR_PERFORMANCE_SQL),
    "mart_lap_time_analysis": (jobs.mart_lap_time_analysis, marts.MART_LAP_TIME_ANALYSIS_SQL),
    "mart_pit_stop_efficiency": (jobs.mart_pit_stop_efficiency, marts.MART_PIT_STOP_EFFICIENCY_SQL),
    "mart_season_summary": (jobs.mart_season_summary, marts.MART_SEASON_SUMMARY_SQL),
    "mart_season_summary_standard": (jobs.mart_season_summary_standard, marts.MART_SEASON_SUMMARY_STANDARD_SQL),
    "top_drivers": (jobs.top_drivers, reports.TOP_DRIVERS_SQL),
    "top_constructors": (jobs.top_constructors, reports.TOP_CONSTRUCTORS_SQL),
    "season_trend": (jobs.season_trend, reports.SEASON_TREND_SQL),
    "wins_podiums": (jobs.wins_podiums, reports.WINS_PODIUMS_SQL),
    "fastest_pit_stops": (jobs.fastest_pit_stops, reports.FASTEST_PIT_STOPS_SQL),
    "best_laps": (jobs.best_laps, reports.BEST_LAPS_SQL),
    "driver_standings": (jobs.driver_standings, racing.DRIVER_STANDINGS_SQL),
    "race_lap_chart": (jobs.race_lap_chart, racing.RACE_LAP_CHART_SQL),
    "load_errors_report": (jobs.load_errors_report, runlog.LOAD_ERRORS_REPORT_SQL),
    "run_history": (jobs.run_history, runlog.RUN_HISTORY_SQL),
    "teammate_comparison": (jobs.teammate_comparison, comparisons.TEAMMATE_COMPARISON_SQL),
    "stint_pace": (jobs.stint_pace, comparisons.STINT_PACE_SQL),
    "result_corrections": (jobs.result_corrections, changes.RESULT_CORRECTIONS_SQL),
    "unknown_keys": (jobs.unknown_keys, changes.UNKNOWN_KEYS_SQL),
    "load_outages": (jobs.load_outages, runlog.LOAD_OUTAGES_SQL),
    "topic_lag": (jobs.topic_lag, runlog.TOPIC_LAG_SQL),
    "rollup_1m": (jobs.rollup_1m, monitoring.ROLLUP_1M_SQL),
    "rows_per_minute": (partial(jobs.rows_per_minute, start=FIRST, end=LAST), monitoring.ROWS_PER_MINUTE_SQL),
    "batches_per_minute": (partial(jobs.batches_per_minute, start=FIRST, end=LAST), monitoring.BATCHES_PER_MINUTE_SQL),
    "duration_per_minute": (partial(jobs.duration_per_minute, start=FIRST, end=LAST), monitoring.DURATION_PER_MINUTE_SQL),
    "outcomes_per_minute": (partial(jobs.outcomes_per_minute, start=FIRST, end=LAST), monitoring.OUTCOMES_PER_MINUTE_SQL),
    "rows_published": (jobs.rows_published, monitoring.ROWS_PUBLISHED_SQL),
    "successful_batches": (jobs.successful_batches, monitoring.SUCCESSFUL_BATCHES_SQL),
    "failed_batches": (jobs.failed_batches, monitoring.FAILED_BATCHES_SQL),
    "avg_batch_duration": (jobs.avg_batch_duration, monitoring.AVG_BATCH_DURATION_SQL),
    "latest_batches": (jobs.latest_batches, monitoring.LATEST_BATCHES_SQL),
    "latest_status": (jobs.latest_status, monitoring.LATEST_STATUS_SQL),
    "recent_batches_report": (jobs.recent_batches_report, monitoring.RECENT_BATCHES_REPORT_SQL),
    "producer_summary": (jobs.producer_summary, monitoring.PRODUCER_SUMMARY_SQL),
    "key_not_null_failures": (jobs.key_not_null_failures, quality.KEY_NOT_NULL_FAILURES_SQL),
    "key_unique_failures": (jobs.key_unique_failures, quality.KEY_UNIQUE_FAILURES_SQL),
    "quality_suite": (jobs.quality_suite, quality.QUALITY_SUITE_SQL),
    "raw_row_counts": (jobs.raw_row_counts, reconcile.RAW_ROW_COUNTS_SQL),
    "reconcile_published": (jobs.reconcile_published, reconcile.RECONCILE_PUBLISHED_SQL),
    "ingestion_complete": (jobs.ingestion_complete, reconcile.INGESTION_COMPLETE_SQL),
    "decode_messages": (jobs.decode_messages, messages.DECODE_MESSAGES_SQL),
    "consumer_progress": (jobs.consumer_progress, messages.CONSUMER_PROGRESS_SQL),
    "lap_time_event_ids": (jobs.lap_time_event_ids, messages.LAP_TIME_EVENT_IDS_SQL),
    "compact_results": (jobs.compact_results, maintenance.COMPACT_RESULTS_SQL),
    "compact_lap_times": (jobs.compact_lap_times, maintenance.COMPACT_LAP_TIMES_SQL),
    "expire_load_batches": (partial(jobs.expire_load_batches, now=LATER), maintenance.EXPIRE_LOAD_BATCHES_SQL),
    "expire_run_status": (partial(jobs.expire_run_status, now=LATER), maintenance.EXPIRE_RUN_STATUS_SQL),
    "table_upkeep": (partial(jobs.table_upkeep, now=LATER), maintenance.TABLE_UPKEEP_SQL),
    "replay_batch_plan": (jobs.replay_batch_plan, loading.REPLAY_BATCH_PLAN_SQL),
    "ingest_results": (jobs.ingest_results, ingest.INGEST_RESULTS_SQL),
    "ingest_qualifying": (jobs.ingest_qualifying, ingest.INGEST_QUALIFYING_SQL),
    "ingest_lap_times": (jobs.ingest_lap_times, ingest.INGEST_LAP_TIMES_SQL),
    "ingest_pit_stops": (jobs.ingest_pit_stops, ingest.INGEST_PIT_STOPS_SQL),
    "rollup_1m_stream": (jobs.rollup_1m_stream, monitoring.ROLLUP_1M_SQL),
    "warehouse_build": (jobs.warehouse_build, build.WAREHOUSE_BUILD_SQL),
    "live_lap_time_analysis": (jobs.live_lap_time_analysis, live.LIVE_LAP_TIME_ANALYSIS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _engine(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def engines(data_dir):
    return {name: _engine(os.path.join(data_dir, name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_dir, engines, scale, name):
    job, sql = CASES[name]
    got = _rows(job(spark, os.path.join(data_dir, scale)).collect())
    want = _rows(engines[scale].execute(sql).fetchall())
    assert got == want
