"""Plan checks: built-in expressions only, pruned scans, and map-side reduction before shuffles."""

import pytest

from pitwall import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["mart_driver_performance", "mart_lap_time_analysis", "mart_season_summary", "decode_messages", "lap_time_event_ids", "rollup_1m"],
)
def test_no_python_udf(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = jobs.rollup_1m(spark, small)._jdf.queryExecution().sparkPlan().toString()
    start = plan.find("FileScan parquet [") + len("FileScan parquet [")
    read = plan[start: plan.find("]", start)]
    assert "started_at" in read and "rows_loaded" in read
    assert "error_message" not in read and "run_id" not in read


def test_dedup_reduces_before_the_shuffle(spark, small):
    plan = jobs.stg_lap_times(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_lap_mart_aggregates_before_joining(spark, small):
    plan = jobs.mart_lap_time_analysis(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # The per-(race, driver) aggregate sits below the joins to races and drivers.
    join_at = plan.find("Join LeftOuter")
    assert join_at >= 0 and "sum_ms" in plan[join_at:]


def test_series_filter_reaches_the_scan(spark, small):
    df = jobs.rows_per_minute(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(started_at), GreaterThanOrEqual(started_at" in plan
