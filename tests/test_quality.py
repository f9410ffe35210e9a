from pyspark.sql import functions as F

from pitwall import specs
from pitwall.operators.quality import key_test_counts, unique_failures
from pitwall.plans import build, quality

from .helpers import raw_table


def test_key_tests_count_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,), (3,), (3,)], "k long")
    c = key_test_counts(df, "k").first()
    assert (c.null_rows, c.repeated_values) == (2, 2)
    assert sorted(tuple(r) for r in unique_failures(df, "k").collect()) == [(1, 2), (3, 3)]


def _raw_with_null_driver(spark):
    # Made-up raw drivers: one row has no id, so the not-null test on stg_drivers fails.
    tables = {
        "drivers": raw_table(spark, specs.DRIVERS, [dict(driver_id=1, forename="A"), dict(driver_id=None, forename="B")]),
        "constructors": raw_table(spark, specs.CONSTRUCTORS, [dict(constructor_id=1)]),
        "circuits": raw_table(spark, specs.CIRCUITS, [dict(circuit_id=1)]),
        "races": raw_table(spark, specs.RACES, [dict(race_id=1, circuit_id=1, year=2020)]),
        "results": raw_table(spark, specs.RESULTS, [dict(result_id=1, race_id=1, driver_id=1, constructor_id=1)]),
        "lap_times": raw_table(spark, specs.LAP_TIMES, [dict(race_id=1, driver_id=1, lap=1, milliseconds=1000)]),
        "pit_stops": raw_table(spark, specs.PIT_STOPS, [dict(race_id=1, driver_id=1, stop=1, milliseconds=1000)]),
        "qualifying": raw_table(spark, specs.QUALIFYING, [dict(qualify_id=1)]),
    }
    return tables.__getitem__


def test_suite_reports_each_test(spark):
    raw = _raw_with_null_driver(spark)
    rows = {(r.model, r.test): r for r in quality.quality_suite(quality.tested_models(raw)).collect()}
    assert len(rows) == 12
    assert rows[("stg_drivers", "not_null")].failures == 1 and rows[("stg_drivers", "not_null")].status == "fail"
    assert rows[("stg_drivers", "unique")].status == "pass"
    assert all(r.status == "pass" for k, r in rows.items() if k[0] != "stg_drivers")


def test_build_skips_dependents_of_a_failing_test(spark, scratch):
    raw = _raw_with_null_driver(spark)
    result = build.warehouse_build(spark, raw, scratch, register=False)
    published = {m for _, m, _ in result.published}
    assert "stg_drivers" in published
    assert {"dim_drivers", "mart_driver_performance", "mart_lap_time_analysis", "mart_pit_stop_efficiency"} <= set(result.skipped)
    assert "mart_constructor_performance" in published and "mart_season_summary" in published
    failing = spark.read.parquet(f"{result.root}/test_failures/not_null_stg_drivers_driver_id")
    assert failing.count() == 1 and failing.where(F.col("driver_id").isNull()).count() == 1


def test_build_publishes_models_in_sql(spark, small, scratch):
    from pitwall.sources.tables import Tables

    result = build.warehouse_build(spark, Tables(spark, small), scratch)
    assert not result.skipped and all(t[4] == "pass" for t in result.tests)
    n = spark.sql("SELECT count(*) AS n FROM marts.mart_driver_performance").first().n
    assert n == dict(((m, r) for _, m, r in result.published))["mart_driver_performance"]
    assert spark.sql("SELECT count(*) FROM dwh.stg_lap_times").first()[0] > 0


def test_suite_keeps_failing_rows(spark, scratch):
    raw = _raw_with_null_driver(spark)
    out = quality.run_quality_suite(quality.tested_models(raw), scratch)
    assert out.count() == 12 and out.where("status = 'fail'").count() == 1
    # The driver mart is built on the failing model.
    assert [(r.model, r.failures) for r in out.where("status = 'skip'").collect()] == [("mart_driver_performance", None)]
    kept = spark.read.parquet(f"{scratch}/not_null_stg_drivers")
    assert kept.count() == 1
