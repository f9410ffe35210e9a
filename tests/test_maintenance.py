import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pitwall import jobs, specs
from pitwall.operators.dedup import latest_version
from pitwall.operators.retention import expire_rows, first_living_month
from pitwall.plans import maintenance
from pitwall.plans.audit import AuditLog
from pitwall.sources.growing import add_arrival, open_view, view_of
from pitwall.sources.tables import read_stored, read_table

from .helpers import canon, raw_table

UTC = dt.timezone.utc


def _results(spark):
    # Made-up results: result 1 moves from race 150 to race 250 (another storage partition) in a
    # correction; result 2 has an exact duplicate and a tie on loaded_at.
    return raw_table(spark, specs.RESULTS, [
        dict(result_id=1, race_id=150, points=1.0, v=0),
        dict(result_id=1, race_id=150, points=2.0, v=1),
        dict(result_id=1, race_id=250, points=3.0, v=2),
        dict(result_id=2, race_id=10, points=5.0, v=0),
        dict(result_id=2, race_id=10, points=5.0, v=0),
        dict(result_id=2, race_id=10, points=4.0, v=0),
    ])


def test_compaction_keeps_one_version_per_partition(spark, scratch):
    raw = _results(spark)
    out = maintenance.compact_table(spark, specs.RESULTS, scratch, raw)
    got = sorted((r.result_id, r.race_id, r.points) for r in out.collect())
    assert got == [(1, 150, 2.0), (1, 250, 3.0), (2, 10, 5.0)]
    assert canon(latest_version(out, ["result_id"]).collect()) == canon(latest_version(raw, ["result_id"]).collect())


def kept_files(spark, folder, name) -> set[str]:
    return {f for f in spark.table(view_of(folder, name)).inputFiles() if "/_kept/" in f}


def test_compacting_twice_changes_nothing(spark, scratch):
    rows = canon(maintenance.compact_table(spark, specs.RESULTS, scratch, _results(spark)).collect())
    files = kept_files(spark, scratch, "results")
    assert canon(maintenance.compact_table(spark, specs.RESULTS, scratch).collect()) == rows
    assert kept_files(spark, scratch, "results") == files


def test_compacted_laps_are_current(spark, small, scratch):
    raw = read_table(spark, small, "lap_times")
    out = maintenance.compact_table(spark, specs.LAP_TIMES, scratch, raw)
    assert canon(out.collect()) == canon(latest_version(raw, specs.LAP_TIMES.key).collect())
    assert all("/race_part=" in f for f in kept_files(spark, scratch, "lap_times"))


def test_retention_boundary(spark):
    now = dt.datetime(2026, 12, 10, tzinfo=UTC)
    rows = [
        (dt.datetime(2026, 11, 10, 0, 0, 0, 999000, tzinfo=UTC),),  # truncated + 30 days == now: expired
        (dt.datetime(2026, 11, 10, 0, 0, 1, tzinfo=UTC),),  # still inside the period
        (dt.datetime(2026, 10, 1, tzinfo=UTC),),
    ]
    df = spark.createDataFrame(rows, "ts timestamp")
    kept = [r.ts for r in expire_rows(df, "ts", now).collect()]
    assert kept == [dt.datetime(2026, 11, 10, 0, 0, 1)]
    assert first_living_month(now) == 202611
    # The last second of November leaves nothing of November alive.
    assert first_living_month(dt.datetime(2026, 12, 30, 23, 59, 59, tzinfo=UTC)) == 202612


def test_expire_job_keeps_living_rows(spark, small, scratch):
    batches = read_table(spark, small, "load_batches")
    now = dt.datetime(2026, 12, 10, tzinfo=UTC)
    out = maintenance.expire_log(spark, "load_batches", now, scratch, batches)
    want = batches.where(F.date_trunc("second", "started_at") + F.expr("INTERVAL 30 DAYS") > F.lit(now))
    assert canon(out.collect()) == canon(want.collect())
    assert all("/month=" in f for f in kept_files(spark, scratch, "load_batches"))


def log_status(spark, folder, when):
    audit = AuditLog(spark, folder, clock=lambda: when)
    audit.status("test", "finished", "")
    audit.flush()


def test_retention_drops_months_and_writes_only_one_again(spark, scratch):
    for month, day in ((8, 5), (9, 5), (9, 25), (10, 5), (11, 5)):
        log_status(spark, scratch, dt.datetime(2026, month, day, tzinfo=UTC))

    def days(now):
        return sorted(r.status_time for r in maintenance.expire_log(spark, "run_status", now, scratch).collect())

    assert days(dt.datetime(2026, 9, 10, tzinfo=UTC)) == [dt.datetime(2026, m, d) for m, d in ((9, 5), (9, 25), (10, 5), (11, 5))]
    before = kept_files(spark, scratch, "run_status")
    assert days(dt.datetime(2026, 10, 15, tzinfo=UTC)) == [dt.datetime(2026, m, d) for m, d in ((9, 25), (10, 5), (11, 5))]
    after = kept_files(spark, scratch, "run_status")
    assert {f for f in before if "month=202609" not in f} == {f for f in after if "month=202609" not in f}
    assert days(dt.datetime(2026, 12, 4, tzinfo=UTC)) == [dt.datetime(2026, 11, 5)]
    assert kept_files(spark, scratch, "run_status") < after or len(kept_files(spark, scratch, "run_status")) == 1


def test_reading_races_prunes_storage_partitions(spark, small, scratch):
    raw = read_table(spark, small, "lap_times")
    maintenance.compact_table(spark, specs.LAP_TIMES, scratch, raw)
    some = [r.race_id for r in raw.select("race_id").distinct().limit(2).collect()]
    got = read_stored(spark, view_of(scratch, "lap_times_kept_1"), specs.LAP_TIMES, some)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(race_part" in plan
    want = latest_version(raw.where(F.col("race_id").isin(some)), specs.LAP_TIMES.key)
    assert canon(got.collect()) == canon(want.collect())


def test_readers_follow_upkeep_of_their_own_folder(spark, data_dir, scratch):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in os.listdir(os.path.join(data_dir, "odd")):
        shutil.copyfile(os.path.join(data_dir, "odd", name), f"{folder}/{name}")
    now = dt.datetime(2026, 12, 10, tzinfo=UTC)
    models = (jobs.stg_results, jobs.stg_races, jobs.stg_drivers, jobs.stg_lap_times)
    before = [canon(m(spark, folder).collect()) for m in models]
    first = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.table_upkeep(spark, folder, now, folder).collect()}
    assert kept_files(spark, folder, "results")
    assert [canon(m(spark, folder).collect()) for m in models] == before
    assert first["lap_times"][1] == len(before[3]) < first["lap_times"][0]
    again = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.table_upkeep(spark, folder, now, folder).collect()}
    assert again == {name: (after, after) for name, (_, after) in first.items()}


def test_rows_that_land_after_upkeep_are_seen_and_folded(spark, scratch):
    laps = f"{scratch}/lap_times"

    def land(*rows, **where):
        add_arrival(raw_table(spark, specs.LAP_TIMES, [dict(race_id=r, driver_id=d, v=v) for r, d, v in rows]), specs.LAP_TIMES, laps, **where)

    def drivers():
        return sorted(r.driver_id for r in read_table(spark, scratch, "lap_times").collect())

    land((100, 1, 0), (100, 1, 1), (900, 5, 0))
    land((100, 2, 0), source="topic", batch=0)
    maintenance.compact_table(spark, specs.LAP_TIMES, scratch)
    assert drivers() == [1, 2, 5]
    first = kept_files(spark, scratch, "lap_times")
    land((100, 1, 2), (101, 3, 0))
    land((100, 4, 0), source="topic", batch=1)
    assert drivers() == [1, 1, 2, 3, 4, 5]
    maintenance.compact_table(spark, specs.LAP_TIMES, scratch)
    assert drivers() == [1, 2, 3, 4, 5]
    # The partition that nothing arrived in stays where it was.
    assert {f for f in first if "race_part=9" in f} == {f for f in kept_files(spark, scratch, "lap_times") if "race_part=9" in f} != set()


def test_half_written_batches_wait_for_the_next_upkeep(spark, scratch):
    table = f"{scratch}/constructors"
    for i in range(3):
        add_arrival(raw_table(spark, specs.CONSTRUCTORS, [dict(constructor_id=i)]), specs.CONSTRUCTORS, table)
    os.rename(f"{table}/source=load/batch=2/_SUCCESS", f"{table}/source=load/batch=2/_LATER")
    for _ in range(2):
        out = maintenance.compact_table(spark, specs.CONSTRUCTORS, scratch)
        assert sorted(r.constructor_id for r in out.collect()) == [0, 1, 2]
        if os.path.exists(f"{table}/source=load/batch=2/_LATER"):
            assert any("batch=2" in f for f in out.inputFiles())
            os.rename(f"{table}/source=load/batch=2/_LATER", f"{table}/source=load/batch=2/_SUCCESS")


def test_logging_goes_on_after_retention_and_the_rollup_counts_once(spark, small, scratch):
    now = dt.datetime(2026, 11, 5, tzinfo=UTC)
    audit = AuditLog(spark, scratch, clock=lambda: now)

    def log():
        audit.batch("run", "a.csv", "results", 1, now, now, "success")
        audit.flush()

    def total():
        return sum(r.batches_count for r in jobs.rollup_1m_stream(spark, scratch, f"{scratch}/rollup").collect())

    log()
    assert total() == 1
    maintenance.expire_log(spark, "load_batches", now, scratch)
    assert total() == 1
    log()
    assert read_table(spark, scratch, "load_batches").count() == 2 == total()
    maintenance.compact_rollup(spark, f"{scratch}/rollup")
    log()
    assert total() == 3


def test_views_over_a_table_show_new_rows(spark, scratch):
    open_view(spark, scratch, specs.CONSTRUCTORS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS views_test")
    spark.sql(f"CREATE OR REPLACE VIEW views_test.n AS SELECT count(*) AS n FROM {view_of(scratch, 'constructors')}")
    seen = [spark.table("views_test.n").first().n]
    add_arrival(raw_table(spark, specs.CONSTRUCTORS, [dict(constructor_id=1), dict(constructor_id=1, v=1)]), specs.CONSTRUCTORS, f"{scratch}/constructors")
    seen.append(spark.table("views_test.n").first().n)
    maintenance.compact_table(spark, specs.CONSTRUCTORS, scratch)
    assert [*seen, spark.table("views_test.n").first().n] == [0, 2, 1]


def test_foreign_files_are_not_mixed_with_arrivals(spark, scratch):
    raw_table(spark, specs.CONSTRUCTORS, [dict(constructor_id=1)]).write.parquet(f"{scratch}/constructors")
    assert read_table(spark, scratch, "constructors").count() == 1
    with pytest.raises(ValueError):
        maintenance.compact_table(spark, specs.CONSTRUCTORS, scratch)


def test_work_of_a_night_does_not_grow_with_storage_partitions(spark, scratch):
    def laps(v):
        return raw_table(spark, specs.LAP_TIMES, [dict(race_id=100 * part, driver_id=1, v=v) for part in range(60)])

    for v in range(2):
        add_arrival(laps(v), specs.LAP_TIMES, f"{scratch}/lap_times")
        assert len([f for _, _, files in os.walk(f"{scratch}/lap_times/source=load/batch={v}") for f in files if f.endswith(".parquet")]) < 20
        spark.sparkContext.setJobGroup(f"{scratch}-{v}", "compaction")
        out = maintenance.compact_table(spark, specs.LAP_TIMES, scratch)
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}-{v}"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert jobs_run < 30 and out.count() == 60
