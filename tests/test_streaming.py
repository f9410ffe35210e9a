import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall import jobs, specs
from pitwall.plans import marts, models, monitoring
from pitwall.plans.build import publish_live_models
from pitwall.plans.maintenance import compact_rollup, compact_table
from pitwall.plans.messages import consumer_progress
from pitwall.sources.growing import view_of
from pitwall.sources.tables import read_table
from pitwall.streaming import consumption, ingest, live, rollup, schedule
from pitwall.streaming.sources import table_stream, topic_records

from .helpers import canon


def _split(df, order_col: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order_col`` order (one micro-batch each); return the file folders."""
    ranked = df.withColumn("__k", F.ntile(parts).over(Window.orderBy(order_col)))
    out = []
    for k in range(1, parts + 1):
        path = f"{folder}/part{k}"
        ranked.where(F.col("__k") == k).drop("__k").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed(part: str, source: str, k: int) -> None:
    """Make a staged file visible in the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.link(os.path.join(part, f), os.path.join(source, f"p{k}-{f}"))


def _drain(spark, q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_across_restart_equals_batch_landing(spark, data_dir, scratch):
    messages = read_table(spark, os.path.join(data_dir, "sf0.01"), "event_messages")
    staged = _split(messages, "offset", 3, f"{scratch}/staged")
    source = f"{scratch}/source"
    os.makedirs(source)
    spec = specs.LAP_TIMES
    table, quarantine, ckpt = f"{scratch}/raw", f"{scratch}/quarantine", f"{scratch}/ckpt"
    for k, part in enumerate(staged):
        # Files appear in the source folder one run at a time: stop and restart from the checkpoint.
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(source, f"p{k}-{f}"))
        records = topic_records(spark, source, spec.topic, max_per_trigger=1)
        _drain(spark, ingest.start_ingest(records, spec, table, quarantine, ckpt))
    landed = ingest.read_landed(spark, spec, table)
    rows, bad = ingest.land(messages.where(F.col("topic") == spec.topic), spec)
    assert canon(landed.collect()) == canon(rows.collect())
    assert sorted(r.offset for r in ingest.read_quarantine(spark, quarantine).collect()) == sorted(r.offset for r in bad.collect())


def test_retried_batch_replaces_itself(spark, small, scratch):
    messages = read_table(spark, small, "event_messages").where(F.col("topic") == specs.PIT_STOPS.topic)
    run = ingest.landing_batch(specs.PIT_STOPS, f"{scratch}/raw", f"{scratch}/q")
    run(messages, 0)
    run(messages, 0)
    once = ingest.land(messages, specs.PIT_STOPS)[0]
    assert canon(ingest.read_landed(spark, specs.PIT_STOPS, f"{scratch}/raw").collect()) == canon(once.collect())


def test_rollup_stream_equals_batch_rollup_and_survives_compaction(spark, small, scratch):
    batches = read_table(spark, small, "load_batches")
    staged = _split(batches, "created_at", 3, f"{scratch}/staged")
    folder, ckpt = f"{scratch}/rollup", f"{scratch}/ckpt"
    want = canon(monitoring.rollup_1m(batches).collect())
    source = f"{scratch}/source"
    os.makedirs(source)
    for k, part in enumerate(staged):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(source, f"p{k}-{f}"))
        if k == 1:
            # Fold what has arrived so far, then keep streaming.
            compact_rollup(spark, folder)
        stream = table_stream(spark, source, specs.LOAD_BATCHES, max_files_per_trigger=1)
        _drain(spark, rollup.start_rollup(stream, folder, ckpt))
    assert canon(rollup.read_rollup(spark, folder).collect()) == want
    assert canon(compact_rollup(spark, folder).collect()) == want


def test_live_mart_equals_batch_mart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    def t(name):
        return read_table(spark, folder, name)

    messages = t("event_messages")
    staged = _split(messages, "offset", 2, f"{scratch}/staged")
    table, quarantine, partials, ckpt = f"{scratch}/raw", f"{scratch}/q", f"{scratch}/partials", f"{scratch}/ckpt"
    source = f"{scratch}/source"
    for k, part in enumerate(staged):
        # Stop after each part and restart from the same checkpoint.
        _feed(part, source, k)
        records = topic_records(spark, source, specs.LAP_TIMES.topic)
        _drain(spark, live.start_live(records, table, quarantine, partials, ckpt))
    got = live.live_mart(spark, partials, t("races"), t("circuits"), t("drivers"))
    want = marts.mart_lap_time_analysis(ingest.read_landed(spark, specs.LAP_TIMES, table), t("races"), t("circuits"), t("drivers"))
    assert canon(got.collect()) == canon(want.collect())


def test_live_partials_move_on_to_new_groups(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(live, "BATCHES_A_GROUP", 2)
    messages = read_table(spark, small, "event_messages").where(F.col("topic") == specs.LAP_TIMES.topic)
    run = live.live_batch(spark, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/partials")
    for batch in (0, 1, 2, 2, 3, 4):  # one batch is tried again
        run(messages.where(F.col("offset") % 5 == batch), batch)
    assert live.newest_group(spark, f"{scratch}/partials") == f"{scratch}/partials/group=2"
    laps = models.fact_lap_times(ingest.read_landed(spark, specs.LAP_TIMES, f"{scratch}/raw"))
    assert canon(live.read_partials(spark, f"{scratch}/partials").collect()) == canon(marts.per_race_driver(laps).collect())


def test_compacting_landed_batches_keeps_current_rows(spark, small, scratch):
    from pitwall.operators.dedup import latest_version

    spec = specs.LAP_TIMES
    messages = read_table(spark, small, "event_messages").where(F.col("topic") == spec.topic)
    run = ingest.landing_batch(spec, f"{scratch}/{spec.name}", f"{scratch}/q")
    run(messages, 0)
    run(messages.where(F.col("offset") % 2 == 0), 1)
    compact_table(spark, spec, scratch)
    run(messages.where(F.col("offset") % 3 == 0), 2)
    # A batch that is folded already may be written again by a restarted stream.
    run(messages.where(F.col("offset") % 2 == 0), 1)
    landed = latest_version(ingest.read_landed(spark, spec, f"{scratch}/{spec.name}"), spec.key)
    current = read_table(spark, scratch, spec.name)
    assert current.count() > landed.count() and canon(latest_version(current, spec.key).collect()) == canon(landed.collect())
    assert canon(compact_table(spark, spec, scratch).collect()) == canon(landed.collect())


def test_scheduled_runs_append_and_report_the_same_when_repeated(spark, small, scratch):
    messages = read_table(spark, small, "event_messages")
    staged = _split(messages, "timestamp", 2, f"{scratch}/staged")
    source, root = f"{scratch}/source", f"{scratch}/landed"
    reports = []
    for k, part in enumerate(staged):
        _feed(part, source, k)
        reports.append(canon(schedule.land_new_records(spark, source, root, f"run{k}").collect()))
        # Nothing new has arrived, so a repeated run appends nothing.
        assert canon(schedule.land_new_records(spark, source, root, f"run{k}").collect()) == reports[k]
    assert canon(schedule.run_report(spark, root, "run0").collect()) == reports[0]
    for spec in specs.EVENT_TABLES:
        rows, bad = ingest.land(messages.where(F.col("topic") == spec.topic), spec)
        assert canon(ingest.read_landed(spark, spec, f"{root}/raw/{spec.name}").collect()) == canon(rows.collect())
        own = [r for report in reports for r in report if r[1] == spec.name]
        assert own[-1][4] == sum(r[2] for r in own) == rows.count()
        assert sum(r[3] for r in own) == bad.count()
    idle = schedule.land_new_records(spark, source, root, "run2").collect()
    assert all(r.rows_added == r.set_aside == 0 < r.rows_total for r in idle)


def test_jobs_go_on_in_a_lasting_target(spark, small, scratch):
    once = jobs.ingest_pit_stops(spark, small, f"{scratch}/landed").count()
    assert jobs.ingest_pit_stops(spark, small, f"{scratch}/landed").count() == once > 0
    empty = schedule.land_new_records(spark, f"{scratch}/no-topic-yet*", f"{scratch}/new", "run0").collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0)] * 4


def test_repeated_nights_report_the_same(spark, small, scratch):
    messages = read_table(spark, small, "event_messages")
    staged = _split(messages, "timestamp", 2, f"{scratch}/staged")
    source, root = f"{scratch}/source", f"{scratch}/landed"
    stored = publish_live_models(spark, f"{root}/raw", specs.EVENT_TABLES)
    reports = []
    for k, part in enumerate(staged):
        _feed(part, source, k)
        reports.append(canon(schedule.nightly_cycle(spark, source, root, f"night{k}").collect()))
        assert canon(schedule.nightly_cycle(spark, source, root, f"night{k}").collect()) == reports[k]
    assert canon(schedule.nightly_cycle(spark, source, root, "night0").collect()) == reports[0]
    assert set(stored) == {f"stg_{s.name}" for s in specs.EVENT_TABLES} | {"fact_race_results", "fact_lap_times", "fact_pit_stops"}
    for _, table, _, removed, total, model_rows in reports[1]:
        landed = ingest.read_landed(spark, specs.RAW_TABLES[table], f"{root}/raw/{table}")
        want = getattr(models, f"stg_{table}")(landed)
        assert canon(spark.table(view_of(f"{root}/raw", f"stg_{table}")).collect()) == canon(want.collect())
        assert model_rows == want.count() <= total and removed >= 0


def test_consumer_log_goes_on_after_a_stop(spark, small, scratch):
    messages = read_table(spark, small, "event_messages")
    staged = _split(messages, "timestamp", 2, f"{scratch}/staged")
    for k, part in enumerate(staged):
        _feed(part, f"{scratch}/source", k)
        for _ in range(2):
            _drain(spark, consumption.start_log(topic_records(spark, f"{scratch}/source", None), f"{scratch}/log", f"{scratch}/ckpt", f"run{k}"))
    got = consumption.consumer_log(spark, f"{scratch}/log", "run1").drop("run", "messages_read", "last_error_offset")
    want = consumer_progress(messages).select("topic", "partition", "last_offset", "last_timestamp", "parse_errors")
    assert canon(got.collect()) == canon(want.collect())
    runs = [consumption.consumer_log(spark, f"{scratch}/log", run).agg(F.sum("messages_read")).first()[0] for run in ("run0", "run1")]
    assert sum(runs) == messages.count() and min(runs) > 0
