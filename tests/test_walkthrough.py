from pyspark.sql import functions as F

from pitwall import jobs, specs
from pitwall.plans import marts, walkthrough
from pitwall.sources.tables import Tables, read_table
from pitwall.streaming import ingest

from .helpers import canon


def test_demo_report_sections(spark, small):
    t = Tables(spark, small)
    lines = walkthrough.demo_report(t, t("load_batches")).collect()
    sections = [r.section for r in lines]
    assert list(dict.fromkeys(sections)) == list(walkthrough.SECTIONS)
    counts = {s: sections.count(s) for s in walkthrough.SECTIONS}
    assert counts["raw_row_counts"] == 1 + 8 and counts["producer_summary"] == 2
    assert counts["top_drivers"] <= 11 and counts["recent_batches"] <= 11


def test_end_to_end_replay_lands_every_published_row(spark, small, scratch):
    t = Tables(spark, small)
    out = {r.target_table: r for r in walkthrough.end_to_end_replay(
        spark, t("source_lines"), t("event_messages"), t("load_batches"), scratch
    ).collect()}
    lines = t("source_lines").where("line_no > 1").withColumn("table", F.element_at(F.split("path", "/"), -2))
    per_table = {r["table"]: r["count"] for r in lines.groupBy("table").count().collect()}
    messages = t("event_messages")
    for spec in specs.EVENT_TABLES:
        prior, _ = ingest.land(messages.where(F.col("topic") == spec.topic), spec)
        # Rows landed = earlier records that can land + every replayed CSV line.
        assert out[spec.name].rows_in_raw == prior.count() + per_table.get(spec.name, 0)


def test_replaying_the_same_records_leaves_marts_unchanged(spark, small, scratch):
    t = Tables(spark, small)
    records = t("event_messages").where(F.col("topic") == specs.LAP_TIMES.topic)
    run = ingest.landing_batch(specs.LAP_TIMES, f"{scratch}/raw", f"{scratch}/q")
    run(records, 0)
    once = canon(marts.mart_lap_time_analysis(
        ingest.read_landed(spark, specs.LAP_TIMES, f"{scratch}/raw"), t("races"), t("circuits"), t("drivers")).collect())
    run(records, 1)
    twice = marts.mart_lap_time_analysis(
        ingest.read_landed(spark, specs.LAP_TIMES, f"{scratch}/raw"), t("races"), t("circuits"), t("drivers"))
    assert canon(twice.collect()) == once
    assert ingest.read_landed(spark, specs.LAP_TIMES, f"{scratch}/raw").count() == 2 * ingest.land(records, specs.LAP_TIMES)[0].count()


def test_registered_loaders_run_on_stored_tables(spark, small):
    report = jobs.static_load(spark, small).collect()
    assert report and all(r.status in ("success", "failed") for r in report)
    published = jobs.event_backfill(spark, small)
    lines = read_table(spark, small, "source_lines")
    event_lines = lines.where("line_no > 1").where(
        F.element_at(F.split("path", "/"), -2).isin("results", "qualifying", "lap_times", "pit_stops")
    )
    assert published.count() == event_lines.count()
