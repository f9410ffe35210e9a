"""The console walkthrough and the end-to-end replay.

``demo_report`` gathers the platform's walkthrough -- raw row counts, publish
reconciliation, top drivers and constructors, latest batches and the
producer summary -- into one DataFrame of printable lines (section, line
number, text), so it can be shown, stored or diffed like any other result.

``end_to_end_replay`` runs the whole platform on CSV sources: the static
load of the dimensions, the event backfill into topics that may already hold
earlier records, the ingestion streams draining every topic into raw tables,
the warehouse build, and finally the reconciliation of published against
landed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.plans import build, loading, marts, monitoring, reconcile, reports
from pitwall.plans.audit import AuditLog
from pitwall.sources.growing import open_view
from pitwall.streaming.ingest import start_ingest
from pitwall.streaming.sources import topic_records

SECTIONS = ("raw_row_counts", "reconcile_published", "top_drivers", "top_constructors", "recent_batches", "producer_summary")


def _as_lines(df: DataFrame, section: str, order: list[Column]) -> DataFrame:
    """Rows as ``section, line, text`` with ``text`` the row's values joined by `` | ``.

    Only used on small, already-reduced results (a few rows each), so the
    unpartitioned line-numbering window runs over a handful of rows.
    """
    text = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in df.columns])
    header = " | ".join(df.columns)
    w = F.row_number().over(Window.orderBy(*order))
    body = df.select(F.lit(section).alias("section"), w.alias("line"), text.alias("text"))
    head = df.sparkSession.createDataFrame([(section, 0, header)], "section string, line int, text string")
    return head.unionByName(body.select("section", F.col("line").cast("int"), "text"))


def demo_report(raw: Callable[[str], DataFrame], load_batches: DataFrame) -> DataFrame:
    """The walkthrough as printable lines; every part is a small, already-reduced result."""
    parts = [
        _as_lines(reconcile.raw_row_counts(raw), "raw_row_counts", [F.array_position(F.array(*[F.lit(f"raw.{t}") for t in reconcile.RAW_ORDER]), F.col("table_name"))]),
        _as_lines(reconcile.reconcile_published(load_batches, raw), "reconcile_published", [F.array_position(F.array(*[F.lit(t) for t in reconcile.EVENT_ORDER]), F.col("target_table"))]),
        _as_lines(
            reports.top_drivers(marts.mart_driver_performance(raw("results"), raw("drivers"))),
            "top_drivers", [F.col("total_points").desc(), F.col("driver_name")],
        ),
        _as_lines(
            reports.top_constructors(marts.mart_constructor_performance(raw("results"), raw("constructors"))),
            "top_constructors", [F.col("total_points").desc(), F.col("constructor_name")],
        ),
        _as_lines(monitoring.recent_batches_report(load_batches), "recent_batches", [F.col("started_at").desc(), F.col("source_name")]),
        _as_lines(monitoring.producer_summary(load_batches), "producer_summary", [F.col("total_batches")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.array_position(F.array(*[F.lit(s) for s in SECTIONS]), F.col("section")), "line")


def print_report(report: DataFrame) -> None:
    """Print the walkthrough (a few dozen lines) to the console."""
    current = None
    for r in report.toLocalIterator():
        if r["section"] != current:
            current = r["section"]
            print(f"\n== {current} ==")
        print(r["text"])


def seed_topics(prior: DataFrame, topic_root: str) -> None:
    """Place records a topic already holds into the file-backed topic folders."""
    for spec in specs.EVENT_TABLES:
        prior.where(F.col("topic") == spec.topic).write.mode("append").parquet(f"{topic_root}/{spec.topic}")


def end_to_end_replay(
    spark: SparkSession,
    lines: DataFrame,
    prior_messages: DataFrame,
    prior_batches: DataFrame,
    root: str,
    batch_size: int = 1000,
) -> DataFrame:
    """Replay CSV sources through topics into raw tables, rebuild the models, reconcile.

    Returns the reconciliation of published rows (prior audit rows plus this
    run's batches) against the rows landed in the raw event tables.
    """
    audit = AuditLog(spark, f"{root}/monitoring")
    raw_root, topic_root = f"{root}/raw", f"{root}/topics"
    loading.static_load(spark, lines, raw_root, audit)
    seed_topics(prior_messages, topic_root)
    loading.event_backfill(spark, lines, topic_root, audit, batch_size=batch_size)
    for spec in specs.EVENT_TABLES:
        records = topic_records(spark, f"{topic_root}/{spec.topic}", spec.topic)
        q = start_ingest(records, spec, f"{raw_root}/{spec.name}", f"{root}/quarantine/{spec.name}", f"{root}/checkpoints/{spec.name}")
        q.awaitTermination()

    def raw(name: str) -> DataFrame:
        # A table that a failed load left out is empty.
        return open_view(spark, raw_root, specs.RAW_TABLES[name])

    build.warehouse_build(spark, raw, f"{root}/warehouse")
    batches = prior_batches.select(*specs.LOAD_BATCHES.names).unionByName(audit.read("load_batches"))
    return reconcile.reconcile_published(batches, raw)
