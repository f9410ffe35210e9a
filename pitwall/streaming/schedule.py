"""Landing all event topics on a schedule, into raw tables that last between runs.

Every run is the four ingestion streams (:mod:`pitwall.streaming.ingest`) with the
checkpoints kept below the same root: they take what arrived since the last run and stop.
Each micro-batch notes which run landed it and how many records it landed and set aside,
so a run that was stopped halfway and started again reports what both attempts did.

A nightly cycle also compacts the raw tables after landing.  Models over them are views that
are published once (:func:`pitwall.plans.build.publish_live_models`) and need no rebuild.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.plans.maintenance import compact_table
from pitwall.session import path_exists
from pitwall.sources.growing import view_of
from pitwall.streaming.ingest import start_ingest
from pitwall.streaming.sources import topic_records

NOTES_SCHEMA = "target_table string, batch bigint, run string, rows_added bigint, set_aside bigint"


def land_new_records(spark: SparkSession, source: str, root: str, run: str, fmt: str = "files", options: dict | None = None) -> DataFrame:
    """Land what is new in every event topic; one report row per raw table.

    ``source`` is where topics are read from (see :func:`pitwall.streaming.sources.topic_records`).
    ``run`` names the run; names must sort in the order of the runs, as dates do.
    Raw tables lie at ``<root>/raw/<table>``, unusable records at ``<root>/quarantine/<table>``.
    """
    running = [
        start_ingest(
            topic_records(spark, source, spec.topic, fmt, options=options), spec, f"{root}/raw/{spec.name}", f"{root}/quarantine/{spec.name}",
            f"{root}/checkpoints/{spec.name}", notes=(f"{root}/notes/target_table={spec.name}", run),
        )
        for spec in specs.EVENT_TABLES
    ]
    for query in running:
        query.awaitTermination()
    return run_report(spark, root, run)


def run_report(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Rows that a run added and records that it set aside, and each table's rows after it."""
    # There are no notes before the first record.
    stored = spark.read.schema(NOTES_SCHEMA).parquet(f"{root}/notes") if path_exists(spark, f"{root}/notes") else spark.createDataFrame([], NOTES_SCHEMA)
    notes = stored.where(F.col("run") <= run)
    own = F.col("run") == run
    totals = notes.groupBy("target_table").agg(
        F.sum(F.when(own, F.col("rows_added")).otherwise(0)).alias("rows_added"),
        F.sum(F.when(own, F.col("set_aside")).otherwise(0)).alias("set_aside"),
        F.sum("rows_added").alias("rows_total"),
    )
    tables = spark.createDataFrame([(run, s.name) for s in specs.EVENT_TABLES], "run string, target_table string")
    return tables.join(totals, "target_table", "left").na.fill(0).select("run", "target_table", "rows_added", "set_aside", "rows_total")


CYCLE_SCHEMA = "run string, target_table string, rows_landed bigint, rows_removed bigint, rows_total bigint, model_rows bigint"


def nightly_cycle(spark: SparkSession, source: str, root: str, run: str, fmt: str = "files", options: dict | None = None) -> DataFrame:
    """Land what is new in every event topic, then compact the raw tables; one report row per table.

    Takes the arguments of :func:`land_new_records`.  The models of ``<root>/raw`` are published before the
    first night.  ``rows_removed`` counts superseded versions, and ``model_rows`` what the staging model then returns.
    """
    folder, notes = f"{root}/raw", f"{root}/nights"
    landed = {r["target_table"]: r["rows_added"] for r in land_new_records(spark, source, root, run, fmt, options).collect()}
    # A few rows for each night.
    stored = spark.read.schema(CYCLE_SCHEMA).parquet(notes) if path_exists(spark, notes) else spark.createDataFrame([], CYCLE_SCHEMA)
    past = stored.where(F.col("run") <= run).select("run", "target_table", "rows_landed", "rows_removed", "rows_total", "model_rows").collect()
    done = [r for r in past if r["run"] == run]
    if done and {r["target_table"]: r["rows_landed"] for r in done} == landed:
        return spark.createDataFrame(done, CYCLE_SCHEMA)
    last = max((r["run"] for r in past if r["run"] < run), default=None)
    before = {r["target_table"]: r["rows_total"] for r in past if r["run"] == last}

    def compact(spec: specs.TableSpec) -> tuple:
        total = compact_table(spark, spec, folder).count()
        removed = before.get(spec.name, 0) + landed[spec.name] - total
        return run, spec.name, landed[spec.name], removed, total, spark.table(view_of(folder, f"stg_{spec.name}")).count()

    with ThreadPoolExecutor(len(specs.EVENT_TABLES)) as pool:
        report = spark.createDataFrame(list(pool.map(compact, specs.EVENT_TABLES)), CYCLE_SCHEMA)
    # An earlier attempt at this night may have left its note.
    report.drop("run").coalesce(1).write.mode("overwrite").parquet(f"{notes}/run={run}")
    return report
