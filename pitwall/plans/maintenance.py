"""Table upkeep: version compaction, rollup compaction and audit retention.

All three fold what has arrived into a table's kept rows and switch readers
with its catalog view (see :mod:`pitwall.sources.growing`): old rows stay
readable until the switch, and rows that arrive later show at once.

* Compacting a raw table keeps the latest version of each key *within its
  storage partition* (``race_id div 100``), as a background merge would.
  Because it uses the same tie-break as the global deduplication,
  deduplicating the compacted table gives exactly the models of the
  uncompacted one.  Partitions are sorted by key, so Parquet min/max
  statistics skip row groups for key lookups.
* Compacting the rollup sums partial rows per key.
* Retention keeps rows whose second-truncated timestamp plus 30 days is still
  after ``now``.  Logs are stored by month: expired months are dropped, and
  only the month that the limit falls into is written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall import specs
from pitwall.operators.dedup import latest_version, latest_version_within
from pitwall.operators.retention import expire_rows, first_living_month
from pitwall.plans.monitoring import sum_partials
from pitwall.plans.sqltext import latest_rows_sql
from pitwall.session import path_exists
from pitwall.sources.growing import add_arrival, fold
from pitwall.sources.tables import Tables


def compacted_versions(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Latest version per key within each storage partition; all columns unchanged."""
    if spec.partition_expr is None:
        return latest_version(raw, spec.key, spec.version)
    return latest_version_within(raw, spec.key, spec.partition_expr, spec.version)


def compact_table(spark: SparkSession, spec: specs.TableSpec, folder: str, first: DataFrame | None = None) -> DataFrame:
    """Compact a raw table of ``folder`` and return it; ``first`` gives the rows of a new one."""
    return fold(spark, folder, spec, lambda rows: compacted_versions(rows, spec), first)


def compact_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the partial rows of ``folder``'s rollup into one row per key, and return it summed with later ones."""
    return sum_partials(fold(spark, folder, specs.ROLLUP_1M, sum_partials))


#: The time column of each log that retention applies to.
LOG_TIMES = {"load_batches": "started_at", "load_errors": "occurred_at", "run_status": "status_time"}


def expire_log(spark: SparkSession, name: str, now: dt.datetime, folder: str, first: DataFrame | None = None) -> DataFrame:
    """Apply the retention at ``now`` to a log of ``folder`` and return it; ``first`` gives the rows of a new one."""
    month = first_living_month(now)
    return fold(spark, folder, specs.spec(name), lambda rows: expire_rows(rows, LOG_TIMES[name], now), first, again=[month], since=month)


def table_upkeep(spark: SparkSession, tables: Tables, folder: str, now: dt.datetime) -> DataFrame:
    """Compact all raw tables and expire old log rows; returns each table's rows before and after.

    The tables are kept in ``folder`` from then on.  A table that isn't there yet is copied from ``tables`` first.
    Loads may go on meanwhile.
    """
    folder = folder.rstrip("/")
    kept = Tables(spark, folder)
    report = []
    for name in [*specs.RAW_TABLES, *LOG_TIMES]:
        spec = specs.spec(name)
        if folder != tables.folder and not path_exists(spark, f"{folder}/{name}"):
            add_arrival(tables(name), spec, f"{folder}/{name}", "copy")
        before = kept(name).count()
        after = expire_log(spark, name, now, folder) if name in LOG_TIMES else compact_table(spark, spec, folder)
        report.append((name, before, after.count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


# ---- the results as SQL ------------------------------------------------

COMPACT_LAP_TIMES_SQL = f"SELECT * FROM {latest_rows_sql(specs.LAP_TIMES)}"

_RESULT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["loaded_at"] + [c for c in specs.RESULTS.names if c not in ("result_id", "loaded_at")]
)
COMPACT_RESULTS_SQL = f"""
SELECT {", ".join(specs.RESULTS.names)} FROM (
  SELECT *, row_number() OVER (PARTITION BY result_id, race_id // 100 ORDER BY {_RESULT_ORDER}) AS rn FROM results)
WHERE rn = 1
"""

EXPIRE_LOAD_BATCHES_SQL = """
SELECT * FROM load_batches
WHERE date_trunc('second', started_at) + INTERVAL 30 DAY > TIMESTAMPTZ '2026-12-10 00:00:00+00'
"""
EXPIRE_RUN_STATUS_SQL = """
SELECT * FROM run_status
WHERE date_trunc('second', status_time) + INTERVAL 30 DAY > TIMESTAMPTZ '2026-12-10 00:00:00+00'
"""

_STORED_IN = {s.name: (s.partition_expr or "0").replace(" div ", " // ") for s in specs.RAW_TABLES.values()}
TABLE_UPKEEP_SQL = " UNION ALL ".join(
    [
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(specs.spec(name).key)}, {part} FROM {name})) AS rows_after"
        for name, part in _STORED_IN.items()
    ]
    + [
        f"SELECT '{name}', count(*), "
        f"count(*) FILTER (WHERE date_trunc('second', {time}) + INTERVAL 30 DAY > TIMESTAMPTZ '2026-12-10 00:00:00+00') FROM {name}"
        for name, time in LOG_TIMES.items()
    ]
)
