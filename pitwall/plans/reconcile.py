"""Row counts and reconciliation between what the producer logged and what landed.

* ``raw_row_counts``: physical rows of the eight raw tables (versions and
  duplicates included), in the platform's fixed order.
* ``reconcile_published``: per event table, rows the producer logged as
  published by successful batches against physical raw rows.  It compares
  all-time totals, so a replayed and later compacted table reads as a
  mismatch, and a table with no successful batch is absent (inner join);
  a failed batch logs 0 rows even if some messages were delivered.
* ``ingestion_complete``: after the streams drain, whether each event table
  holds at least as many rows as its CSV files have data lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


RAW_ORDER = ("drivers", "constructors", "circuits", "races", "results", "qualifying", "lap_times", "pit_stops")
EVENT_ORDER = ("results", "qualifying", "lap_times", "pit_stops")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _counts(raw: Callable[[str], DataFrame], tables: tuple[str, ...], label: Callable[[str], str]) -> DataFrame:
    # Counting reads no columns: the Parquet reader answers from row-group metadata.
    return _union(
        [
            raw(t).agg(F.count(F.lit(1)).alias("rows_count")).select(F.lit(label(t)).alias("table_name"), "rows_count")
            for t in tables
        ]
    )


def _ordered(df: DataFrame, column: str, order: tuple[str, ...]) -> DataFrame:
    return df.orderBy(F.array_position(F.array(*[F.lit(t) for t in order]), F.col(column)))


def raw_row_counts(raw: Callable[[str], DataFrame]) -> DataFrame:
    counts = _counts(raw, RAW_ORDER, lambda t: f"raw.{t}")
    return _ordered(counts, "table_name", tuple(f"raw.{t}" for t in RAW_ORDER))


def reconcile_published(load_batches: DataFrame, raw: Callable[[str], DataFrame]) -> DataFrame:
    published = (
        load_batches.where((F.col("status") == "success") & F.col("target_table").isin(*EVENT_ORDER))
        .groupBy("target_table")
        .agg(F.sum("rows_loaded").cast("long").alias("rows_published"))
    )
    landed = _counts(raw, EVENT_ORDER, lambda t: t).select(
        F.col("table_name").alias("target_table"), F.col("rows_count").alias("rows_in_raw")
    )
    out = published.join(landed, "target_table", "inner").select(
        "target_table", "rows_published", "rows_in_raw", (F.col("rows_published") == F.col("rows_in_raw")).alias("rows_match")
    )
    return _ordered(out, "target_table", EVENT_ORDER)


def source_folder(path: F.Column) -> F.Column:
    """The folder a source file sits in (``results/results_000.csv`` -> ``results``)."""
    return F.element_at(F.split(path, "/"), -2)


def ingestion_complete(source_lines: DataFrame, raw: Callable[[str], DataFrame]) -> DataFrame:
    src = (
        source_lines.where(F.col("line_no") > 1)
        .select(source_folder(F.col("path")).alias("target_table"))
        .where(F.col("target_table").isin(*EVENT_ORDER))
        .groupBy("target_table")
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    tables = _union([raw(t).agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(t).alias("target_table"), "raw_rows") for t in EVENT_ORDER])
    out = tables.join(src, "target_table", "left").select(
        "target_table",
        F.coalesce(F.col("source_rows"), F.lit(0)).cast("long").alias("source_rows"),
        "raw_rows",
        (F.col("raw_rows") >= F.coalesce(F.col("source_rows"), F.lit(0))).alias("complete"),
    )
    return _ordered(out, "target_table", EVENT_ORDER)


# ---- the results as SQL ------------------------------------------------

RAW_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT 'raw.{t}' AS table_name, count(*) AS rows_count FROM {t}" for t in RAW_ORDER)

RECONCILE_PUBLISHED_SQL = f"""
SELECT p.target_table, p.rows_published, r.rows_in_raw, p.rows_published = r.rows_in_raw AS rows_match
FROM (SELECT target_table, CAST(sum(rows_loaded) AS BIGINT) AS rows_published FROM load_batches
      WHERE status = 'success' AND target_table IN ('results', 'qualifying', 'lap_times', 'pit_stops')
      GROUP BY target_table) p
JOIN ({" UNION ALL ".join(f"SELECT '{t}' AS target_table, count(*) AS rows_in_raw FROM {t}" for t in EVENT_ORDER)}) r
USING (target_table)
ORDER BY list_position(['results', 'qualifying', 'lap_times', 'pit_stops'], p.target_table)
"""

INGESTION_COMPLETE_SQL = f"""
SELECT r.target_table, coalesce(s.source_rows, 0) AS source_rows, r.raw_rows, r.raw_rows >= coalesce(s.source_rows, 0) AS complete
FROM ({" UNION ALL ".join(f"SELECT '{t}' AS target_table, count(*) AS raw_rows FROM {t}" for t in EVENT_ORDER)}) r
LEFT JOIN (SELECT split_part(path, '/', -2) AS target_table, count(*) AS source_rows FROM source_lines
           WHERE line_no > 1 GROUP BY 1) s USING (target_table)
ORDER BY list_position(['results', 'qualifying', 'lap_times', 'pit_stops'], r.target_table)
"""
