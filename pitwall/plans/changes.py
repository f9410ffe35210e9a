"""What changed in the raw tables, and what they refer to that isn't there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.operators.dedup import latest_version
from pitwall.plans.sqltext import latest_rows_sql

#: Tables that refer to others, and the columns that do.
REFERENCES = (
    (specs.RACES, ("circuit_id",)),
    (specs.RESULTS, ("race_id", "driver_id", "constructor_id")),
    (specs.LAP_TIMES, ("race_id", "driver_id")),
    (specs.PIT_STOPS, ("race_id", "driver_id")),
    (specs.QUALIFYING, ("race_id", "driver_id", "constructor_id")),
)
#: The table that holds each of these keys.
HOLDERS = {"race_id": specs.RACES, "driver_id": specs.DRIVERS, "constructor_id": specs.CONSTRUCTORS, "circuit_id": specs.CIRCUITS}


def result_corrections(results: DataFrame) -> DataFrame:
    """Every version of a result that differs from the one before it, and in what.

    Copies are removed before the versions are put in order, so a result that was loaded
    again and again doesn't fill a task.
    """
    names = specs.RESULTS.names
    key, values = "result_id", [c for c in names if c not in ("result_id", "loaded_at")]
    versions = Window.partitionBy(key).orderBy("loaded_at", *[F.col(c).asc_nulls_first() for c in values])
    now = F.struct(*values)
    pairs = results.select(*names).distinct().select(key, "loaded_at", now.alias("now"), F.lag(now).over(versions).alias("old"), F.row_number().over(versions).alias("nth"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values]))
    corrections = pairs.where("nth > 1").withColumn("changed_columns", changed).where(F.size("changed_columns") > 0)
    return corrections.select(
        key,
        F.row_number().over(Window.partitionBy(key).orderBy("nth")).cast("long").alias("correction"),
        F.col("loaded_at").alias("corrected_at"),
        "changed_columns",
        *[F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in ("points", "position_order") for side, name in (("old", "before"), ("now", "after"))],
    )


def unknown_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys that current rows refer to but no row of the table they belong to has.

    Each table is read once and leaves one row for each value it refers to.
    """
    used, held = None, None
    for spec, columns in REFERENCES:
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("key_value")) for c in columns])).alias("v")
        rows = latest_version(tables[spec.name], spec.key).select("loaded_at", values)
        found = rows.groupBy(F.lit(spec.name).alias("table_name"), "v.column_name", "v.key_value").agg(F.count("*").alias("rows_affected"), F.min("loaded_at").alias("first_loaded_at"))
        used = found if used is None else used.unionByName(found)
    for column, spec in HOLDERS.items():
        keys = tables[spec.name].select(F.lit(column).alias("column_name"), F.col(column).alias("key_value")).distinct()
        held = keys if held is None else held.unionByName(keys)
    return used.where("key_value IS NOT NULL").join(held, ["column_name", "key_value"], "left_anti").select("table_name", "column_name", "key_value", "rows_affected", "first_loaded_at")


# ---- the results as SQL ------------------------------------------------

_VALUES = [c for c in specs.RESULTS.names if c not in ("result_id", "loaded_at")]
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VALUES)

RESULT_CORRECTIONS_SQL = f"""
WITH versions AS (
  SELECT *, row_number() OVER w AS nth, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_columns,
         lag(points) OVER w AS points_before, lag(position_order) OVER w AS position_order_before
  FROM results
  WINDOW w AS (PARTITION BY result_id ORDER BY loaded_at, {", ".join(f"{c} NULLS FIRST" for c in _VALUES)}))
SELECT result_id, row_number() OVER (PARTITION BY result_id ORDER BY nth) AS correction, loaded_at AS corrected_at, changed_columns,
       points_before, points AS points_after, position_order_before, position_order AS position_order_after
FROM versions WHERE nth > 1 AND len(changed_columns) > 0
"""

UNKNOWN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, {c} AS key_value, count(*) AS rows_affected, min(loaded_at) AS first_loaded_at "
    f"FROM {latest_rows_sql(spec)} WHERE {c} NOT IN (SELECT {c} FROM {HOLDERS[c].name}) GROUP BY {c}"
    for spec, columns in REFERENCES
    for c in columns
)
