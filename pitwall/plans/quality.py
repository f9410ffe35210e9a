"""The declared key tests of the warehouse and the suite that runs them with the build.

Seven not-null tests (five staging/fact keys and the two performance marts'
keys) and five unique tests (the staging/fact keys).  A model's two tests
share one aggregation pass (:func:`pitwall.operators.quality.key_test_counts`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pitwall.operators.quality import key_test_counts, null_count, unique_failures
from pitwall.plans import marts, models
from pitwall.plans.marts import MART_CONSTRUCTOR_PERFORMANCE_SQL, MART_DRIVER_PERFORMANCE_SQL
from pitwall.plans.models import (
    FACT_RACE_RESULTS_SQL,
    STG_CIRCUITS_SQL,
    STG_CONSTRUCTORS_SQL,
    STG_DRIVERS_SQL,
    STG_RACES_SQL,
)

# (model, key column) pairs with both tests, then the marts with only not-null.
KEYED_MODELS = (
    ("stg_drivers", "driver_id"),
    ("stg_constructors", "constructor_id"),
    ("stg_circuits", "circuit_id"),
    ("stg_races", "race_id"),
    ("fact_race_results", "result_id"),
)
NOT_NULL_ONLY = (
    ("mart_driver_performance", "driver_id"),
    ("mart_constructor_performance", "constructor_id"),
)

#: Tested models that the marts are built on.
BUILT_ON = {
    "mart_driver_performance": ("stg_drivers", "fact_race_results"),
    "mart_constructor_performance": ("stg_constructors", "fact_race_results"),
}


def tested_models(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The models the key tests cover, built from raw tables."""
    return {
        "stg_drivers": models.stg_drivers(raw("drivers")),
        "stg_constructors": models.stg_constructors(raw("constructors")),
        "stg_circuits": models.stg_circuits(raw("circuits")),
        "stg_races": models.stg_races(raw("races")),
        "fact_race_results": models.fact_race_results(raw("results")),
        "mart_driver_performance": marts.mart_driver_performance(raw("results"), raw("drivers")),
        "mart_constructor_performance": marts.mart_constructor_performance(raw("results"), raw("constructors")),
    }


def _label(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "*")


def suite_counts(built: dict[str, DataFrame]) -> DataFrame:
    """One row per given model: null key rows and repeated key values (NULL where the test is not declared)."""
    parts = [_label(key_test_counts(built[m], c), m, c) for m, c in KEYED_MODELS if m in built]
    parts += [
        _label(null_count(built[m], c), m, c).withColumn("repeated_values", F.lit(None).cast("long"))
        for m, c in NOT_NULL_ONLY
        if m in built
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_not_null_failures(built: dict[str, DataFrame]) -> DataFrame:
    return suite_counts(built).select("model", "column_name", F.col("null_rows").alias("failing_rows"))


def key_unique_failures(built: dict[str, DataFrame]) -> DataFrame:
    """Every repeated non-NULL key value per tested model, with its number of occurrences."""
    parts = [
        _label(unique_failures(built[m], c), m, c).select(
            "model", "column_name", F.col(c).cast("long").alias("value"), F.col("occurrences").cast("long")
        )
        for m, c in KEYED_MODELS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_suite(built: dict[str, DataFrame]) -> DataFrame:
    """One row per declared test with its failure count and pass/fail status."""
    counts = suite_counts(built)
    not_null = counts.select("model", "column_name", F.lit("not_null").alias("test"), F.col("null_rows").alias("failures"))
    unique = counts.where(F.col("repeated_values").isNotNull()).select(
        "model", "column_name", F.lit("unique").alias("test"), F.col("repeated_values").alias("failures")
    )
    out = not_null.unionByName(unique)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def run_quality_suite(built: dict[str, DataFrame], failures_root: str) -> DataFrame:
    """Run the suite now and keep each failing test's rows under ``failures_root/<test>_<model>``.

    ``failures_root`` should be a new folder; existing data there is never replaced.
    Marts built on a model with a failing test are neither built nor tested: their tests have
    status ``skip`` and no count.

    Returns the per-test outcome (one small row per test, materialised).
    """
    outcome = quality_suite({m: df for m, df in built.items() if m not in BUILT_ON})
    rows = outcome.collect()
    spark = outcome.sparkSession
    failing_models = {r.model for r in rows if r.status == "fail"}
    ready = {m: built[m] for m, bases in BUILT_ON.items() if failing_models.isdisjoint(bases)}
    if ready:
        rows += quality_suite(ready).collect()
    rows += [Row(model=m, column_name=c, test="not_null", failures=None, status="skip") for m, c in NOT_NULL_ONLY if m not in ready]
    for r in rows:
        if r.status == "fail":
            df = built[r.model]
            failing = df.where(F.col(r.column_name).isNull()) if r.test == "not_null" else unique_failures(df, r.column_name)
            failing.write.mode("errorifexists").parquet(f"{failures_root}/{r.test}_{r.model}")
    return spark.createDataFrame(rows, "model string, column_name string, test string, failures bigint, status string")


# ---- the results as SQL ------------------------------------------------

_MODEL_SQL = {
    "stg_drivers": STG_DRIVERS_SQL,
    "stg_constructors": STG_CONSTRUCTORS_SQL,
    "stg_circuits": STG_CIRCUITS_SQL,
    "stg_races": STG_RACES_SQL,
    "fact_race_results": FACT_RACE_RESULTS_SQL,
    "mart_driver_performance": MART_DRIVER_PERFORMANCE_SQL,
    "mart_constructor_performance": MART_CONSTRUCTOR_PERFORMANCE_SQL,
}

KEY_NOT_NULL_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failing_rows FROM ({_MODEL_SQL[m]})"
    for m, c in KEYED_MODELS + NOT_NULL_ONLY
)
KEY_UNIQUE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, count(*) AS occurrences "
    f"FROM ({_MODEL_SQL[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in KEYED_MODELS
)
QUALITY_SUITE_SQL = " UNION ALL ".join(
    [
        f"SELECT '{m}' AS model, '{c}' AS column_name, 'not_null' AS test, failing_rows AS failures, "
        f"CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status "
        f"FROM (SELECT CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failing_rows FROM ({_MODEL_SQL[m]}))"
        for m, c in KEYED_MODELS + NOT_NULL_ONLY
    ]
    + [
        f"SELECT '{m}' AS model, '{c}' AS column_name, 'unique' AS test, n AS failures, "
        f"CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status "
        f"FROM (SELECT count(*) AS n FROM (SELECT {c} FROM ({_MODEL_SQL[m]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
        for m, c in KEYED_MODELS
    ]
)
