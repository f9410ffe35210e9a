"""The warehouse build: staging, dimensions, facts and marts, tested and published.

Models are built in dependency order.  Staging models and marts are written
once as Parquet under ``<root>/<layer>/<model>``, so each raw table is
deduplicated exactly once per build; dimensions and facts are views over the
staging models and store nothing.  Every model is registered in the session
catalog as ``dwh.<model>`` or ``marts.<model>``.  Each name is a view that the
next build replaces in one step, so readers always find a model.

The declared key tests run as soon as their model is written.  A failing
test keeps its failing rows under ``<root>/test_failures/<test>`` for
inspection and skips every model that depends on the tested one; the models
are the same on every rebuild from unchanged raw tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import specs
from pitwall.operators.quality import key_test_counts, not_null_failures, null_count, unique_failures
from pitwall.plans import marts, models
from pitwall.plans.quality import KEYED_MODELS, NOT_NULL_ONLY
from pitwall.sources.growing import open_view, view_of

BUILD_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

LAYERS = {"dwh": "dwh", "marts": "marts"}

# model -> (layer, models it reads)
GRAPH: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_drivers": ("dwh", ()),
    "stg_constructors": ("dwh", ()),
    "stg_circuits": ("dwh", ()),
    "stg_races": ("dwh", ()),
    "stg_results": ("dwh", ()),
    "stg_lap_times": ("dwh", ()),
    "stg_pit_stops": ("dwh", ()),
    "stg_qualifying": ("dwh", ()),
    "dim_drivers": ("dwh", ("stg_drivers",)),
    "dim_constructors": ("dwh", ("stg_constructors",)),
    "dim_races": ("dwh", ("stg_races", "stg_circuits")),
    "fact_race_results": ("dwh", ("stg_results",)),
    "fact_lap_times": ("dwh", ("stg_lap_times",)),
    "fact_pit_stops": ("dwh", ("stg_pit_stops",)),
    "mart_driver_performance": ("marts", ("fact_race_results", "dim_drivers")),
    "mart_constructor_performance": ("marts", ("fact_race_results", "dim_constructors")),
    "mart_lap_time_analysis": ("marts", ("fact_lap_times", "dim_races", "dim_drivers")),
    "mart_pit_stop_efficiency": ("marts", ("fact_pit_stops", "dim_races", "dim_drivers")),
    "mart_season_summary": ("marts", ("dim_races", "fact_race_results")),
}

_STAGING_RAW = {
    "stg_drivers": ("drivers", models.stg_drivers),
    "stg_constructors": ("constructors", models.stg_constructors),
    "stg_circuits": ("circuits", models.stg_circuits),
    "stg_races": ("races", models.stg_races),
    "stg_results": ("results", models.stg_results),
    "stg_lap_times": ("lap_times", models.stg_lap_times),
    "stg_pit_stops": ("pit_stops", models.stg_pit_stops),
    "stg_qualifying": ("qualifying", models.stg_qualifying),
}


STAGING_VIEWS = {name: f"{LAYERS['dwh']}.{name}" for name in _STAGING_RAW}


def publish_live_models(spark: SparkSession, folder: str, tables: Iterable[specs.TableSpec]) -> dict[str, DataFrame]:
    """Staging models and facts as views over tables that go on growing; they need no rebuild.

    The views stand beside the tables' own in the folder's database, and show every row as soon as it lands.
    """
    for spec in tables:
        open_view(spark, folder, spec)
        text = models.staging_sql(spec.name, view_of(folder, spec.name))
        spark.sql(f"CREATE OR REPLACE VIEW {view_of(folder, f'stg_{spec.name}')} AS {text}")
    views = {f"stg_{spec.name}": view_of(folder, f"stg_{spec.name}") for spec in tables}
    for name, text in models.FROM_STAGING_SQL.items():
        if set(GRAPH[name][1]) <= set(views):
            spark.sql(f"CREATE OR REPLACE VIEW {view_of(folder, name)} AS {text.format(**views)}")
            views[name] = view_of(folder, name)
    return {name: spark.table(view) for name, view in views.items()}


def _lap_mart(fact: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    partials = marts.per_race_driver(fact.select("race_id", "driver_id", "milliseconds"))
    return marts.timing_by_names_of(partials, races, drivers, marts.LAP_MEASURES)


def _pit_mart(fact: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    partials = marts.per_race_driver(fact.select("race_id", "driver_id", "milliseconds"))
    return marts.timing_by_names_of(partials, races, drivers, marts.PIT_MEASURES)


_DERIVED: dict[str, Callable[..., DataFrame]] = {
    "dim_drivers": models.dim_drivers_of,
    "dim_constructors": models.dim_constructors_of,
    "dim_races": models.dim_races_of,
    "fact_race_results": models.fact_race_results_of,
    "fact_lap_times": models.fact_lap_times_of,
    "fact_pit_stops": models.fact_pit_stops_of,
    "mart_driver_performance": marts.driver_performance,
    "mart_constructor_performance": marts.constructor_performance,
    "mart_lap_time_analysis": _lap_mart,
    "mart_pit_stop_efficiency": _pit_mart,
    "mart_season_summary": lambda races, facts: marts.season_summary(races, facts),
}

# Declared tests per model: (column, test).
TESTS: dict[str, list[tuple[str, str]]] = {}
for _m, _c in KEYED_MODELS:
    TESTS.setdefault(_m, []).extend([(_c, "not_null"), (_c, "unique")])
for _m, _c in NOT_NULL_ONLY:
    TESTS.setdefault(_m, []).append((_c, "not_null"))


@dataclass
class BuildResult:
    root: str = ""
    published: list[tuple[str, str, int]] = field(default_factory=list)
    tests: list[tuple[str, str, str, int, str]] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def _run_tests(spark: SparkSession, name: str, df: DataFrame, root: str, result: BuildResult) -> bool:
    """Run the model's declared tests; keep failing rows; True when all pass."""
    tests = TESTS.get(name, [])
    if not tests:
        return True
    column = tests[0][0]
    kinds = {t for _, t in tests}
    counts = (key_test_counts(df, column) if "unique" in kinds else null_count(df, column).withColumn("repeated_values", F.lit(0))).first()
    passed = True
    for col, test in tests:
        failures = int(counts["null_rows"] if test == "not_null" else counts["repeated_values"])
        result.tests.append((name, col, test, failures, "pass" if failures == 0 else "fail"))
        if failures:
            passed = False
            rows = not_null_failures(df, col) if test == "not_null" else unique_failures(df, col)
            rows.write.mode("errorifexists").parquet(f"{root}/test_failures/{test}_{name}_{col}")
    return passed


def _levels() -> list[list[str]]:
    """Models grouped so each group depends only on earlier groups (in declaration order)."""
    level: dict[str, int] = {}
    for name, (_, deps) in GRAPH.items():
        level[name] = 1 + max((level[d] for d in deps), default=-1)
    out: list[list[str]] = [[] for _ in range(max(level.values()) + 1)]
    for name in GRAPH:
        out[level[name]].append(name)
    return out


def warehouse_build(
    spark: SparkSession,
    raw: Callable[[str], DataFrame],
    root: str,
    register: bool = True,
    parallelism: int = 8,
) -> BuildResult:
    """Build, test and publish every model; returns what was published, tested and skipped.

    Each build writes into its own new folder below ``root`` (``build-<id>``)
    and never touches earlier builds; the catalog names are switched to the
    new build's models.  Models of one dependency level are independent, so their Spark jobs are
    submitted concurrently (``parallelism`` at a time) and share the
    cluster; each model is built, counted and tested before the next level starts.
    """
    root = f"{root.rstrip('/')}/build-{uuid.uuid4().hex}"
    result = BuildResult(root=root)
    built: dict[str, DataFrame] = {}
    blocked: set[str] = set()
    if register:
        for db in LAYERS.values():
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")

    def make(name: str) -> tuple[str, DataFrame, int, BuildResult]:
        layer, deps = GRAPH[name]
        if name in _STAGING_RAW:
            table, fn = _STAGING_RAW[name]
            df = fn(raw(table))
        else:
            df = _DERIVED[name](*[built[d] for d in deps])
        stored = df
        if name not in models.FROM_STAGING_SQL:
            path = f"{root}/{layer}/{name}"
            df.write.mode("errorifexists").parquet(path)
            stored = spark.read.parquet(path)
        own = BuildResult()
        _run_tests(spark, name, stored, root, own)
        return name, stored, stored.count(), own

    for names in _levels():
        todo = []
        for name in names:
            if any(d in blocked for d in GRAPH[name][1]):
                blocked.add(name)
                result.skipped.append(name)
            else:
                todo.append(name)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            done = list(pool.map(make, todo))
        for name, stored, rows, own in done:
            layer = GRAPH[name][0]
            built[name] = stored
            if register:
                text = models.FROM_STAGING_SQL.get(name, f"SELECT * FROM parquet.`{root}/{layer}/{name}`")
                spark.sql(f"CREATE OR REPLACE VIEW {LAYERS[layer]}.{name} AS {text.format(**STAGING_VIEWS)}")
            result.published.append((layer, name, rows))
            result.tests.extend(own.tests)
            if any(t[4] == "fail" for t in own.tests):
                blocked.add(name)
    order = {n: i for i, n in enumerate(GRAPH)}
    result.published.sort(key=lambda t: order[t[1]])
    return result


def build_report(spark: SparkSession, result: BuildResult) -> DataFrame:
    return spark.createDataFrame(result.published, BUILD_SCHEMA)


# ---- the results as SQL ------------------------------------------------


def _build_sql() -> str:
    from pitwall.plans import marts as m
    from pitwall.plans import models as s

    parts = [
        ("dwh", "stg_drivers", s.STG_DRIVERS_SQL),
        ("dwh", "stg_constructors", s.STG_CONSTRUCTORS_SQL),
        ("dwh", "stg_circuits", s.STG_CIRCUITS_SQL),
        ("dwh", "stg_races", s.STG_RACES_SQL),
        ("dwh", "stg_results", s.STG_RESULTS_SQL),
        ("dwh", "stg_lap_times", s.STG_LAP_TIMES_SQL),
        ("dwh", "stg_pit_stops", s.STG_PIT_STOPS_SQL),
        ("dwh", "stg_qualifying", s.STG_QUALIFYING_SQL),
        ("dwh", "dim_drivers", s.DIM_DRIVERS_SQL),
        ("dwh", "dim_constructors", s.DIM_CONSTRUCTORS_SQL),
        ("dwh", "dim_races", s.DIM_RACES_SQL),
        ("dwh", "fact_race_results", s.FACT_RACE_RESULTS_SQL),
        ("dwh", "fact_lap_times", s.FACT_LAP_TIMES_SQL),
        ("dwh", "fact_pit_stops", s.FACT_PIT_STOPS_SQL),
        ("marts", "mart_driver_performance", m.MART_DRIVER_PERFORMANCE_SQL),
        ("marts", "mart_constructor_performance", m.MART_CONSTRUCTOR_PERFORMANCE_SQL),
        ("marts", "mart_lap_time_analysis", m.MART_LAP_TIME_ANALYSIS_SQL),
        ("marts", "mart_pit_stop_efficiency", m.MART_PIT_STOP_EFFICIENCY_SQL),
        ("marts", "mart_season_summary", m.MART_SEASON_SUMMARY_SQL),
    ]
    return " UNION ALL ".join(f"SELECT '{layer}' AS layer, '{name}' AS model, count(*) AS rows FROM ({sql})" for layer, name, sql in parts)


# Row counts of every published model when no key test fails.
WAREHOUSE_BUILD_SQL = _build_sql()
