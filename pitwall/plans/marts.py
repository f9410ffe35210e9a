"""Marts: driver, constructor, lap-time, pit-stop and season summaries.

Plan choices that keep these cheap at scale:

* **Aggregate before joining.**  Driver and constructor marts aggregate the
  current results per id first and join the (one row per id) aggregate to
  the dimension, so the join never sees the fact table.  Lap-time and
  pit-stop marts fold the current facts into one partial row per
  ``(race_id, driver_id)`` -- count, min, max and the integer sum of
  milliseconds -- before joining races and drivers; a driver with a tenth of
  all laps contributes one row per race to the join, not millions.
* **Exact means.**  Means are ``sum(ms) / count / 1000`` over integer sums,
  so the result does not depend on the order partials are combined.
* **Default-filling joins.**  Unmatched dimension attributes read ``''`` or
  ``0`` as in the warehouse (see :mod:`pitwall.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import left_join_defaults
from pitwall.plans import models
from pitwall.plans.models import DIM_RACES_SQL, FACT_LAP_TIMES_SQL, FACT_PIT_STOPS_SQL, FACT_RACE_RESULTS_SQL, STG_CONSTRUCTORS_SQL, STG_DRIVERS_SQL


def _finish_measures(position_order: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("race_entries"),
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.avg(F.col("points").cast("double")).alias("avg_points_per_race"),
        F.count_if(position_order == 1).alias("wins"),
        F.count_if(position_order <= 3).alias("podiums"),
        F.count_if(position_order <= 10).alias("points_finishes"),
    ]


def mart_driver_performance(results: DataFrame, drivers: DataFrame, unmatched: str = "default") -> DataFrame:
    """Career figures per driver id occurring in current results (from raw tables)."""
    return driver_performance(models.fact_race_results(results), models.dim_drivers(drivers), unmatched)


def driver_performance(fact_results: DataFrame, dim_drivers: DataFrame, unmatched: str = "default") -> DataFrame:
    """Career figures per driver id occurring in the result fact.

    ``points_finishes`` counts top-ten finishes; ``position_order`` 0 counts
    as a podium and a top-ten finish; ``avg_finish_position`` ignores 0.
    """
    facts = fact_results.select("driver_id", "points", "position_order")
    po = F.col("position_order")
    agg = facts.groupBy("driver_id").agg(
        *_finish_measures(po),
        F.avg(F.when(po != 0, po).cast("double")).alias("avg_finish_position"),
    )
    dims = dim_drivers.select("driver_id", "driver_name", "nationality")
    out = left_join_defaults(agg, dims, ["driver_id"], ["driver_name", "nationality"], unmatched)
    return out.select(
        "driver_id", "driver_name", "nationality", "race_entries", "total_points", "avg_points_per_race",
        "wins", "podiums", "points_finishes", "avg_finish_position",
    )


def mart_constructor_performance(results: DataFrame, constructors: DataFrame, unmatched: str = "default") -> DataFrame:
    """Figures per constructor id over all its cars (from raw tables)."""
    return constructor_performance(models.fact_race_results(results), models.dim_constructors(constructors), unmatched)


def constructor_performance(fact_results: DataFrame, dim_constructors: DataFrame, unmatched: str = "default") -> DataFrame:
    """Figures per constructor id over all its cars (``race_entries`` counts cars)."""
    facts = fact_results.select("constructor_id", "points", "position_order")
    agg = facts.groupBy("constructor_id").agg(*_finish_measures(F.col("position_order")))
    dims = dim_constructors.select("constructor_id", "constructor_name", "nationality")
    out = left_join_defaults(agg, dims, ["constructor_id"], ["constructor_name", "nationality"], unmatched)
    return out.select(
        "constructor_id", "constructor_name", "nationality", "race_entries", "total_points", "avg_points_per_race",
        "wins", "podiums", "points_finishes",
    )


GROUP_COLUMNS = ("year", "race_name", "circuit_name", "country", "driver_name")


def per_race_driver(facts: DataFrame) -> DataFrame:
    """Partial timing aggregates per (race_id, driver_id): n, min, max and sum of milliseconds."""
    return facts.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("milliseconds").alias("min_ms"),
        F.max("milliseconds").alias("max_ms"),
        F.sum("milliseconds").alias("sum_ms"),
    )


def timing_by_names(
    partials: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    names: tuple[str, str, str, str],
    unmatched: str = "default",
) -> DataFrame:
    """Join per-(race, driver) partials to races (with circuits) and drivers and regroup by names.

    ``names`` are the output names of count, min, mean and max seconds.
    """
    return timing_by_names_of(partials, models.dim_races(races, circuits, unmatched), models.dim_drivers(drivers), names, unmatched)


def timing_by_names_of(
    partials: DataFrame,
    dim_races: DataFrame,
    dim_drivers: DataFrame,
    names: tuple[str, str, str, str],
    unmatched: str = "default",
) -> DataFrame:
    """As :func:`timing_by_names`, from the race and driver dimensions."""
    race_dim = dim_races.select("race_id", "year", "race_name", "circuit_name", "country")
    driver_dim = dim_drivers.select("driver_id", "driver_name")
    j = left_join_defaults(partials, race_dim, ["race_id"], ["year", "race_name", "circuit_name", "country"], unmatched)
    j = left_join_defaults(j, driver_dim, ["driver_id"], ["driver_name"], unmatched)
    count_name, min_name, avg_name, max_name = names
    g = j.groupBy(*GROUP_COLUMNS).agg(
        F.sum("n").alias("n"), F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"), F.sum("sum_ms").alias("sum_ms")
    )
    return g.select(
        *GROUP_COLUMNS,
        F.col("n").alias(count_name),
        (F.col("min_ms") / F.lit(1000.0)).alias(min_name),
        (F.col("sum_ms").cast("double") / F.col("n").cast("double") / F.lit(1000.0)).alias(avg_name),
        (F.col("max_ms") / F.lit(1000.0)).alias(max_name),
    )


LAP_MEASURES = ("laps_count", "best_lap_seconds", "avg_lap_seconds", "slowest_lap_seconds")
PIT_MEASURES = ("pit_stops_count", "fastest_pit_stop_seconds", "avg_pit_stop_seconds", "slowest_pit_stop_seconds")


def mart_lap_time_analysis(lap_times: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, unmatched: str = "default") -> DataFrame:
    """Laps per season, race, circuit and driver name (namesakes and same-named races merge)."""
    partials = per_race_driver(models.fact_lap_times(lap_times).select("race_id", "driver_id", "milliseconds"))
    return timing_by_names(partials, races, circuits, drivers, LAP_MEASURES, unmatched)


def mart_pit_stop_efficiency(pit_stops: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, unmatched: str = "default") -> DataFrame:
    """Pit stops per season, race, circuit and driver name."""
    partials = per_race_driver(models.fact_pit_stops(pit_stops).select("race_id", "driver_id", "milliseconds"))
    return timing_by_names(partials, races, circuits, drivers, PIT_MEASURES, unmatched)


def _season_rows(race_years: DataFrame, fact_results: DataFrame, unmatched: str) -> DataFrame:
    race_years = race_years.select("race_id", "year")
    facts = fact_results.select("race_id", "driver_id", "constructor_id", "points", "position_order")
    return left_join_defaults(
        race_years, facts, ["race_id"], ["driver_id", "constructor_id", "points", "position_order"], unmatched
    )


def mart_season_summary(races: DataFrame, results: DataFrame, unmatched: str = "default", approximate: bool = False) -> DataFrame:
    """Season summary from raw tables (see :func:`season_summary`)."""
    # dim_races keeps one row per current race; its circuit attributes play no part here.
    return season_summary(models.stg_races(races), models.fact_race_results(results), unmatched, approximate)


def season_summary(race_years: DataFrame, fact_results: DataFrame, unmatched: str = "default", approximate: bool = False) -> DataFrame:
    """Per season: races, distinct drivers and constructors, points, wins and podiums.

    With the default-filling join a race without results adds driver and
    constructor id 0 and a ``position_order`` of 0, which counts as a podium.
    ``approximate`` swaps the three distinct counts for HyperLogLog++
    estimates (2% relative standard deviation), which need no Expand and no
    per-year distinct sets -- the fast refresh for very large result sets.
    """
    rows = _season_rows(race_years, fact_results, unmatched)
    if approximate:
        distinct = [
            F.approx_count_distinct("race_id", 0.02).alias("races_count"),
            F.approx_count_distinct("driver_id", 0.02).alias("drivers_count"),
            F.approx_count_distinct("constructor_id", 0.02).alias("constructors_count"),
        ]
    else:
        distinct = [
            F.count_distinct("race_id").alias("races_count"),
            F.count_distinct("driver_id").alias("drivers_count"),
            F.count_distinct("constructor_id").alias("constructors_count"),
        ]
    po = F.col("position_order")
    out = rows.groupBy("year").agg(
        *distinct,
        F.sum(F.col("points").cast("double")).alias("total_points_awarded"),
        F.count_if(po == 1).alias("wins_count"),
        F.count_if(po <= 3).alias("podiums_count"),
    )
    return out.select(
        "year",
        F.col("races_count").cast("long").alias("races_count"),
        F.col("drivers_count").cast("long").alias("drivers_count"),
        F.col("constructors_count").cast("long").alias("constructors_count"),
        "total_points_awarded",
        "wins_count",
        "podiums_count",
    ).orderBy("year")


def mart_season_summary_standard(races: DataFrame, results: DataFrame) -> DataFrame:
    """Season summary with standard NULLs for races without results."""
    return mart_season_summary(races, results, unmatched="null")


# ---- the results as SQL ------------------------------------------------

MART_DRIVER_PERFORMANCE_SQL = f"""
SELECT f.driver_id, coalesce(d.driver_name, '') AS driver_name, coalesce(d.nationality, '') AS nationality,
       count(*) AS race_entries, sum(f.points) AS total_points, avg(f.points) AS avg_points_per_race,
       CAST(count(*) FILTER (WHERE f.position_order = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE f.position_order <= 3) AS BIGINT) AS podiums,
       CAST(count(*) FILTER (WHERE f.position_order <= 10) AS BIGINT) AS points_finishes,
       avg(nullif(f.position_order, 0)) AS avg_finish_position
FROM ({FACT_RACE_RESULTS_SQL}) f LEFT JOIN ({STG_DRIVERS_SQL}) d ON f.driver_id = d.driver_id
GROUP BY f.driver_id, d.driver_name, d.nationality
"""

MART_CONSTRUCTOR_PERFORMANCE_SQL = f"""
SELECT f.constructor_id, coalesce(c.constructor_name, '') AS constructor_name, coalesce(c.nationality, '') AS nationality,
       count(*) AS race_entries, sum(f.points) AS total_points, avg(f.points) AS avg_points_per_race,
       CAST(count(*) FILTER (WHERE f.position_order = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE f.position_order <= 3) AS BIGINT) AS podiums,
       CAST(count(*) FILTER (WHERE f.position_order <= 10) AS BIGINT) AS points_finishes
FROM ({FACT_RACE_RESULTS_SQL}) f LEFT JOIN ({STG_CONSTRUCTORS_SQL}) c ON f.constructor_id = c.constructor_id
GROUP BY f.constructor_id, c.constructor_name, c.nationality
"""


def _timing_sql(fact_sql: str, measures: tuple[str, str, str, str]) -> str:
    n, lo, mean, hi = measures
    return f"""
SELECT coalesce(r.year, 0) AS year, coalesce(r.race_name, '') AS race_name, coalesce(r.circuit_name, '') AS circuit_name,
       coalesce(r.country, '') AS country, coalesce(d.driver_name, '') AS driver_name,
       count(*) AS {n}, min(f.milliseconds) / 1000.0 AS {lo},
       CAST(sum(f.milliseconds) AS DOUBLE) / count(*) / 1000.0 AS {mean}, max(f.milliseconds) / 1000.0 AS {hi}
FROM ({fact_sql}) f
LEFT JOIN ({DIM_RACES_SQL}) r ON f.race_id = r.race_id
LEFT JOIN ({STG_DRIVERS_SQL}) d ON f.driver_id = d.driver_id
GROUP BY 1, 2, 3, 4, 5
"""


MART_LAP_TIME_ANALYSIS_SQL = _timing_sql(FACT_LAP_TIMES_SQL, LAP_MEASURES)
MART_PIT_STOP_EFFICIENCY_SQL = _timing_sql(FACT_PIT_STOPS_SQL, PIT_MEASURES)

MART_SEASON_SUMMARY_SQL = f"""
SELECT r.year, count(DISTINCT r.race_id) AS races_count,
       count(DISTINCT coalesce(f.driver_id, 0)) AS drivers_count,
       count(DISTINCT coalesce(f.constructor_id, 0)) AS constructors_count,
       sum(coalesce(f.points, 0)) AS total_points_awarded,
       CAST(count(*) FILTER (WHERE coalesce(f.position_order, 0) = 1) AS BIGINT) AS wins_count,
       CAST(count(*) FILTER (WHERE coalesce(f.position_order, 0) <= 3) AS BIGINT) AS podiums_count
FROM ({DIM_RACES_SQL}) r LEFT JOIN ({FACT_RACE_RESULTS_SQL}) f ON r.race_id = f.race_id
GROUP BY r.year ORDER BY r.year
"""

MART_SEASON_SUMMARY_STANDARD_SQL = f"""
SELECT r.year, count(DISTINCT r.race_id) AS races_count,
       count(DISTINCT f.driver_id) AS drivers_count,
       count(DISTINCT f.constructor_id) AS constructors_count,
       sum(f.points) AS total_points_awarded,
       CAST(count(*) FILTER (WHERE f.position_order = 1) AS BIGINT) AS wins_count,
       CAST(count(*) FILTER (WHERE f.position_order <= 3) AS BIGINT) AS podiums_count
FROM ({DIM_RACES_SQL}) r LEFT JOIN ({FACT_RACE_RESULTS_SQL}) f ON r.race_id = f.race_id
GROUP BY r.year ORDER BY r.year
"""
