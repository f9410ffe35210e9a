"""Staging models, dimensions and facts.

Staging models are the latest version of each raw row (see
:mod:`pitwall.operators.dedup`) with display renames; dimensions and facts
are projections of staging, and ``dim_races`` attaches each race's circuit
through the default-filling left join.  Everything is lazy: composing these
functions yields one Catalyst plan per query, with one shuffle per
deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.operators.dedup import latest_version
from pitwall.operators.joins import left_join_defaults
from pitwall.plans.sqltext import latest_rows_sql


def current(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Latest version per business key of a raw table."""
    return latest_version(raw, spec.key, spec.version)


# ---- staging -------------------------------------------------------------


def stg_drivers(drivers: DataFrame) -> DataFrame:
    d = current(drivers, specs.DRIVERS)
    name = F.concat(F.col("forename"), F.lit(" "), F.col("surname")).alias("driver_name")
    return d.select(
        "driver_id", "driver_ref", "number", "code", "forename", "surname", name, "dob", "nationality", "url", "loaded_at"
    )


def stg_constructors(constructors: DataFrame) -> DataFrame:
    d = current(constructors, specs.CONSTRUCTORS)
    return d.select(
        "constructor_id", "constructor_ref", F.col("name").alias("constructor_name"), "nationality", "url", "loaded_at"
    )


def stg_circuits(circuits: DataFrame) -> DataFrame:
    d = current(circuits, specs.CIRCUITS)
    return d.select(
        "circuit_id", "circuit_ref", F.col("name").alias("circuit_name"), "location", "country", "lat", "lng", "alt", "url", "loaded_at"
    )


def stg_races(races: DataFrame) -> DataFrame:
    d = current(races, specs.RACES)
    return d.select(
        "race_id", "year", "round", "circuit_id", F.col("name").alias("race_name"), "race_date", "race_time", "url", "loaded_at"
    )


def stg_results(results: DataFrame) -> DataFrame:
    return current(results, specs.RESULTS).select(*specs.RESULTS.names)


def stg_lap_times(lap_times: DataFrame) -> DataFrame:
    d = current(lap_times, specs.LAP_TIMES)
    return d.select(
        "race_id", "driver_id", "lap", "position", "lap_time", "milliseconds",
        (F.col("milliseconds") / F.lit(1000.0)).alias("lap_seconds"), "loaded_at",
    )


def stg_pit_stops(pit_stops: DataFrame) -> DataFrame:
    d = current(pit_stops, specs.PIT_STOPS)
    return d.select(
        "race_id", "driver_id", "stop", "lap", "pit_time", "duration", "milliseconds",
        (F.col("milliseconds") / F.lit(1000.0)).alias("pit_stop_seconds"), "loaded_at",
    )


def stg_qualifying(qualifying: DataFrame) -> DataFrame:
    return current(qualifying, specs.QUALIFYING).select(*specs.QUALIFYING.names)


# ---- dimensions and facts ------------------------------------------------
# Each ``*_of`` function builds the model from its staging model(s), so a build
# can materialise staging once and derive the rest from it.


def dim_drivers_of(stg: DataFrame) -> DataFrame:
    return stg.select(
        "driver_id", "driver_ref", "driver_name", "forename", "surname", "number", "code", "dob", "nationality", "url"
    )


def dim_constructors_of(stg: DataFrame) -> DataFrame:
    return stg.select("constructor_id", "constructor_ref", "constructor_name", "nationality", "url")


# Circuit columns attached to races, and which of them are NOT NULL (filled on a miss).
CIRCUIT_ATTRS = ("circuit_name", "location", "country", "lat", "lng", "alt")
CIRCUIT_NOT_NULL = ("circuit_name", "location", "country", "lat", "lng")


def dim_races_of(stg_races_df: DataFrame, stg_circuits_df: DataFrame, unmatched: str = "default") -> DataFrame:
    r = stg_races_df.select("race_id", "year", "round", "race_name", "race_date", "race_time", "circuit_id")
    c = stg_circuits_df.select("circuit_id", *CIRCUIT_ATTRS)
    out = left_join_defaults(r, c, ["circuit_id"], CIRCUIT_NOT_NULL, unmatched)
    return out.select("race_id", "year", "round", "race_name", "race_date", "race_time", "circuit_id", *CIRCUIT_ATTRS)


def fact_race_results_of(stg: DataFrame) -> DataFrame:
    return stg.select(
        "result_id", "race_id", "driver_id", "constructor_id", "grid", "position", "position_text", "position_order",
        "points", "laps", "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed", "status_id",
    )


def fact_lap_times_of(stg: DataFrame) -> DataFrame:
    return stg.drop("loaded_at")


def fact_pit_stops_of(stg: DataFrame) -> DataFrame:
    return stg.drop("loaded_at")


def dim_drivers(drivers: DataFrame) -> DataFrame:
    return dim_drivers_of(stg_drivers(drivers))


def dim_constructors(constructors: DataFrame) -> DataFrame:
    return dim_constructors_of(stg_constructors(constructors))


def dim_races(races: DataFrame, circuits: DataFrame, unmatched: str = "default") -> DataFrame:
    return dim_races_of(stg_races(races), stg_circuits(circuits), unmatched)


def fact_race_results(results: DataFrame) -> DataFrame:
    return fact_race_results_of(stg_results(results))


def fact_lap_times(lap_times: DataFrame) -> DataFrame:
    return fact_lap_times_of(stg_lap_times(lap_times))


def fact_pit_stops(pit_stops: DataFrame) -> DataFrame:
    return fact_pit_stops_of(stg_pit_stops(pit_stops))


# ---- the results as SQL ------------------------------------------------

#: Staging models over the latest rows of their raw table.
STAGING_SQL = {
    "drivers": """
SELECT driver_id, driver_ref, number, code, forename, surname, forename || ' ' || surname AS driver_name,
       dob, nationality, url, loaded_at
FROM {rows}
""",
    "constructors": "SELECT constructor_id, constructor_ref, name AS constructor_name, nationality, url, loaded_at FROM {rows}",
    "circuits": "SELECT circuit_id, circuit_ref, name AS circuit_name, location, country, lat, lng, alt, url, loaded_at FROM {rows}",
    "races": "SELECT race_id, year, round, circuit_id, name AS race_name, race_date, race_time, url, loaded_at FROM {rows}",
    "results": "SELECT * FROM {rows}",
    "lap_times": """
SELECT race_id, driver_id, lap, position, lap_time, milliseconds, milliseconds / CAST(1000 AS DOUBLE) AS lap_seconds, loaded_at
FROM {rows}
""",
    "pit_stops": """
SELECT race_id, driver_id, stop, lap, pit_time, duration, milliseconds, milliseconds / CAST(1000 AS DOUBLE) AS pit_stop_seconds,
       loaded_at
FROM {rows}
""",
    "qualifying": "SELECT * FROM {rows}",
}


def staging_sql(table: str, source: str | None = None) -> str:
    """The staging model of a raw table, which may go by another name."""
    return STAGING_SQL[table].format(rows=latest_rows_sql(specs.RAW_TABLES[table], source))


#: Dimensions and facts over their staging models.
FROM_STAGING_SQL = {
    "dim_drivers": """
SELECT driver_id, driver_ref, driver_name, forename, surname, number, code, dob, nationality, url FROM {stg_drivers}
""",
    "dim_constructors": "SELECT constructor_id, constructor_ref, constructor_name, nationality, url FROM {stg_constructors}",
    "dim_races": """
SELECT r.race_id, r.year, r.round, r.race_name, r.race_date, r.race_time, r.circuit_id,
       coalesce(c.circuit_name, '') AS circuit_name, coalesce(c.location, '') AS location,
       coalesce(c.country, '') AS country, coalesce(c.lat, 0.0) AS lat, coalesce(c.lng, 0.0) AS lng, c.alt
FROM {stg_races} r LEFT JOIN {stg_circuits} c ON r.circuit_id = c.circuit_id
""",
    "fact_race_results": """
SELECT result_id, race_id, driver_id, constructor_id, grid, position, position_text, position_order, points, laps,
       milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, status_id
FROM {stg_results}
""",
    "fact_lap_times": "SELECT race_id, driver_id, lap, position, lap_time, milliseconds, lap_seconds FROM {stg_lap_times}",
    "fact_pit_stops": "SELECT race_id, driver_id, stop, lap, pit_time, duration, milliseconds, pit_stop_seconds FROM {stg_pit_stops}",
}


def from_raw_sql(model: str) -> str:
    """A dimension or fact over the raw tables."""
    return FROM_STAGING_SQL[model].format(**{f"stg_{name}": f"({staging_sql(name)})" for name in STAGING_SQL})


STG_DRIVERS_SQL = staging_sql("drivers")
STG_CONSTRUCTORS_SQL = staging_sql("constructors")
STG_CIRCUITS_SQL = staging_sql("circuits")
STG_RACES_SQL = staging_sql("races")
STG_RESULTS_SQL = staging_sql("results")
STG_LAP_TIMES_SQL = staging_sql("lap_times")
STG_PIT_STOPS_SQL = staging_sql("pit_stops")
STG_QUALIFYING_SQL = staging_sql("qualifying")
DIM_DRIVERS_SQL = from_raw_sql("dim_drivers")
DIM_CONSTRUCTORS_SQL = from_raw_sql("dim_constructors")
DIM_RACES_SQL = from_raw_sql("dim_races")
FACT_RACE_RESULTS_SQL = from_raw_sql("fact_race_results")
FACT_LAP_TIMES_SQL = from_raw_sql("fact_lap_times")
FACT_PIT_STOPS_SQL = from_raw_sql("fact_pit_stops")
