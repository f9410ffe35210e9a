"""Ranked reports over the marts: leaders, season trend, wins and podiums, fastest stops and laps.

Every top-k sorts on a unique key after its measures, so ties never make the
output depend on partitioning; Catalyst plans ``orderBy(...).limit(n)`` as a
per-partition top-k followed by one small merge (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numbers import round_half_even
from pitwall.plans.marts import (
    GROUP_COLUMNS,
    MART_CONSTRUCTOR_PERFORMANCE_SQL,
    MART_DRIVER_PERFORMANCE_SQL,
    MART_LAP_TIME_ANALYSIS_SQL,
    MART_PIT_STOP_EFFICIENCY_SQL,
    MART_SEASON_SUMMARY_SQL,
)


def _check_n(n: int) -> int:
    if n < 0:
        raise ValueError("n must not be negative")
    return n


def top_drivers(driver_mart: DataFrame, n: int = 10) -> DataFrame:
    """The n drivers with most points; points rounded to 2 decimals before ranking."""
    ranked = driver_mart.withColumn("total_points", round_half_even("total_points", 2))
    return ranked.orderBy(F.col("total_points").desc(), F.col("driver_id").asc()).limit(_check_n(n)).select(
        "driver_name", "total_points", "wins", "podiums", "race_entries"
    )


def top_constructors(constructor_mart: DataFrame, n: int = 10) -> DataFrame:
    """The n constructors with most points; points rounded to 2 decimals before ranking."""
    ranked = constructor_mart.withColumn("total_points", round_half_even("total_points", 2))
    return ranked.orderBy(F.col("total_points").desc(), F.col("constructor_id").asc()).limit(_check_n(n)).select(
        "constructor_name", "total_points", "wins", "podiums", "race_entries"
    )


def season_trend(season_mart: DataFrame) -> DataFrame:
    return season_mart.select("year", "races_count", "drivers_count", "constructors_count", "total_points_awarded").orderBy("year")


def wins_podiums(driver_mart: DataFrame, n: int = 10) -> DataFrame:
    return driver_mart.orderBy(F.col("wins").desc(), F.col("podiums").desc(), F.col("driver_id").asc()).limit(
        _check_n(n)
    ).select("driver_id", "driver_name", "wins", "podiums")


def fastest_pit_stops(pit_mart: DataFrame, n: int = 10) -> DataFrame:
    return pit_mart.orderBy(F.col("avg_pit_stop_seconds").asc(), *[F.col(c).asc() for c in GROUP_COLUMNS]).limit(
        _check_n(n)
    ).select(*GROUP_COLUMNS, "pit_stops_count", "avg_pit_stop_seconds")


def best_laps(lap_mart: DataFrame, n: int = 10) -> DataFrame:
    return lap_mart.orderBy(F.col("best_lap_seconds").asc(), *[F.col(c).asc() for c in GROUP_COLUMNS]).limit(
        _check_n(n)
    ).select(*GROUP_COLUMNS, "laps_count", "best_lap_seconds")


# ---- the results as SQL (n = 10) --------------------------------------

TOP_DRIVERS_SQL = f"""
SELECT driver_name, round_even(total_points * 100, 0) / 100 AS total_points, wins, podiums, race_entries
FROM ({MART_DRIVER_PERFORMANCE_SQL}) ORDER BY 2 DESC, driver_id ASC LIMIT 10
"""
TOP_CONSTRUCTORS_SQL = f"""
SELECT constructor_name, round_even(total_points * 100, 0) / 100 AS total_points, wins, podiums, race_entries
FROM ({MART_CONSTRUCTOR_PERFORMANCE_SQL}) ORDER BY 2 DESC, constructor_id ASC LIMIT 10
"""
SEASON_TREND_SQL = f"""
SELECT year, races_count, drivers_count, constructors_count, total_points_awarded
FROM ({MART_SEASON_SUMMARY_SQL}) ORDER BY year
"""
WINS_PODIUMS_SQL = f"""
SELECT driver_id, driver_name, wins, podiums FROM ({MART_DRIVER_PERFORMANCE_SQL})
ORDER BY wins DESC, podiums DESC, driver_id ASC LIMIT 10
"""
FASTEST_PIT_STOPS_SQL = f"""
SELECT year, race_name, circuit_name, country, driver_name, pit_stops_count, avg_pit_stop_seconds
FROM ({MART_PIT_STOP_EFFICIENCY_SQL})
ORDER BY avg_pit_stop_seconds, year, race_name, circuit_name, country, driver_name LIMIT 10
"""
BEST_LAPS_SQL = f"""
SELECT year, race_name, circuit_name, country, driver_name, laps_count, best_lap_seconds
FROM ({MART_LAP_TIME_ANALYSIS_SQL})
ORDER BY best_lap_seconds, year, race_name, circuit_name, country, driver_name LIMIT 10
"""
