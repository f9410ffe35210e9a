"""Race-by-race reports: championship standings after every round and the lap chart of every race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.functions.numbers import round_half_even
from pitwall.operators.dedup import latest_version
from pitwall.plans.sqltext import latest_rows_sql


def driver_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points so far, wins and position of every driver after every round of a season.

    A driver appears from the first round with a result of theirs on, also in rounds they
    missed.  Each total is repeated for the rounds up to the driver's next result, taken from
    the season's list of rounds, so no driver is paired with a round before their first.
    """
    result = latest_version(results, specs.RESULTS.key).select("race_id", "driver_id", "points", "position_order")
    race = latest_version(races, specs.RACES.key).select("race_id", "year", "round")
    scored = (
        result.join(race, "race_id")
        .groupBy("year", "round", "driver_id")
        .agg(F.sum(F.col("points").cast("double")).alias("points"), F.count_if(F.col("position_order") == 1).alias("wins"))
    )
    season = Window.partitionBy("year", "driver_id").orderBy("round")
    so_far = season.rowsBetween(Window.unboundedPreceding, 0)
    totals = scored.select(
        "year", "round", "driver_id",
        round_half_even(F.sum("points").over(so_far), 2).alias("points"),
        F.sum("wins").over(so_far).alias("wins"),
        F.lead("round").over(season).alias("next_round"),
    )
    rounds = scored.groupBy("year").agg(F.collect_set("round").alias("rounds"))
    lasting = F.filter("rounds", lambda r: (r >= F.col("round")) & (F.col("next_round").isNull() | (r < F.col("next_round"))))
    table = totals.join(rounds, "year").select("year", F.explode(lasting).alias("round"), "driver_id", "points", "wins")
    place = F.rank().over(Window.partitionBy("year", "round").orderBy(F.col("points").desc()))
    return table.select("year", "round", "driver_id", place.cast("long").alias("position"), "points", "wins")


def race_lap_chart(lap_times: DataFrame) -> DataFrame:
    """Elapsed time, gap to the leader and running order of every driver at the end of each lap.

    The elapsed time is unknown from the first missing lap on.
    """
    laps = latest_version(lap_times, specs.LAP_TIMES.key).select("race_id", "driver_id", "lap", "milliseconds")
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    real = F.col("lap") >= 1
    complete = real & (F.count_if(real).over(so_far) == F.col("lap"))
    timed = laps.select(
        "race_id", "driver_id", "lap", F.when(complete, F.sum(F.when(real, F.col("milliseconds"))).over(so_far)).alias("elapsed_ms")
    )
    # Drivers without an elapsed time come last, so they change no other driver's place.
    field = Window.partitionBy("race_id", "lap").orderBy(F.col("elapsed_ms").asc_nulls_last())
    known = F.col("elapsed_ms").isNotNull()
    return timed.select(
        "race_id", "driver_id", "lap", "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(field)).alias("gap_ms"),
        F.when(known, F.rank().over(field)).cast("long").alias("running_order"),
    )


# ---- the results as SQL ------------------------------------------------

DRIVER_STANDINGS_SQL = f"""
WITH scored AS (
  SELECT year, round, driver_id, points, position_order
  FROM {latest_rows_sql(specs.RESULTS)} JOIN (SELECT race_id, year, round FROM {latest_rows_sql(specs.RACES)}) USING (race_id)),
standing AS (
  SELECT r.year, r.round, s.driver_id, round_even(sum(CAST(s.points AS DOUBLE)), 2) AS points,
         count(*) FILTER (WHERE s.position_order = 1) AS wins
  FROM (SELECT DISTINCT year, round FROM scored) r JOIN scored s ON s.year = r.year AND s.round <= r.round
  GROUP BY ALL)
SELECT year, round, driver_id, rank() OVER (PARTITION BY year, round ORDER BY points DESC) AS position, points, wins FROM standing
"""

RACE_LAP_CHART_SQL = f"""
WITH laps AS {latest_rows_sql(specs.LAP_TIMES)},
timed AS (
  SELECT race_id, driver_id, lap,
         (SELECT CASE WHEN count(*) = l.lap THEN CAST(sum(e.milliseconds) AS BIGINT) END
          FROM laps e WHERE e.race_id = l.race_id AND e.driver_id = l.driver_id AND e.lap BETWEEN 1 AND l.lap) AS elapsed_ms
  FROM laps l)
SELECT race_id, driver_id, lap, elapsed_ms, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms,
       CASE WHEN elapsed_ms IS NOT NULL THEN rank() OVER (PARTITION BY race_id, lap ORDER BY elapsed_ms NULLS LAST) END AS running_order
FROM timed
"""
