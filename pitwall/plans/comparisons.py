"""Comparisons that the marts can't make: drivers of all seasons on one scale, teammates, and the stints of a race."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.operators.dedup import latest_version
from pitwall.plans.sqltext import latest_rows_sql

MEAN_RATING = 1500.0
#: A lead of this many points means odds of ten to one.
SCALE = 400.0


def driver_ratings(results: DataFrame) -> DataFrame:
    """Rating of every driver from who finished ahead of whom, with the number of duels behind it.

    The chance of a duel depends on the difference of two ratings only, so the ratings are the
    coefficients of a logistic regression without intercept: +1 for one driver, -1 for the
    other.  A penalty on the distance from the mean rating keeps drivers comparable who won or
    lost every duel, or never met.  Races pair their own field; the regression sees each pair of
    drivers once for either outcome, and holds one number for each driver.
    """
    placed = latest_version(results, specs.RESULTS.key).where("position_order >= 1").select("race_id", "driver_id", "position_order")
    ahead = placed.toDF("race_id", "winner", "place")
    behind = placed.toDF("race_id", "loser", "later_place")
    met = ahead.join(behind, "race_id").where("place < later_place AND winner <> loser").groupBy("winner", "loser").agg(F.count("*").alias("times")).checkpoint()

    won = met.select(F.col("winner").alias("driver_id"), "times", F.col("times").alias("won"))
    lost = met.select(F.col("loser").alias("driver_id"), "times", F.lit(0).alias("won"))
    none = placed.select("driver_id", F.lit(0).alias("times"), F.lit(0).alias("won"))
    counts = won.union(lost).union(none).groupBy("driver_id").agg(F.sum("times").alias("duels"), F.sum("won").alias("duels_won"))
    # One row for each driver, like the coefficients.
    drivers = counts.withColumn("at", F.row_number().over(Window.orderBy("driver_id")) - 1).checkpoint()
    strengths = results.sparkSession.createDataFrame(list(enumerate(fit_duels(met, drivers))), "at int, strength double")
    rating = MEAN_RATING + F.col("strength") * (SCALE / math.log(10))
    return drivers.join(strengths, "at").select("driver_id", rating.alias("rating"), "duels", "duels_won")


def fit_duels(met: DataFrame, drivers: DataFrame) -> list[float]:
    """Natural log-odds of every driver, in the order of ``at``, against one of mean rating."""
    size, total = drivers.agg(F.count("*"), F.sum("duels_won")).first()
    if not total:
        return [0.0] * size
    of = drivers.select("driver_id", "at")
    pairs = met.join(of.toDF("winner", "w"), "winner").join(of.toDF("loser", "l"), "loser")
    difference = F.udf(lambda plus, minus: SparseVector(size, {plus: 1.0, minus: -1.0}), VectorUDT())

    def told(first: str, second: str, label: float) -> DataFrame:
        return pairs.select(difference(first, second).alias("features"), F.lit(label).alias("label"), F.col("times").cast("double").alias("weight"))

    # Told from both sides, so that no driver's column is constant.  The regression takes the mean
    # loss and half the squared coefficients, hence the factor.
    penalty = 2 / (total * math.log(10) ** 2)
    regression = LogisticRegression(fitIntercept=False, standardization=False, regParam=penalty, weightCol="weight", tol=1e-12, maxIter=1000)
    return regression.fit(told("w", "l", 1.0).union(told("l", "w", 0.0))).coefficients.toArray().tolist()


def teammate_comparison(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Who of two teammates was ahead in qualifying and in the race, and who scored more, season by season.

    A driver with several entries for a constructor in a race counts with the best of them.
    """
    entry = ["race_id", "constructor_id", "driver_id"]

    def best(position: str) -> Column:
        return F.min(F.when(F.col(position) >= 1, F.col(position)))

    raced = latest_version(results, specs.RESULTS.key).groupBy(*entry).agg(
        best("position_order").alias("place"), F.sum(F.col("points").cast("double")).alias("points")
    )
    qualified = latest_version(qualifying, specs.QUALIFYING.key).groupBy(*entry).agg(best("position").alias("start"))
    years = latest_version(races, specs.RACES.key).select("race_id", "year")
    entries = raced.join(qualified, entry, "left").join(years, "race_id")
    mate = entries.select("race_id", "constructor_id", *[F.col(c).alias(f"mate_{c}") for c in ("driver_id", "place", "start", "points")])
    pairs = entries.join(mate, ["race_id", "constructor_id"]).where("driver_id < mate_driver_id")
    return pairs.groupBy("year", "constructor_id", "driver_id", F.col("mate_driver_id").alias("teammate_id")).agg(
        F.count("*").alias("races"),
        F.count_if(F.expr("place < mate_place")).alias("race_ahead"),
        F.count_if(F.expr("place > mate_place")).alias("race_behind"),
        F.count_if(F.expr("start < mate_start")).alias("qualifying_ahead"),
        F.count_if(F.expr("start > mate_start")).alias("qualifying_behind"),
        F.sum("points").alias("points"),
        F.sum("mate_points").alias("teammate_points"),
    )


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length, best and median lap of every stint, and the pace at its start and end on a straight line through its laps.

    The lap on which a driver stops is the last of its stint.
    """
    laps = latest_version(lap_times, specs.LAP_TIMES.key).select("race_id", "driver_id", "lap", (F.col("milliseconds") / 1000).alias("seconds"), F.lit(0).alias("stops"))
    stops = latest_version(pit_stops, specs.PIT_STOPS.key).select("race_id", "driver_id", "lap").distinct()
    both = laps.unionByName(stops.withColumn("stops", F.lit(1)), allowMissingColumns=True).withColumn("is_lap", F.col("stops") == 0)
    before = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    numbered = both.withColumn("stint", 1 + F.coalesce(F.sum("stops").over(before), F.lit(0))).where("is_lap")
    stints = numbered.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.min("seconds").alias("best_seconds"),
        F.median("seconds").alias("median_seconds"),
        F.avg("seconds").alias("mean"),
        F.avg("lap").alias("middle"),
        F.coalesce(F.regr_slope("seconds", "lap"), F.lit(0.0)).alias("slope"),
    )

    def line(lap: str) -> Column:
        return F.col("mean") + F.col("slope") * (F.col(lap) - F.col("middle"))

    return stints.select(
        "race_id", "driver_id", "stint", "first_lap", "last_lap", "laps", "best_seconds", "median_seconds",
        line("first_lap").alias("start_seconds"), line("last_lap").alias("end_seconds"),
    )


# ---- the results as SQL ------------------------------------------------

TEAMMATE_COMPARISON_SQL = f"""
WITH entries AS (
  SELECT year, race_id, constructor_id, driver_id, points,
         (SELECT min(position_order) FILTER (WHERE position_order > 0) FROM {latest_rows_sql(specs.RESULTS)} o
          WHERE o.race_id = r.race_id AND o.constructor_id = r.constructor_id AND o.driver_id = r.driver_id) AS place,
         (SELECT min(position) FILTER (WHERE position > 0) FROM {latest_rows_sql(specs.QUALIFYING)} q
          WHERE q.race_id = r.race_id AND q.constructor_id = r.constructor_id AND q.driver_id = r.driver_id) AS start
  FROM {latest_rows_sql(specs.RESULTS)} r JOIN (SELECT race_id, year FROM {latest_rows_sql(specs.RACES)}) USING (race_id)),
drivers AS (
  SELECT year, race_id, constructor_id, driver_id, place, start, sum(CAST(points AS DOUBLE)) AS points FROM entries GROUP BY ALL)
SELECT a.year, a.constructor_id, a.driver_id, b.driver_id AS teammate_id, count(*) AS races,
       count(*) FILTER (WHERE a.place < b.place) AS race_ahead, count(*) FILTER (WHERE a.place > b.place) AS race_behind,
       count(*) FILTER (WHERE a.start < b.start) AS qualifying_ahead, count(*) FILTER (WHERE a.start > b.start) AS qualifying_behind,
       sum(a.points) AS points, sum(b.points) AS teammate_points
FROM drivers a JOIN drivers b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY 1, 2, 3, 4
"""

STINT_PACE_SQL = f"""
WITH stops AS {latest_rows_sql(specs.PIT_STOPS)},
laps AS (
  SELECT race_id, driver_id, lap, milliseconds / 1000 AS seconds,
         1 + (SELECT count(DISTINCT s.lap) FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS stint
  FROM {latest_rows_sql(specs.LAP_TIMES)} l)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(seconds) AS best_seconds, median(seconds) AS median_seconds,
       CASE WHEN count(*) = 1 THEN min(seconds) ELSE regr_intercept(seconds, lap) + regr_slope(seconds, lap) * min(lap) END AS start_seconds,
       CASE WHEN count(*) = 1 THEN min(seconds) ELSE regr_intercept(seconds, lap) + regr_slope(seconds, lap) * max(lap) END AS end_seconds
FROM laps GROUP BY 1, 2, 3
"""
