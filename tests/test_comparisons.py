"""Ratings, teammates, stints, corrections, unknown keys and outages on small made-up tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from pitwall import specs
from pitwall.plans import changes, comparisons, runlog

from .helpers import BASE, raw_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plain_ratings(races):
    """Newton's method on the duels, told one by one."""
    drivers = sorted({d for race in races for d, _ in race})
    at = {d: i for i, d in enumerate(drivers)}
    duels = [(at[a], at[b]) for race in races for a, p in race for b, q in race if 0 < p < q and a != b]
    x, k = np.zeros(len(drivers)), math.log(10)
    for _ in range(50):
        slope, bend = -2 * x / k**2, np.diag(np.full(len(x), -2 / k**2))
        for a, b in duels:
            lost = 1 / (1 + math.exp(x[a] - x[b]))
            slope[a] += lost
            slope[b] -= lost
            w = lost * (1 - lost)
            bend[[a, b], [a, b]] -= w
            bend[[a, b], [b, a]] += w
        x -= np.linalg.solve(bend, slope)
    return {d: (1500 + 400 / k * x[i], sum(i in duel for duel in duels), sum(i == a for a, _ in duels)) for d, i in at.items()}


def results_of(spark, races):
    rows = [dict(race_id=r, driver_id=d, position_order=p) for r, race in enumerate(races) for d, p in race]
    return raw_table(spark, specs.RESULTS, [dict(row, result_id=i) for i, row in enumerate(rows)])


def test_ratings_match_newtons_method(spark):
    rng = random.Random(3)
    races = [[(d, i + 1) for i, d in enumerate(sorted(rng.sample(range(12), 6), key=lambda d: d + rng.gauss(0, 4)))] for _ in range(30)]
    races += [[(50, 1), (51, 2), (50, 3), (52, 2)], [(60, 1)]]  # drivers that meet none of the others, and one alone
    for case in (races, [[(1, 1), (2, 2)]], [[(1, 1)]]):
        got = {r.driver_id: r for r in comparisons.driver_ratings(results_of(spark, case)).collect()}
        want = plain_ratings(case)
        assert got.keys() == want.keys()
        for d, (rating, duels, won) in want.items():
            assert got[d].rating == pytest.approx(rating, abs=0.05) and (got[d].duels, got[d].duels_won) == (duels, won)


def test_ratings_leave_out_unplaced_results_and_old_versions(spark):
    results = raw_table(spark, specs.RESULTS, [
        dict(result_id=1, race_id=1, driver_id=1, position_order=1, v=0),
        dict(result_id=1, race_id=1, driver_id=1, position_order=3, v=1),
        dict(result_id=2, race_id=1, driver_id=2, position_order=2),
        dict(result_id=3, race_id=1, driver_id=3, position_order=0),
    ])
    got = {r.driver_id: r.duels_won for r in comparisons.driver_ratings(results).collect()}
    assert got == {1: 0, 2: 1}
    assert comparisons.driver_ratings(results.limit(0)).count() == 0


def test_teammates_count_with_their_best_entry(spark):
    races = raw_table(spark, specs.RACES, [dict(race_id=i, year=2000) for i in (1, 2)])
    entry = lambda i, race, driver, team, place, points: dict(result_id=i, race_id=race, driver_id=driver, constructor_id=team, position_order=place, points=points)
    results = raw_table(spark, specs.RESULTS, [
        entry(1, 1, 7, 5, 9, 1.0), entry(2, 1, 7, 5, 2, 6.0), entry(3, 1, 8, 5, 4, 3.0),
        entry(4, 2, 7, 5, 0, 0.0), entry(5, 2, 8, 5, 1, 10.0), entry(6, 2, 9, 6, 2, 8.0),
        entry(7, 99, 7, 5, 1, 10.0), entry(8, 99, 8, 5, 2, 6.0),  # a race that is not known
    ])
    start = lambda i, race, driver, team, place: dict(qualify_id=i, race_id=race, driver_id=driver, constructor_id=team, position=place)
    qualifying = raw_table(spark, specs.QUALIFYING, [start(1, 1, 7, 5, 3), start(2, 1, 8, 5, 1), start(3, 2, 7, 6, 1), start(4, 2, 8, 5, 2)])
    assert _rows(comparisons.teammate_comparison(results, qualifying, races)) == [(2000, 5, 7, 8, 2, 1, 0, 0, 1, 7.0, 13.0)]


def test_stints_end_with_the_lap_of_the_stop(spark):
    laps = raw_table(spark, specs.LAP_TIMES, [dict(race_id=1, driver_id=1, lap=lap, milliseconds=ms) for lap, ms in [(1, 90000), (2, 92000), (3, 94000), (5, 80000)]])
    stops = raw_table(spark, specs.PIT_STOPS, [dict(race_id=1, driver_id=1, stop=i, lap=lap) for i, lap in enumerate((3, 3, 4, 9))])
    assert _rows(comparisons.stint_pace(laps, stops)) == [
        (1, 1, 1, 1, 3, 3, 90.0, 92.0, pytest.approx(90.0), pytest.approx(94.0)),
        (1, 1, 3, 5, 5, 1, 80.0, 80.0, 80.0, 80.0),
    ]


def test_corrections_name_the_changed_columns(spark):
    version = lambda v, points, grid: dict(result_id=1, points=points, grid=grid, v=v)
    results = raw_table(spark, specs.RESULTS, [version(0, 1.0, 1), version(1, 2.0, 1), version(1, 2.0, 1), version(2, 2.0, 1), version(3, 1.0, 4), dict(result_id=2)])
    got = [(r.correction, r.corrected_at, r.changed_columns, r.points_before, r.points_after) for r in changes.result_corrections(results).orderBy("correction").collect()]
    at = lambda s: (BASE + dt.timedelta(seconds=s)).astimezone().replace(tzinfo=None)
    assert got == [(1, at(1), ["points"], 1.0, 2.0), (2, at(3), ["grid", "points"], 2.0, 1.0)]


def test_unknown_keys_of_current_rows_only(spark):
    tables = {name: raw_table(spark, s, []) for name, s in specs.RAW_TABLES.items()}
    tables["drivers"] = raw_table(spark, specs.DRIVERS, [dict(driver_id=1)])
    tables["lap_times"] = raw_table(spark, specs.LAP_TIMES, [dict(race_id=4, driver_id=d, lap=lap) for d, lap in ((1, 1), (1, 1), (2, 1), (2, 2))])
    tables["races"] = raw_table(spark, specs.RACES, [dict(race_id=4, circuit_id=8, v=0), dict(race_id=4, circuit_id=9, v=1)])
    assert [r[:4] for r in _rows(changes.unknown_keys(tables))] == [("lap_times", "driver_id", 2, 2), ("races", "circuit_id", 9, 1)]


def test_outages_run_over_midnight(spark):
    def batch(i, hour, status, table="results"):
        at = BASE + dt.timedelta(hours=hour)
        return (f"b{i}", table, at, at + dt.timedelta(minutes=1), status, f"error {i}" if status == "failed" else "")

    rows = [batch(1, 1, "failed"), batch(2, 5, "success"), batch(3, 23, "failed"), batch(3, 23, "failed"), batch(4, 24, "running"), batch(5, 49, "failed"), batch(6, 50, "success"), batch(7, 51, "success")]
    rows += [batch(8, 2, "failed", "races"), batch(9, 2, "failed", "races")]
    df = spark.createDataFrame(rows, "batch_id string, target_table string, started_at timestamp, finished_at timestamp, status string, error_message string")
    got = {(r.target_table, r.first_batch_id): (r.failed_batches, r.last_error, r.recovered_at and r.recovered_at.minute) for r in runlog.load_outages(df).collect()}
    assert got == {("results", "b1"): (1, "error 1", 1), ("results", "b3"): (2, "error 5", 1), ("races", "b8"): (2, "error 9", None)}
