import random

import pytest

from pitwall import specs
from pitwall.operators.dedup import latest_version, latest_version_ranked
from pitwall.plans import marts, models, reports

from .helpers import canon, raw_table


@pytest.fixture(scope="module")
def golden(spark):
    """Edge cases: a correction, an exact duplicate, namesakes, unknown keys, position 0, races without results."""
    drivers = raw_table(spark, specs.DRIVERS, [
        dict(driver_id=1, forename="Ada", surname="Stone", nationality="British"),
        dict(driver_id=2, forename="Ben", surname="Reed", nationality="German"),
        dict(driver_id=3, forename="Ben", surname="Reed", nationality="French"),
    ])
    constructors = raw_table(spark, specs.CONSTRUCTORS, [
        dict(constructor_id=1, name="Alpha", nationality="British"),
        dict(constructor_id=2, name="Beta", nationality="Italian"),
    ])
    circuits = raw_table(spark, specs.CIRCUITS, [dict(circuit_id=1, name="North Ring", country="UK")])
    races = raw_table(spark, specs.RACES, [
        dict(race_id=1, year=2020, circuit_id=1, name="North GP"),
        dict(race_id=2, year=2020, circuit_id=9, name="Lost GP"),
        dict(race_id=3, year=2020, circuit_id=1, name="Unrun GP"),
        dict(race_id=4, year=2021, circuit_id=1, name="North GP"),
    ])
    res = [
        (1, 1, 1, 1, 2, 18.0, 0), (1, 1, 1, 1, 1, 25.0, 1), (2, 1, 2, 2, 2, 18.0, 0), (2, 1, 2, 2, 2, 18.0, 0),
        (3, 1, 3, 2, 11, 0.0, 0), (4, 2, 1, 1, 3, 7.5, 0), (5, 2, 9, 9, 0, 0.0, 0),
    ]
    results = raw_table(spark, specs.RESULTS, [
        dict(result_id=a, race_id=b, driver_id=c, constructor_id=d, position_order=e, points=f, v=v) for a, b, c, d, e, f, v in res
    ])
    laps = raw_table(spark, specs.LAP_TIMES, [
        dict(race_id=a, driver_id=b, lap=c, milliseconds=d, v=v)
        for a, b, c, d, v in [(1, 1, 1, 90000, 0), (1, 1, 1, 80000, 1), (1, 1, 2, 82000, 0), (1, 2, 1, 84000, 0),
                              (1, 3, 1, 86000, 0), (2, 9, 1, 70000, 0), (7, 1, 1, 60000, 0)]
    ])
    pits = raw_table(spark, specs.PIT_STOPS, [
        dict(race_id=a, driver_id=b, stop=c, milliseconds=d, v=v)
        for a, b, c, d, v in [(1, 1, 1, 20000, 0), (1, 1, 2, 23000, 0), (2, 2, 1, 25500, 0)]
    ])
    return dict(drivers=drivers, constructors=constructors, circuits=circuits, races=races, results=results, laps=laps, pits=pits)


def test_driver_mart(golden):
    got = marts.mart_driver_performance(golden["results"], golden["drivers"]).collect()
    assert canon(got) == canon([
        (1, "Ada Stone", "British", 2, 32.5, 16.25, 1, 2, 2, 2.0),
        (2, "Ben Reed", "German", 1, 18.0, 18.0, 0, 1, 1, 2.0),
        (3, "Ben Reed", "French", 1, 0.0, 0.0, 0, 0, 0, 11.0),
        (9, "", "", 1, 0.0, 0.0, 0, 1, 1, None),
    ])


def test_driver_mart_standard_nulls(golden):
    got = marts.mart_driver_performance(golden["results"], golden["drivers"], unmatched="null").where("driver_id = 9").first()
    assert got.driver_name is None and got.nationality is None


def test_constructor_mart(golden):
    got = marts.mart_constructor_performance(golden["results"], golden["constructors"]).collect()
    assert canon(got) == canon([
        (1, "Alpha", "British", 2, 32.5, 16.25, 1, 2, 2),
        (2, "Beta", "Italian", 2, 18.0, 9.0, 0, 1, 1),
        (9, "", "", 1, 0.0, 0.0, 0, 1, 1),
    ])


def test_lap_mart(golden):
    g = golden
    got = marts.mart_lap_time_analysis(g["laps"], g["races"], g["circuits"], g["drivers"]).collect()
    assert canon(got) == canon([
        (0, "", "", "", "Ada Stone", 1, 60.0, 60.0, 60.0),
        (2020, "Lost GP", "", "", "", 1, 70.0, 70.0, 70.0),
        (2020, "North GP", "North Ring", "UK", "Ada Stone", 2, 80.0, 81.0, 82.0),
        (2020, "North GP", "North Ring", "UK", "Ben Reed", 2, 84.0, 85.0, 86.0),
    ])


def test_pit_mart(golden):
    g = golden
    got = marts.mart_pit_stop_efficiency(g["pits"], g["races"], g["circuits"], g["drivers"]).collect()
    assert canon(got) == canon([
        (2020, "Lost GP", "", "", "Ben Reed", 1, 25.5, 25.5, 25.5),
        (2020, "North GP", "North Ring", "UK", "Ada Stone", 2, 20.0, 21.5, 23.0),
    ])


def test_season_summary_both_join_modes(golden):
    g = golden
    default = marts.mart_season_summary(g["races"], g["results"]).collect()
    assert [tuple(r) for r in default] == [(2020, 3, 5, 4, 50.5, 1, 5), (2021, 1, 1, 1, 0.0, 0, 1)]
    standard = marts.mart_season_summary_standard(g["races"], g["results"]).collect()
    assert [tuple(r) for r in standard] == [(2020, 3, 4, 3, 50.5, 1, 4), (2021, 1, 0, 0, None, 0, 0)]


def test_approximate_season_summary_close(golden):
    g = golden
    exact = {r.year: r for r in marts.mart_season_summary(g["races"], g["results"]).collect()}
    approx = marts.mart_season_summary(g["races"], g["results"], approximate=True).collect()
    for r in approx:
        e = exact[r.year]
        for c in ("races_count", "drivers_count", "constructors_count"):
            assert abs(r[c] - e[c]) <= 0.05 * e[c]
        assert (r.total_points_awarded, r.wins_count, r.podiums_count) == (e.total_points_awarded, e.wins_count, e.podiums_count)


def test_dim_races_fills_unknown_circuit(golden):
    row = models.dim_races(golden["races"], golden["circuits"]).where("race_id = 2").first()
    assert (row.circuit_name, row.location, row.country, row.lat, row.lng, row.alt) == ("", "", "", 0.0, 0.0, None)


def test_top_drivers_rounds_and_breaks_ties(golden):
    mart = marts.mart_driver_performance(golden["results"], golden["drivers"])
    got = reports.top_drivers(mart, 3).collect()
    assert [r.driver_name for r in got] == ["Ada Stone", "Ben Reed", "Ben Reed"]
    assert [r.total_points for r in got] == [32.5, 18.0, 0.0]


# ---- latest-version dedup -----------------------------------------------------


def _versions(spark):
    # Key 1: a later correction; key 2: an exact duplicate; key 3: two versions tied on loaded_at;
    # key 4: a tie broken by a NULL (nulls lowest); key 5: non-ASCII text (code point order).
    rows = [
        dict(driver_id=1, forename="Old", v=0), dict(driver_id=1, forename="New", v=5),
        dict(driver_id=2, forename="Same", v=1), dict(driver_id=2, forename="Same", v=1),
        dict(driver_id=3, forename="Anna", v=2), dict(driver_id=3, forename="Zoe", v=2),
        dict(driver_id=4, forename="A", code=None, v=3), dict(driver_id=4, forename="A", code="X", v=3),
        dict(driver_id=5, forename="Zed", v=4), dict(driver_id=5, forename="Émile", v=4),
    ]
    return raw_table(spark, specs.DRIVERS, rows)


def test_latest_version_rules(spark):
    got = {r.driver_id: r for r in latest_version(_versions(spark), ["driver_id"]).collect()}
    assert got[1].forename == "New"
    assert got[2].forename == "Same"
    assert got[3].forename == "Zoe"
    assert got[4].code == "X"
    assert got[5].forename == "Émile"
    assert len(got) == 5


def test_latest_version_is_idempotent_and_order_free(spark):
    df = _versions(spark)
    once = canon(latest_version(df, ["driver_id"]).collect())
    assert canon(latest_version(latest_version(df, ["driver_id"]), ["driver_id"]).collect()) == once
    rows = df.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, df.schema).repartition(3)
    assert canon(latest_version(shuffled, ["driver_id"]).collect()) == once
    assert canon(latest_version_ranked(df, ["driver_id"]).collect()) == once


def test_staging_renames(golden):
    row = models.stg_drivers(golden["drivers"]).where("driver_id = 1").first()
    assert row.driver_name == "Ada Stone"
    assert "circuit_name" in models.stg_circuits(golden["circuits"]).columns
    secs = models.stg_lap_times(golden["laps"]).where("race_id = 1 AND driver_id = 1 AND lap = 1").first()
    assert secs.lap_seconds == 80.0 and secs.milliseconds == 80000
