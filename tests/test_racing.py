"""Standings, lap charts and run reports on small made-up tables with results worked out by hand."""

import datetime as dt

from pitwall import specs
from pitwall.plans import racing, runlog

from .helpers import BASE, raw_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_standings_carry_totals_over_missed_rounds_and_share_places(spark):
    races = raw_table(spark, specs.RACES, [dict(race_id=i, year=2000, round=i) for i in (1, 2, 3)])
    results = raw_table(spark, specs.RESULTS, [
        dict(result_id=1, race_id=1, driver_id=7, points=10.0, position_order=1),
        dict(result_id=2, race_id=2, driver_id=8, points=6.0, position_order=1, v=0),
        dict(result_id=2, race_id=2, driver_id=8, points=10.0, position_order=1, v=1),  # a correction
        dict(result_id=3, race_id=3, driver_id=7, points=0.5, position_order=2),
        dict(result_id=4, race_id=99, driver_id=7, points=10.0, position_order=1),  # a race that is not known
    ])
    assert _rows(racing.driver_standings(results, races)) == [
        (2000, 1, 7, 1, 10.0, 1),
        (2000, 2, 7, 1, 10.0, 1), (2000, 2, 8, 1, 10.0, 1),
        (2000, 3, 7, 1, 10.5, 1), (2000, 3, 8, 2, 10.0, 1),
    ]


def test_lap_chart_stops_at_a_missing_lap(spark):
    laps = raw_table(spark, specs.LAP_TIMES, [
        dict(race_id=1, driver_id=d, lap=lap, milliseconds=ms)
        for d, lap, ms in [(1, 1, 100), (1, 2, 100), (2, 1, 90), (2, 2, 110), (3, 0, 5), (3, 1, 95), (3, 3, 95)]
    ])
    assert _rows(racing.race_lap_chart(laps)) == [
        (1, 1, 1, 100, 10, 3), (1, 1, 2, 200, 0, 1),
        (1, 2, 1, 90, 0, 1), (1, 2, 2, 200, 0, 1),
        (1, 3, 0, None, None, None), (1, 3, 1, 95, 5, 2), (1, 3, 3, None, None, None),
    ]


def test_run_history_takes_the_last_outcome(spark):
    def at(s):
        return BASE + dt.timedelta(seconds=s)

    status = spark.createDataFrame(
        [
            (at(0), "load_static", "started", "a"),
            (at(1.5009), "load_static", "failed", "run_id=a; error=no; error=such file"),
            (at(1.5009), "load_static", "finished", "a"),
            (at(3), "load_static", "started", "b"),
            (at(4), "replay_loader", "failed", "run_id=a"),
        ],
        "status_time timestamp, component string, status string, details string",
    )
    got = {(r.component, r.run_id): (r.outcome, r.duration_ms, r.error) for r in runlog.run_history(status).collect()}
    assert got == {
        ("load_static", "a"): ("failed", 1500, "no; error=such file"),
        ("load_static", "b"): (None, None, None),
        ("replay_loader", "a"): ("failed", None, None),
    }


def test_topic_lag_counts_a_landing_once(spark):
    records = spark.createDataFrame([("t", 0, i, BASE + dt.timedelta(seconds=i)) for i in range(3)] + [("t", 1, 0, BASE)],
                                    "topic string, partition int, offset long, timestamp timestamp")
    landed = spark.createDataFrame([("t", 0, 0), ("t", 0, 0), ("t", 0, 2), ("t", 1, 0), ("old", 0, 1)],
                                   "topic string, partition int, offset long")
    got = {r.partition: (r.published, r.landed, r.lag, r.waiting_since is None) for r in runlog.topic_lag(records, landed).collect()}
    assert got == {0: (3, 2, 1, False), 1: (1, 1, 0, True)}


def test_topic_lag_holds_landed_records_in_blocks(spark):
    # Made-up offsets around the ends of blocks of 64; every third one hasn't landed.
    offsets = [0, 1, 62, 63, 64, 65, 127, 128, 2**40 - 1, 2**40]
    at = [BASE + dt.timedelta(seconds=100 - i) for i in range(len(offsets))]
    records = spark.createDataFrame([("t", 0, o, t) for o, t in zip(offsets, at, strict=True)], "topic string, partition int, offset long, timestamp timestamp")
    landed = spark.createDataFrame([("t", 0, o) for i, o in enumerate(offsets) if i % 3] * 2 + [("t", 0, 2), ("t", 1, 0)], "topic string, partition int, offset long")
    lag = runlog.topic_lag(records, landed)
    assert [tuple(r)[2:5] for r in lag.collect()] == [(10, 6, 4)]
    assert lag.select((lag.waiting_since == at[9]).alias("last")).first().last
    plan = lag._jdf.queryExecution().executedPlan().toString()
    assert "bit_or" in plan and "Sort" not in plan
