import csv
import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.functions.ids import EVENT_NAMESPACE
from pitwall.operators.batches import number_in_order, number_lines
from pitwall.operators import csvtext
from pitwall.operators.dedup import latest_version
from pitwall.operators.csvtext import conform_lines, split_fields
from pitwall.plans import loading
from pitwall.plans.audit import AuditLog
from pitwall.sources.csvfiles import csv_lines
from pitwall.sources.tables import read_table

FIXED = dt.datetime(2026, 7, 21, 12, 0, tzinfo=dt.timezone.utc)


def fixed_clock():
    return FIXED


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_split_fields_matches_csv_module(spark):
    odd = ['a,b,c', '"x,y",z', '"he said ""hi""",2', ',,', '﻿id,name', 'a,b\r', '"",N,"NULL"', 'é,ü', 'last,']
    df = spark.createDataFrame([(s,) for s in odd], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line"), 5).alias("f")).collect()]
    for line, fields in zip(odd, got):
        want = next(csv.reader([line.lstrip("﻿").rstrip("\r")]))
        assert [f or "" for f in fields[: fields.index(csvtext.END)]] == want


def test_conform_nulls_types_and_renames(spark):
    # Made-up CSV lines for the test: quoted null tokens, 12.0 ids, an impossible date, an extra column.
    files = {
        "drivers/d.csv": [
            "driverId,driverRef,number,code,forename,surname,dob,nationality,url,extra",
            '1,ada,"NULL",\\N,Ada , Stone,1987-02-30,British,http://a,zz',
            '2.0,ben,44,BEN,Ben,Reed,1990-05-01,German,http://b,zz',
        ]
    }
    rows = {r.driver_id: r for r in conform_lines(lines_df(spark, files), specs.DRIVERS).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].number is None and rows[1].code is None and rows[1].dob is None
    assert rows[1].forename == "Ada " and rows[1].surname == " Stone"
    assert rows[2].number == 44 and rows[2].dob == dt.date(1990, 5, 1)
    assert all(r.row_ok for r in rows.values())


def test_static_load_stops_at_first_failing_file(spark, scratch):
    # Made-up CSV files: circuits lacks a declared column, so races must not load.
    files = {
        "drivers/drivers_000.csv": [
            "driverId,driverRef,number,code,forename,surname,dob,nationality,url",
            "1,ada,7,ADA,Ada,Stone,1990-01-01,British,http://a",
            "2,ben,N,\\N,Ben,Reed,unknown,German,http://b",
        ],
        "constructors/constructors.csv": ["constructorId,constructorRef,name,nationality,url", "1.0,alpha,Alpha,British,http://c"],
        "circuits/circuits.csv": ["circuitId,circuitRef,name,location,lat,lng,alt,url", "1,north,North Ring,Nowhere,1.0,2.0,10,http://n"],
        "races/races.csv": ["raceId,year,round,circuitId,name,date,time,url", "1,2020,1,1,North GP,2020-03-01,\\N,http://r"],
    }
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    report = loading.static_load(spark, lines_df(spark, files), f"{scratch}/raw", audit, run_id="run-1").collect()
    assert [tuple(r) for r in report] == [
        ("drivers", "drivers/drivers_000.csv", 2, "success"),
        ("constructors", "constructors/constructors.csv", 1, "success"),
        ("circuits", "circuits/circuits.csv", 0, "failed"),
    ]
    drivers = {r.driver_id: r for r in spark.read.parquet(f"{scratch}/raw/drivers").collect()}
    assert drivers[2].number is None and drivers[2].dob is None and drivers[1].loaded_at == FIXED.replace(tzinfo=None)
    assert not os.path.exists(f"{scratch}/raw/races")
    batches = audit.read("load_batches").collect()
    failed = [b for b in batches if b.status == "failed"]
    assert len(batches) == 3 and len(failed) == 1 and failed[0].rows_loaded == 0
    errors = audit.read("load_errors").collect()
    assert len(errors) == 1 and errors[0].batch_id == failed[0].batch_id
    status = sorted((r.status, r.details) for r in audit.read("run_status").collect())
    assert status[0][0] == "failed" and status[0][1].startswith("run_id=run-1; error=")
    assert status[1] == ("started", "run-1")


def test_static_load_on_stored_sources(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "source_lines")
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    report = loading.static_load(spark, lines, f"{scratch}/raw", audit).collect()
    # Expected from the files themselves: every static file in order, data lines counted, stop at first failure.
    by_path = {}
    for r in lines.collect():
        by_path.setdefault(r.path, []).append(r)
    order = {"drivers": 0, "constructors": 1, "circuits": 2, "races": 3}
    paths = sorted((p for p in by_path if p.split("/")[-2] in order), key=lambda p: (order[p.split("/")[-2]], p))
    assert [r.path for r in report] == paths[: len(report)]
    for r in report:
        if r.status == "success":
            assert r.rows_loaded == len(by_path[r.path]) - 1
    for r in report[:-1]:
        assert r.status == "success"


def _python_lap_rows(lines):
    """Lap rows parsed with the csv module, ids made integers, in (path, line_no) order."""
    files = {}
    for r in lines:
        if r.path.split("/")[-2] == "lap_times":
            files.setdefault(r.path, []).append(r)
    out = []
    rename = {"raceId": "race_id", "driverId": "driver_id", "time": "lap_time"}
    for path in sorted(files):
        rows = sorted(files[path], key=lambda r: r.line_no)
        header = [rename.get(h, h) for h in next(csv.reader([rows[0].line.lstrip("﻿").rstrip("\r")]))]
        for r in rows[1:]:
            values = dict(zip(header, next(csv.reader([r.line.rstrip("\r")]))))
            row = {}
            for c in ("race_id", "driver_id", "lap", "position", "milliseconds"):
                row[c] = int(float(values[c]))
            row["lap_time"] = values["lap_time"]
            out.append((path, r.line_no, row))
    return out


def test_event_backfill_ids_batches_and_topic(spark, small, scratch):
    lines = read_table(spark, small, "source_lines")
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    out = loading.event_backfill(spark, lines, f"{scratch}/topics", audit, run_id="run-7", batch_size=7, tables=["lap_times"])
    got = {(r.path, r.line_no): r for r in out.collect()}
    want = _python_lap_rows(lines.collect())
    assert len(got) == len(want)
    for k, (path, line_no, row) in enumerate(want, start=1):
        r = got[(path, line_no)]
        name = "lap_times:" + json.dumps(row, sort_keys=True, separators=(",", ":"))
        assert r.event_id == str(uuid.uuid5(EVENT_NAMESPACE, name))
        assert r.batch_number == (k - 1) // 7 + 1
        value = json.loads(r.value)
        assert list(value)[:4] == ["event_id", "run_id", "source_file", "published_at"]
        # Batches are a millisecond apart.
        assert value["run_id"] == "run-7" and value["published_at"] == f"2026-07-21 12:00:00.{r.batch_number - 1:03d}000"
        assert {c: value[c] for c in row} == row
        assert r.topic == "f1.raw.lap-times.v1"
    records = spark.read.parquet(f"{scratch}/topics/f1.raw.lap-times.v1").collect()
    assert sorted(r.offset for r in records) == list(range(len(want)))
    batches = audit.read("load_batches").collect()
    assert len(batches) == (len(want) + 6) // 7 and sum(b.rows_loaded for b in batches) == len(want)


def test_event_backfill_rejects_bad_arguments(spark, small, scratch):
    lines = read_table(spark, small, "source_lines")
    audit = AuditLog(spark, f"{scratch}/monitoring")
    with pytest.raises(ValueError):
        loading.event_backfill(spark, lines, f"{scratch}/topics", audit, batch_size=0)
    with pytest.raises(ValueError):
        loading.event_backfill(spark, lines, f"{scratch}/topics", audit, tables=["laps"])
    with pytest.raises(ValueError):
        loading.replay_batch_plan(lines, 0)


def test_numbering_general_path_matches_brute_force(spark):
    # Made-up sparse line numbers force the range-partitioned numbering.
    rows = [("t1", f"f{i % 3}.csv", n) for i in range(40) for n in (2 + i * 3,)] + [("t2", "g.csv", n) for n in (5, 9, 11)]
    df = spark.createDataFrame(rows, "grp string, path string, line_no long")
    got = {(r.grp, r.path, r.line_no): r.row_number for r in number_lines(df, "grp").collect()}
    expect = {}
    for g in ("t1", "t2"):
        mine = sorted((p, n) for gg, p, n in rows if gg == g)
        for k, (p, n) in enumerate(mine, start=1):
            expect[(g, p, n)] = k
    assert got == expect
    direct = number_in_order(df, ["grp"], ["path", "line_no"], partitions=5).collect()
    assert {(r.grp, r.path, r.line_no): r.row_number for r in direct} == expect


def test_csv_lines_from_files(spark, scratch):
    # Made-up CSV files: CRLF endings, a quoted comma, a trailing line break.
    os.makedirs(f"{scratch}/src/drivers")
    with open(f"{scratch}/src/drivers/d.csv", "w", newline="") as fh:
        fh.write('driverId,driverRef\r\n1,"a,b"\r\n2,c\r\n')
    got = sorted(tuple(r) for r in csv_lines(spark, f"{scratch}/src").collect())
    assert got == [("drivers/d.csv", 1, "driverId,driverRef"), ("drivers/d.csv", 2, '1,"a,b"'), ("drivers/d.csv", 3, "2,c")]
    with pytest.raises(FileNotFoundError):
        csv_lines(spark, f"{scratch}/nothing-here/*.csv")
    open(f"{scratch}/src/drivers/empty.csv", "w").close()
    with pytest.raises(ValueError):
        csv_lines(spark, f"{scratch}/src")


def test_published_messages_decode_back_to_their_rows(spark, small, scratch):
    from pitwall.streaming import ingest

    lines = read_table(spark, small, "source_lines")
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    for name in ("results", "pit_stops"):
        spec = specs.RAW_TABLES[name]
        loading.event_backfill(spark, lines, f"{scratch}/topics", audit, run_id="run-9", tables=[name]).count()
        records = spark.read.parquet(f"{scratch}/topics/{spec.topic}")
        landed, bad = ingest.land(records, spec)
        assert bad.count() == 0
        data = [c.name for c in spec.data_columns]
        want = conform_lines(lines, spec).select(*data)
        assert sorted(map(tuple, landed.select(*data).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


LAP_HEADER = "raceId,driverId,lap,position,time,milliseconds"
RESULT_HEADER = "resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,milliseconds,fastestLap,rank,fastestLapTime,fastestLapSpeed,statusId"


def test_many_failing_files_do_not_hide_another_table(spark, scratch):
    # Made-up files: 25 lap files and one results file lack a value that must be there.
    files = {f"lap_times/l{i:02d}.csv": [LAP_HEADER, "1,,1,1,1:30.000,90000"] for i in range(25)}
    files["results/r.csv"] = [RESULT_HEADER, "1,1,,1,1,1,1,1,1,10,50,1:30:00,5400000,1,1,1:30.0,200,1"]
    files["qualifying/q.csv"] = ["qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3", "1,1,1,1,1,1,1:30.0,,"]
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    out = loading.event_backfill(spark, lines_df(spark, files), f"{scratch}/topics", audit)
    assert out.count() == 0 and not os.path.exists(f"{scratch}/topics")
    failed = audit.read("load_batches").collect()
    assert [(b.status, b.target_table) for b in failed] == [("failed", "results")]
    assert [e.batch_id for e in audit.read("load_errors").collect()] == [failed[0].batch_id]


def test_later_batches_and_runs_are_newer_and_offsets_go_on(spark, scratch):
    # Made-up laps: the second batch corrects the first, the second run corrects both.
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    for times in ((90000, 80000), (70000, 60000)):
        files = {"lap_times/l.csv": [LAP_HEADER, *(f"1,1,1,1,1:30.000,{ms}" for ms in times)]}
        loading.event_backfill(spark, lines_df(spark, files), f"{scratch}/topics", audit, batch_size=1, tables=["lap_times"]).count()
    records = sorted(spark.read.parquet(f"{scratch}/topics/{specs.LAP_TIMES.topic}").collect(), key=lambda r: r.offset)
    assert [r.offset for r in records] == [0, 1, 2, 3]
    assert [json.loads(r.value)["milliseconds"] for r in records] == [90000, 80000, 70000, 60000]
    assert [r.timestamp for r in records] == sorted({r.timestamp for r in records})


#: One made-up file of every dimension.
DIMENSIONS = {
    "drivers/d.csv": ["driverId,driverRef,number,code,forename,surname,dob,nationality,url", "1,ada,7,ADA,Ada,Stone,1990-01-01,British,http://a"],
    "constructors/c.csv": ["constructorId,constructorRef,name,nationality,url", "1,a,A,British,http://c"],
    "circuits/c.csv": ["circuitId,circuitRef,name,location,country,lat,lng,alt,url", "1,n,North,L,C,1.0,2.0,10,http://n"],
    "races/r.csv": ["raceId,year,round,circuitId,name,date,time,url", "1,2020,1,1,North GP,2020-03-01,\\N,http://r"],
}
EVENTS = {
    "results/r.csv": [RESULT_HEADER, "1,1,1,1,1,1,1,1,1,10,50,1:30:00,5400000,1,1,1:30.0,200,1"],
    "qualifying/q.csv": ["qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3", "1,1,1,1,1,1,1:30.0,,"],
    "lap_times/l.csv": [LAP_HEADER, "1,1,1,1,1:30.000,90000"],
    "pit_stops/p.csv": ["raceId,driverId,stop,lap,time,duration,milliseconds", "1,2,1,9,14:00:00,20.1,20100"],
}


def test_later_static_file_is_newer(spark, scratch):
    header = "constructorId,constructorRef,name,nationality,url"
    files = {k: v for k, v in DIMENSIONS.items() if "constructors" not in k} | {f"constructors/{n}.csv": [header, f"1,a,{n},British,http://c"] for n in ("one", "two", "three")}
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    loading.static_load(spark, lines_df(spark, files), f"{scratch}/raw", audit)
    rows = spark.read.parquet(f"{scratch}/raw/constructors").orderBy("loaded_at").collect()
    assert [r.name for r in rows] == ["one", "three", "two"] and len({r.loaded_at for r in rows}) == 3


def test_failed_write_is_logged_and_stops_the_load(spark, scratch):
    # A file stands where the constructors' folder should be, so their write fails.
    os.makedirs(f"{scratch}/raw")
    open(f"{scratch}/raw/constructors", "w").close()
    audit = AuditLog(spark, f"{scratch}/monitoring", clock=fixed_clock)
    with pytest.raises(Exception):
        loading.static_load(spark, lines_df(spark, DIMENSIONS), f"{scratch}/raw", audit)
    failed = [b for b in audit.read("load_batches").collect() if b.status == "failed"]
    assert [b.target_table for b in failed] == ["constructors"] and not os.path.exists(f"{scratch}/raw/circuits")
    assert [e.batch_id for e in audit.read("load_errors").collect()] == [failed[0].batch_id]


def test_long_quoted_field(spark):
    long = "x" * 100_000 + '""y'
    df = spark.createDataFrame([(f'1,"{long}",2',)], "line string")
    assert df.select(split_fields(F.col("line"), 4).alias("f")).first().f == ["1", long.replace('""', '"'), "2", csvtext.END]


@pytest.mark.parametrize(
    "value, parsed",
    [
        ('{"event_id":"a"}', True),
        ('\n {"event_id":"a"} \n', True),
        ("{}", True),
        ("{'event_id':'a'}", False),
        ('{"event_id":"a"} xyz', False),
        ('{"event_id":NaN}', False),
        ('{"event_id":"a"}]', False),
        ('{"event_id":"a"}] }', False),
        ('{"event_id":"a"}} ,{', False),
        ('{"event_id":"a"},{"event_id":"b"}', False),
        ('["event_id"]', False),
        ('{"event_id":"a"', False),
        ("null", False),
        ("", False),
    ],
)
def test_only_whole_json_objects_parse(spark, value, parsed):
    from pitwall.plans.messages import parse_values

    row = parse_values(spark.createDataFrame([(value.encode(),)], "value binary")).first()
    assert row.parsed is parsed and (not parsed or row.j.event_id == json.loads(value).get("event_id"))


def test_quoted_line_breaks_stay_in_their_record(spark):
    # Made-up circuits: names over several lines, a blank line inside one of them and one between records.
    text = (
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
        '1,a,"North\r\n\n""Ring""",X,Y,1,2,3,u\n'
        "2,b,South,X,Y,1,2,3,u\n\n"
        '3,c,"East\nRing","X\nX",Y,1,2,3,u\n'
        '4,d,"We,st",X,Y,1,2,3,u'
    )
    rows = conform_lines(lines_df(spark, {"circuits/c.csv": text.split("\n")}), specs.CIRCUITS).orderBy("line_no").collect()
    assert [(r.line_no, r.name, r.location, r.row_ok) for r in rows] == [
        (2, 'North\n\n"Ring"', "X", True), (5, "South", "X", True), (7, "East\nRing", "X\nX", True), (10, "We,st", "X", True),
    ]


def test_long_files_are_numbered_across_their_parts(spark, scratch):
    os.makedirs(f"{scratch}/src/laps")
    for name, n in (("a", 5000), ("b", 3)):
        with open(f"{scratch}/src/laps/{name}.csv", "w") as f:
            f.writelines(f"{name}{i}\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = csv_lines(spark, f"{scratch}/src").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5003
    assert all(r.line == f"{r.path[5]}{r.line_no}" for r in rows)


def test_source_lines_are_not_shuffled_by_path(spark, small):
    rows = conform_lines(read_table(spark, small, "source_lines"), specs.LAP_TIMES)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(path,lap_times/" in plan and "Exchange hashpartitioning" not in plan


def test_check_source_files(spark):
    # Made-up files: one sound, one with a surplus field and a missing driver, one without a column.
    files = {
        "pit_stops/a.csv": ["raceId,driverId,stop,lap,time,duration,milliseconds", "1,2,1,9,14:00:00,20.1,20100", ""],
        "pit_stops/b.csv": ["raceId,driverId,stop,lap,time,duration,milliseconds", "1,2,1,9,14:00:00,20.1,20100,x", "1,NA,1,9,14:00:00,20.1,20100"],
        "lap_times/a.csv": ["raceId,lap,position,time,milliseconds"],
    }
    got = {(r.target_table, r.path): tuple(r)[2:] for r in loading.check_source_files(lines_df(spark, files)).collect()}
    assert got.pop(("pit_stops", "pit_stops/a.csv")) == (1, [], 0, True)
    assert got.pop(("pit_stops", "pit_stops/b.csv")) == (2, [], 2, False)
    assert got.pop(("lap_times", "lap_times/a.csv")) == (0, ["driver_id"], None, False)
    assert got == {(t, None): (0, None, None, False) for t in specs.RAW_TABLES if t not in ("pit_stops", "lap_times")}


def logged(audit):
    """Failed batches by their source, whether each has its error, and the last status."""
    batches = {b.batch_id: b for b in audit.read("load_batches").where("status = 'failed'").collect()}
    assert sorted(e.batch_id for e in audit.read("load_errors").collect()) == sorted(batches)
    return sorted(b.source_name for b in batches.values()), {r.status for r in audit.read("run_status").collect()}


def test_a_missing_source_file_fails_the_load(spark, scratch):
    files = {k: v for k, v in DIMENSIONS.items() if "circuits" not in k}
    audit = AuditLog(spark, f"{scratch}/static", clock=fixed_clock)
    report = loading.static_load(spark, lines_df(spark, files), f"{scratch}/raw", audit).collect()
    assert [r.target_table for r in report] == ["drivers", "constructors"] and not os.path.exists(f"{scratch}/raw/races")
    assert logged(audit) == (["circuits"], {"started", "failed"})

    audit = AuditLog(spark, f"{scratch}/events", clock=fixed_clock)
    files = {k: v for k, v in EVENTS.items() if "qualifying" not in k}
    published = loading.event_backfill(spark, lines_df(spark, files), f"{scratch}/topics", audit).collect()
    assert {r.topic for r in published} == {specs.RESULTS.topic} and os.listdir(f"{scratch}/topics") == [specs.RESULTS.topic]
    assert logged(audit) == (["qualifying.csv"], {"started", "failed"})


def test_quotes_inside_fields_and_open_quotes(spark):
    # Made-up circuits: inch marks in two names, and a second file with a quote that is never closed.
    header = DIMENSIONS["circuits/c.csv"][0]
    files = {
        "circuits/a.csv": [header, '1,a,5" wheel,X,Y,1,2,3,u', "2,b,South,X,Y,1,2,3,u", '3,c,6" wheel,X,Y,1,2,3,u', '4,d,"East', 'Ring",X,Y,1,2,3,u'],
        "circuits/b.csv": [header, '5,e,"open,X,Y,1,2,3,u'] + [f"{i},f,F,X,Y,1,2,3,u" for i in range(6, 40)],
    }
    rows = conform_lines(lines_df(spark, files), specs.CIRCUITS).orderBy("path", "line_no").collect()
    assert [r.name for r in rows[:4]] == ['5" wheel', "South", '6" wheel', "East\nRing"]
    assert [r.row_ok for r in rows] == [True] * 4 + [False] + [True] * 34


def test_archive_import_loads_good_files_only(spark, scratch):
    bad = ["raceId,driverId,stop,lap,time,duration,milliseconds", "1,,1,9,14:00:00,20.1,20100"]
    files = DIMENSIONS | EVENTS | {"pit_stops/b.csv": bad, "lap_times/m.csv": [LAP_HEADER, "1,1,1,1,1:20.000,80000", "1,1,2,1,1:20.000,80000"]}
    audit = AuditLog(spark, f"{scratch}/audit", clock=fixed_clock)
    report = {r.path: (r.status, r.rows_loaded) for r in loading.archive_import(spark, lines_df(spark, files), scratch, audit).collect()}
    assert report == {p: ("refused", 0) if p == "pit_stops/b.csv" else ("loaded", len(lines) - 1) for p, lines in files.items()}
    laps = latest_version(read_table(spark, scratch, "lap_times"), specs.LAP_TIMES.key).collect()
    assert sorted((r.lap, r.milliseconds) for r in laps) == [(1, 80000), (2, 80000)]
    assert read_table(spark, scratch, "pit_stops").count() == 1
    assert logged(audit) == (["pit_stops/b.csv"], {"started", "failed"})


def test_archive_import_without_a_table_loads_nothing(spark, scratch):
    files = {k: v for k, v in (DIMENSIONS | EVENTS).items() if "results" not in k}
    audit = AuditLog(spark, f"{scratch}/audit", clock=fixed_clock)
    report = loading.archive_import(spark, lines_df(spark, files), f"{scratch}/raw", audit).collect()
    assert {(r.path, r.status) for r in report} == {(p, "skipped") for p in files} | {(None, "missing")}
    assert not os.path.exists(f"{scratch}/raw") and logged(audit) == (["results"], {"started", "failed"})
