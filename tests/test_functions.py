import json
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.functions.ids import EVENT_NAMESPACE, event_id, uuid5
from pitwall.functions.jsontext import json_string
from pitwall.functions.numbers import round_half_even, whole_number
from pitwall.sources.tables import read_table

ODD_TEXT = ["abc", 'q"u\\o', "é ü ß", "tab\tnl\ncr\r", "emoji 😀 x", "\x01\x7f", "", "日本", " padded "]


def test_uuid5_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT], "s string")
    got = df.select("s", uuid5(F.col("s")).alias("u")).collect()
    for r in got:
        assert r.u == str(uuid.uuid5(EVENT_NAMESPACE, r.s))


def test_known_lap_event_id(spark):
    # The id of a partial lap row {race_id 1, driver_id 2, lap 3}.
    df = spark.createDataFrame([(1, 2, 3)], "race_id long, driver_id long, lap int")
    got = df.select(event_id(specs.LAP_TIMES, ["race_id", "driver_id", "lap"]).alias("e")).first().e
    assert got == "9cde6b7d-ce56-5014-a71e-a9d6455b7020"


def test_json_string_matches_json_dumps(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT] + [(None,)], "s string")
    for r in df.select("s", json_string("s").alias("j")).collect():
        assert r.j == ("null" if r.s is None else json.dumps(r.s))


def test_lap_event_ids_match_python(spark, small):
    laps = read_table(spark, small, "lap_times")
    rows = laps.select("*", event_id(specs.LAP_TIMES).alias("e")).limit(300).collect()
    for r in rows:
        body = {c: r[c] for c in ("race_id", "driver_id", "lap", "position", "lap_time", "milliseconds")}
        name = "lap_times:" + json.dumps(body, sort_keys=True, separators=(",", ":"))
        assert r.e == str(uuid.uuid5(EVENT_NAMESPACE, name))


def test_whole_number(spark):
    cases = [("12", 12), ("12.0", 12), (" 7 ", 7), ("12.5", None), ("abc", None), ("", None), (None, None), ("-3.000", -3)]
    df = spark.createDataFrame(cases, "t string, want long")
    for r in df.select("want", whole_number(F.col("t")).alias("got")).collect():
        assert r.got == r.want


def test_round_half_even_on_binary_doubles(spark):
    cases = [(0.125, 0.12), (0.375, 0.38), (1.015, 1.01), (2.5, 2.5), (-0.125, -0.12), (10.0 / 3, 3.33)]
    df = spark.createDataFrame(cases, "x double, want double")
    for r in df.select("want", round_half_even("x", 2).alias("got")).collect():
        assert abs(r.got - r.want) < 1e-12


def test_tiny_fractions_are_not_whole(spark):
    df = spark.createDataFrame([("12.000000001",), ("12.000000000",)], "t string")
    got = [r.v for r in df.select(whole_number(F.col("t")).alias("v")).collect()]
    assert got == [None, 12]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=12), min_size=1, max_size=30))
def test_json_and_ids_match_python_on_any_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", json_string("s").alias("j"), uuid5(F.col("s")).alias("u")).collect()
    for r in rows:
        assert r.j == json.dumps(r.s)
        assert r.u == str(uuid.uuid5(EVENT_NAMESPACE, r.s))
