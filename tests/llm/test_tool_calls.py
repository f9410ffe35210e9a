import json

import pytest

from pitwall.llm import tool_calls

SCHEMAS = {"f": {"type": "object", "properties": {"x": {"type": "integer", "minimum": 1}, "y": {"enum": ["é", None]}}, "required": ["x"], "additionalProperties": False}}
CALL = "conv_id long, call_id string, turn long, name string, arguments string, after string"
RESULT = "conv_id long, call_id string, turn long, content string"


def test_links_order_and_faults(spark):
    # Calls made up for the test.
    calls = [(1, f"c{i}", 9 - i, "f", '{"y":"é", "x": 1}', f"c{i - 1}" if i else "gone") for i in range(9)]
    calls += [(2, "a", 0, "f", "{}", "b"), (2, "b", 1, "f", "{}", "a"), (3, "a", 0, "f", '{"x":0,"z":1}', None), (3, "b", 0, "f", "{x", None)]
    calls += [(3, "c", 0, "g", "{}", None), (3, "d", 0, "f", '{"x":2}', None), (3, "d", 1, "f", '{"x":3}', None), (3, None, 0, "f", '{"x":2}', None), (1, "c0", None, "f", "{}", None)]
    results = [(1, f"c{i}", 20, "done") for i in range(9)] + [(3, "z", 1, "who asked?"), (3, "a", 2, None), (None, "a", 3, "r")]
    df = tool_calls.link(spark.createDataFrame(calls, CALL).selectExpr("*", "1 AS json"), spark.createDataFrame(results, RESULT), SCHEMAS)
    got = {(r["conv_id"], r["call_id"]): r for r in df.collect()}
    assert [got[1, f"c{i}"]["depth"] for i in range(9)] == list(range(9))
    assert got[1, "c0"]["json"] == '{"call":{"arguments":{"x":1,"y":"é"},"id":"c0","name":"f"},"result":"done"}'
    status = {k: r["status"] for k, r in got.items() if k[0] != 1}
    assert status == {(2, "a"): "circular", (2, "b"): "circular", (3, "a"): "invalid", (3, "b"): "invalid", (3, "c"): "invalid", (3, "d"): "unanswered", (3, None): "unanswered", (3, "z"): "orphan", (None, "a"): "orphan"}
    assert got[3, "a"]["faults"] == ["$.z: unknown", "$.x: below 1"] and json.loads(got[3, "a"]["json"])["result"] is None
    assert json.loads(got[3, "d"]["json"])["call"]["arguments"] == {"x": 2}


def test_empty_tables(spark):
    calls, results = spark.createDataFrame([], CALL), spark.createDataFrame([], RESULT)
    assert tool_calls.link(calls, results, SCHEMAS).count() == 0


@pytest.mark.parametrize("value, schema, wrong", [(True, {"type": "integer"}, 1), (2.0, {"type": "integer"}, 0), ([1, "a"], {"items": {"type": "string"}}, 1), ("ab", {"maxLength": 1}, 1), ({}, {}, 0)])
def test_schemas(value, schema, wrong):
    assert len(tool_calls.faults(value, schema)) == wrong


def test_arguments_that_cannot_be_written_are_faults_of_their_call(spark):
    # Arguments made up for the test.
    broken = ['{"x":1e999}', '{"x":"\\ud800"}', '{"\\udfff":1}', "[" * 100_000 + "]" * 100_000, '{"x":' + "9" * 5000 + "}", "NaN"]
    calls = [(1, str(i), i, "f", a, None) for i, a in enumerate([*broken, '{"x":1}'])]
    got = {r["call_id"]: r for r in tool_calls.link(spark.createDataFrame(calls, CALL), spark.createDataFrame([(1, "6", 9, "r")], RESULT), SCHEMAS).collect()}
    assert [got[str(i)]["faults"] for i in range(len(broken))] == [["$: arguments are not JSON"]] * len(broken)
    assert got["6"]["status"] == "ok" and len(got) == len(calls)


@pytest.mark.parametrize("value, allowed, fits", [(True, [1], False), (1.0, [1], True), ([True], [[1]], False), ({"a": 0}, [{"a": False}], False), (None, [None], True)])
def test_allowed_values_tell_true_from_one(value, allowed, fits):
    assert (tool_calls.faults(value, {"enum": allowed}) == []) == fits
