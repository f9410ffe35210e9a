"""Chat formatting: tool calls linked to their results.

Calls and results arrive as separate rows in any order.  They are joined by
conversation and call id, put in an order in which everything comes after what
it depends on, checked against the tools' schemas and written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, float) and v.is_integer(),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def same(a: object, b: object) -> bool:
    """Whether two JSON values are equal: 1 is 1.0, but not true."""
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(v, b[k]) for k, v in a.items())
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def faults(value: object, schema: dict, at: str = "$") -> list[str]:
    """Where a JSON value breaks a schema: type, enum, bounds, lengths, required, properties and items are checked."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(KINDS[k](value) for k in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    found = [f"{at}: not one of the allowed values"] if "enum" in schema and not any(same(value, v) for v in schema["enum"]) else []
    if KINDS["number"](value):
        found += [f"{at}: below {schema['minimum']}"] if value < schema.get("minimum", value) else []
        found += [f"{at}: above {schema['maximum']}"] if value > schema.get("maximum", value) else []
    if isinstance(value, (str, list)):
        kind = "Length" if isinstance(value, str) else "Items"
        found += [f"{at}: too short"] if len(value) < schema.get(f"min{kind}", 0) else []
        found += [f"{at}: too long"] if len(value) > schema.get(f"max{kind}", len(value)) else []
    if isinstance(value, list) and "items" in schema:
        found += [f for i, v in enumerate(value) for f in faults(v, schema["items"], f"{at}[{i}]")]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        found += [f"{at}.{k}: unknown" for k in sorted(value) if k not in known] if schema.get("additionalProperties") is False else []
        found += [f for k in sorted(value) if k in known for f in faults(value[k], known[k], f"{at}.{k}")]
    return found


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and characters written as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def formatter(schemas: dict[str, dict]) -> Callable[..., dict]:
    """A function that checks one call and writes it with its result."""

    def write(call_id: str | None, name: str | None, arguments: str | None, result: str | None, answered: bool) -> dict:
        try:
            given = json.loads(arguments or "", parse_constant=refuse)
            # Numbers out of range and half characters can't be written again.
            canonical(given).encode()
            found = faults(given, schemas[name]) if name in schemas else [f"$: no tool named {name}"]
        except (ValueError, RecursionError):
            given, found = None, ["$: arguments are not JSON"]
        call = {"id": call_id, "name": name, "arguments": given}
        return {"faults": found, "json": canonical({"call": call} | ({"result": result} if answered else {}))}

    return write


WRITTEN = pa.struct([("faults", pa.list_(pa.string())), ("json", pa.string())])


def written(schemas: dict[str, dict], *columns: Column) -> Column:
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        write = formatter(schemas)
        for batch in batches:
            yield pa.array(map(write, *(x.to_pylist() for x in batch)), type=WRITTEN)

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "faults array<string>, json string")(*columns)


def depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth`` of calls whose ``after`` names the call they build on.

    Every round doubles how far back each call has looked, so a chain of n
    calls takes about log2(n) joins and no conversation has to fit in one
    task.  Calls that build on themselves, directly or in a circle, have a null
    depth; an ``after`` that names no call of the conversation counts as none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    seen = (
        calls.join(known, ["conv_id", "after"], "left")
        .select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("up"), F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"))
        .checkpoint()
    )
    most, looked = seen.count(), 1
    while looked <= most and not seen.where("up is not null").isEmpty():
        above = seen.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        open_ones = seen.where("up is not null").join(above, ["conv_id", "up"])
        moved = open_ones.select("conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        seen = seen.where("up is null").unionByName(moved).checkpoint()
        looked *= 2
    return seen.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: ``conv_id, call_id, depth, turn, status, faults, json``.

    ``calls`` has ``conv_id, call_id, turn, name, arguments, after``, ``results``
    has ``conv_id, call_id, turn, content``.  Ordered by ``depth, turn,
    call_id``, every call of a conversation follows the calls it builds on.
    ``status`` is ``ok``, ``invalid`` (arguments break the schema, or no such
    tool), ``unanswered`` or ``circular``, and for results without a call
    ``orphan``.  Of repeated calls or results the earliest turn counts, then
    the smallest content.  Rows without a conversation or call id can't be
    linked: calls are unanswered at depth 0, results are orphans.  Empty tables
    give an empty result; further columns are ignored.
    """
    ids = ["conv_id", "call_id"]
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first_call = F.min(F.struct(F.col("turn").isNull().alias("late"), "turn", "name", "arguments", "after")).alias("c")
    first_result = F.min(F.struct(F.col("turn").isNull().alias("late"), "turn", "content")).alias("r")
    one_call = calls.where(linkable).groupBy(*ids).agg(first_call).select(*ids, "c.turn", "c.name", "c.arguments", "c.after").checkpoint()
    one_result = results.where(linkable).groupBy(*ids).agg(first_result).select(*ids, F.col("r.turn").alias("result_turn"), "r.content", F.lit(True).alias("answered"))
    loose = calls.where(~linkable).select(*ids, "turn", "name", "arguments", F.lit(0).cast("long").alias("depth"))
    loose_results = results.where(~linkable).select(*ids, F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    joined = (
        one_call.join(depths(one_call), ids)
        .drop("after")
        .withColumn("called", F.lit(True))
        .join(one_result, ids, "full")
        .unionByName(loose.withColumn("called", F.lit(True)), allowMissingColumns=True)
        .unionByName(loose_results, allowMissingColumns=True)
    )
    answered, called = F.coalesce("answered", F.lit(False)), F.coalesce("called", F.lit(False))
    out = joined.withColumn("w", written(schemas, F.col("call_id"), F.col("name"), F.col("arguments"), F.col("content"), answered))
    status = (
        F.when(~called, "orphan")
        .when(F.col("depth").isNull(), "circular")
        .when(F.size("w.faults") > 0, "invalid")
        .when(~answered, "unanswered")
        .otherwise("ok")
    )
    none = F.array().cast("array<string>")
    return out.select(*ids, "depth", F.coalesce("turn", "result_turn").alias("turn"), status.alias("status"), F.when(called, F.col("w.faults")).otherwise(none).alias("faults"), F.col("w.json").alias("json"))
