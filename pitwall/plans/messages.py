"""Topic records: decoding, validation, consumer progress and event ids.

A topic record's value is one flat UTF-8 JSON object: the envelope
(``event_id``, ``run_id``, ``source_file``, ``published_at``) followed by the
raw row's columns.  Decoding binds fields by name and ignores unknown ones.
Every field is first read as text so that integers written ``12.0`` can be
accepted as 12 while ``12.5`` or garbage is rejected; nothing here is
deduplicated (arrival order decides the winning version later).
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import specs
from pitwall.functions.ids import with_event_id
from pitwall.functions.conform import type_columns
from pitwall.functions.sqltext import ident, lit

CORRUPT = "_corrupt_record"
PUBLISHED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _all_typed_columns() -> list[specs.Col]:
    """Every row field of the event tables once, with its declared type (nullability aside)."""
    out: dict[str, specs.Col] = {}
    for s in specs.EVENT_TABLES:
        for c in s.data_columns:
            out.setdefault(c.name, c)
    return list(out.values())


def _all_fields() -> list[str]:
    names: list[str] = list(specs.ENVELOPE_FIELDS)
    for s in specs.EVENT_TABLES:
        for c in s.data_columns:
            if c.name not in names:
                names.append(c.name)
    return names


def text_schema(fields: list[str]) -> T.StructType:
    """Every field as text, plus the corrupt-record column that flags unparseable input."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())])


def target_table(topic: Column) -> Column:
    """Raw table a topic feeds: ``<prefix>.raw.<table with hyphens>.v1`` -> table name."""
    return F.replace(F.regexp_extract(topic, r"^[^.]+\.raw\.(.+)\.v[0-9]+$", 1), F.lit("-"), F.lit("_"))


STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_values(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Add ``parsed`` and a struct ``j`` of the value's fields as text.

    A value parses if it is UTF-8 and one JSON object with nothing but white
    space around it.  The parser stops at the end of the first value it reads,
    so the text is read both as the only item of an array and as a field of an
    object: whatever follows the object breaks one of the two.
    """
    fields = fields or _all_fields()
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(text_schema(fields)), STRICT_JSON)
    inner = T.StructType([T.StructField("v", T.StringType()), T.StructField(CORRUPT, T.StringType())])
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), inner, STRICT_JSON)
    read = records.withColumn("items", items).withColumn("field", field)
    j = F.get("items", F.lit(0))
    is_object = F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{"))
    whole = (F.size("items") == 1) & j.isNotNull() & j[CORRUPT].isNull() & F.col(f"field.{CORRUPT}").isNull()
    parsed = F.coalesce(text.isNotNull() & is_object & whole, F.lit(False))
    return read.withColumn("j", j).withColumn("parsed", parsed).drop("items", "field")


def fitting(columns: list[specs.Col]) -> list[specs.Col]:
    """The columns without their ranges: a topic's numbers only have to fit the type."""
    return [dataclasses.replace(c, range=None) for c in columns]


def decode_messages(records: DataFrame) -> DataFrame:
    """One row per record: its target table, whether it parses, the envelope, and whether it can land."""
    p = parse_values(records).withColumn("target_table", target_table(F.col("topic")))
    # Each field is typed once (fields shared by tables have one declared type);
    # completeness is then a test on the typed columns of the record's table.
    cols = _all_typed_columns()
    texts = p.selectExpr("*", *[f"j.{ident(c.name)} AS {ident(c.name)}" for c in cols])
    p = type_columns(texts, fitting(cols))
    required = {
        s.name: " AND ".join(f"{ident(c.name)} IS NOT NULL" for c in s.data_columns if not c.nullable) for s in specs.EVENT_TABLES
    }
    complete_expr = F.expr(
        "CASE " + " ".join(f"WHEN target_table = {lit(t)} THEN {cond}" for t, cond in required.items()) + " ELSE false END"
    )
    published = F.try_to_timestamp(F.col("j.published_at"), F.lit(PUBLISHED_AT_FORMAT))
    return p.select(
        "topic",
        "partition",
        "offset",
        "target_table",
        "parsed",
        F.when(F.col("parsed"), F.col("j.event_id")).alias("event_id"),
        F.when(F.col("parsed"), F.col("j.run_id")).alias("run_id"),
        F.when(F.col("parsed"), F.col("j.source_file")).alias("source_file"),
        F.when(F.col("parsed"), published).alias("published_at"),
        (F.col("parsed") & F.coalesce(complete_expr, F.lit(False))).alias("complete"),
    )


def decode_rows(records: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Typed rows of one table's records plus ``complete``; keeps the record columns for quarantine."""
    fields = list(specs.ENVELOPE_FIELDS) + [c.name for c in spec.data_columns]
    p = parse_values(records, fields)
    texts = p.selectExpr(
        "topic", "partition", "offset", "timestamp", "value", "parsed",
        *[f"j.{ident(c.name)} AS {ident(c.name)}" for c in spec.data_columns],
    )
    typed = type_columns(texts, fitting(list(spec.data_columns)))
    required = " AND ".join(f"{ident(c.name)} IS NOT NULL" for c in spec.data_columns if not c.nullable)
    return typed.selectExpr("*", f"parsed AND coalesce({required}, false) AS complete")


def consumer_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: last offset, records read, last record time and unparseable records."""
    p = parse_values(records, list(specs.ENVELOPE_FIELDS))
    return p.groupBy("topic", "partition").agg(
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(~F.col("parsed")).alias("parse_errors"),
    )


def lap_time_event_ids(lap_times: DataFrame) -> DataFrame:
    """Every raw lap row with the id a publisher would key its message with."""
    return with_event_id(lap_times, specs.LAP_TIMES).select("race_id", "driver_id", "lap", "loaded_at", "event_id")


# ---- the results as SQL ------------------------------------------------

_TEXT = "decode(value)"
PARSED_SQL = f"coalesce(CASE WHEN json_valid({_TEXT}) THEN json_type({_TEXT}) = 'OBJECT' END, false)"
# Unparseable values read as an empty object so field extraction never raises.
_SAFE = f"CASE WHEN json_valid({_TEXT}) THEN {_TEXT} ELSE '{{}}' END"


def _field_sql(name: str) -> str:
    return f"json_extract_string({_SAFE}, '$.{name}')"


def _typed_field_sql(name: str, col: specs.Col) -> str:
    x = _field_sql(name)
    if col.is_integral:
        d = f"try_cast(trim({x}) AS DECIMAL(28,9))"
        v = f"CASE WHEN {d} = floor({d}) THEN try_cast(floor({d}) AS BIGINT) END"
        if col.range is not None:
            v = f"CASE WHEN {v} BETWEEN {col.range[0]} AND {col.range[1]} THEN {v} END"
        return f"CAST({v} AS {'BIGINT' if col.dtype == specs.LONG else 'INTEGER'})"
    if col.is_float:
        return f"CAST(try_cast(trim({x}) AS DOUBLE) AS {'FLOAT' if col.dtype == specs.FLT else 'DOUBLE'})"
    return x


def _complete_sql(spec: specs.TableSpec) -> str:
    return " AND ".join(f"({_typed_field_sql(c.name, c)}) IS NOT NULL" for c in spec.data_columns if not c.nullable)


def _target_sql() -> str:
    return "replace(regexp_extract(topic, '^[^.]+\\.raw\\.(.+)\\.v[0-9]+$', 1), '-', '_')"


DECODE_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", target_table, parsed,
       CASE WHEN parsed THEN {_field_sql('event_id')} END AS event_id,
       CASE WHEN parsed THEN {_field_sql('run_id')} END AS run_id,
       CASE WHEN parsed THEN {_field_sql('source_file')} END AS source_file,
       CASE WHEN parsed THEN CAST(try_strptime({_field_sql('published_at')}, '%Y-%m-%d %H:%M:%S.%f') AS TIMESTAMPTZ) END AS published_at,
       parsed AND coalesce(CASE {" ".join(f"WHEN target_table = '{s.name}' THEN {_complete_sql(s)}" for s in specs.EVENT_TABLES)} ELSE false END, false) AS complete
FROM (SELECT *, {PARSED_SQL} AS parsed, {_target_sql()} AS target_table FROM event_messages)
"""

CONSUMER_PROGRESS_SQL = f"""
SELECT topic, partition, max("offset") AS last_offset, count(*) AS messages, max(timestamp) AS last_timestamp,
       CAST(count(*) FILTER (WHERE NOT {PARSED_SQL}) AS BIGINT) AS parse_errors
FROM event_messages GROUP BY topic, partition
"""


def landed_rows_sql(spec: specs.TableSpec) -> str:
    """Rows a topic's records land as: complete records, envelope dropped, stamped to the millisecond."""
    cols = ", ".join(f"{_typed_field_sql(c.name, c)} AS {c.name}" for c in spec.data_columns)
    return f"""
SELECT {cols}, date_trunc('millisecond', timestamp) AS loaded_at
FROM event_messages
WHERE topic = '{spec.topic}' AND {PARSED_SQL} AND {_complete_sql(spec)}
"""


def _uuid5_duckdb(name_sql: str) -> str:
    h = f"sha1(unhex('{EVENT_NAMESPACE_HEX}') || encode({name_sql}))"
    variant = f"lower(printf('%x', (CAST(('0x' || substr({h}, 17, 1)) AS INTEGER) & 3) | 8))"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
        f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12)"
    )


EVENT_NAMESPACE_HEX = "f2a0bf7c0b1d42ca8ca67d9678ba8685"

LAP_TIME_EVENT_IDS_SQL = f"""
SELECT race_id, driver_id, lap, loaded_at,
       {_uuid5_duckdb("'lap_times:{\"driver_id\":' || driver_id || ',\"lap\":' || lap || ',\"lap_time\":' || to_json(lap_time) || ',\"milliseconds\":' || milliseconds || ',\"position\":' || position || ',\"race_id\":' || race_id || '}'")} AS event_id
FROM lap_times
"""
