"""Content-addressed event ids: name-based UUID version 5 (SHA-1), computed JVM-side.

``uuid5(ns, name) = sha1(ns_bytes || utf8(name))`` with the version nibble set
to 5 and the variant bits to ``10``.  Spark's ``sha1`` returns 40 hex digits,
so the UUID is assembled from substrings; no Python UDF is involved.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.jsontext import json_object_sql, json_value_sql
from pitwall.functions.sqltext import ident, lit
from pitwall.specs import TableSpec

# Namespace under which the publisher derives event ids.
EVENT_NAMESPACE = uuid.UUID("f2a0bf7c-0b1d-42ca-8ca6-7d9678ba8685")


def uuid5(name: Column, namespace: uuid.UUID = EVENT_NAMESPACE) -> Column:
    """Lower-case hyphenated UUIDv5 of a string column under ``namespace``."""
    h = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.conv(((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def sha1_sql(name_sql: str, namespace: uuid.UUID = EVENT_NAMESPACE) -> str:
    """SQL text: hex SHA-1 of the namespace bytes followed by the UTF-8 name."""
    return f"sha1(concat(unhex('{namespace.hex}'), encode({name_sql}, 'UTF-8')))"


def uuid_from_sha1_sql(h: str) -> str:
    """SQL text: a version-5 UUID laid out from a 40-digit hex SHA-1 column."""
    variant = f"lower(conv(CAST((CAST(conv(substring({h}, 17, 1), 16, 10) AS INT) & 3) | 8 AS STRING), 10, 16))"
    return (
        f"concat_ws('-', substring({h}, 1, 8), substring({h}, 9, 4), concat('5', substring({h}, 14, 3)), "
        f"concat({variant}, substring({h}, 18, 3)), substring({h}, 21, 12))"
    )


def uuid5_sql(name_sql: str, namespace: uuid.UUID = EVENT_NAMESPACE) -> str:
    """SQL text of :func:`uuid5` over a string expression."""
    return uuid_from_sha1_sql(sha1_sql(name_sql, namespace))


def row_json_sql(spec: TableSpec, columns: Sequence[str] | None = None, keep_double: bool = False) -> str:
    """Compact, key-sorted JSON text of a row's data columns (``loaded_at`` excluded)."""
    cols = sorted((c for c in spec.data_columns if columns is None or c.name in columns), key=lambda c: c.name)
    return json_object_sql([(c.name, json_value_sql(ident(c.name), c.dtype)) for c in cols], compact=True)


def event_id_sql(spec: TableSpec, columns: Sequence[str] | None = None) -> str:
    """SQL text of the id a publisher keys a row's message with."""
    return uuid5_sql(f"concat({lit(spec.name + ':')}, {row_json_sql(spec, columns)})")


def event_id(spec: TableSpec, columns: Sequence[str] | None = None) -> Column:
    """The id a publisher keys a row's message with: uuid5 of ``'<table>:' + compact sorted JSON``."""
    return F.expr(event_id_sql(spec, columns))


def with_event_id(df: DataFrame, spec: TableSpec, out: str = "event_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Add the row's event id as ``out``, hashing each row once.

    The name text and its digest are computed in their own projections so
    the digest, which the UUID layout reads six times, is evaluated once.
    """
    named = df.selectExpr("*", f"concat({lit(spec.name + ':')}, {row_json_sql(spec, columns)}) AS __event_name")
    hashed = named.selectExpr("*", f"{sha1_sql('__event_name')} AS __event_sha1").drop("__event_name")
    return hashed.selectExpr("*", f"{uuid_from_sha1_sql('__event_sha1')} AS {ident(out)}").drop("__event_sha1")
