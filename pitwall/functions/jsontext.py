"""JSON text built column-wise, byte-compatible with Python's ``json.dumps``.

Message values and event-id names must be the exact text a Python producer
writes: keys in a chosen order, ``null`` for missing values, integers
unquoted, and strings escaped with every character outside printable ASCII
as a ``\\uXXXX`` escape (astral characters as surrogate pairs).  Spark's
``to_json`` writes raw UTF-8 instead, so strings are escaped here with
built-in expressions; only values that hold such characters take the
per-character path.  Expressions are produced as SQL text (one JVM call per
value, see :mod:`pitwall.functions.sqltext`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.sqltext import ident, lit, raw

_ESCAPE_CHAR = (
    "CASE"
    f" WHEN ch = {raw(chr(92))} THEN {raw(chr(92) * 2)}"
    f" WHEN ch = '\"' THEN {raw(chr(92) + chr(34))}"
    f" WHEN ascii(ch) = 10 THEN {raw(chr(92) + 'n')}"
    f" WHEN ascii(ch) = 13 THEN {raw(chr(92) + 'r')}"
    f" WHEN ascii(ch) = 9 THEN {raw(chr(92) + 't')}"
    f" WHEN ascii(ch) = 8 THEN {raw(chr(92) + 'b')}"
    f" WHEN ascii(ch) = 12 THEN {raw(chr(92) + 'f')}"
    f" WHEN ascii(ch) >= 65536 THEN format_string({raw(chr(92) + 'u%04x' + chr(92) + 'u%04x')},"
    " 55296 + ((ascii(ch) - 65536) div 1024), 56320 + ((ascii(ch) - 65536) % 1024))"
    f" WHEN ascii(ch) < 32 OR ascii(ch) > 126 THEN format_string({raw(chr(92) + 'u%04x')}, ascii(ch))"
    " ELSE ch END"
)


def json_string_sql(x: str) -> str:
    """SQL text: ``x`` as a quoted JSON string literal, or ``null``."""
    plain = f"replace(replace({x}, {raw(chr(92))}, {raw(chr(92) * 2)}), '\"', {raw(chr(92) + chr(34))})"
    escaped = f"array_join(transform(regexp_extract_all({x}, {raw('(?s)(.)')}, 1), ch -> {_ESCAPE_CHAR}), '')"
    return (
        f"CASE WHEN {x} IS NULL THEN 'null' "
        f"WHEN {x} RLIKE {raw('[^\\x20-\\x7E]')} THEN concat('\"', {escaped}, '\"') "
        f"ELSE concat('\"', {plain}, '\"') END"
    )


def json_value_sql(x: str, dtype: T.DataType) -> str:
    """SQL text: a value as JSON (strings quoted and escaped, numbers bare, NULL as ``null``).

    Doubles print as Spark casts them, which matches Python for values
    written without an exponent (1e-4 <= |x| < 1e7).
    """
    if isinstance(dtype, T.StringType):
        return json_string_sql(x)
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        return json_string_sql(f"CAST({x} AS STRING)")
    return f"coalesce(CAST({x} AS STRING), 'null')"


def json_object_sql(fields: Sequence[tuple[str, str]], compact: bool) -> str:
    """SQL text of a JSON object of ``(name, json_text_sql)`` pairs in the given order.

    ``compact`` selects ``,``/``:`` separators (as for hashing); otherwise the
    ``, ``/``: `` separators of ``json.dumps`` defaults (as for message values).
    """
    item_sep, kv_sep = (",", ":") if compact else (", ", ": ")
    parts = ["'{'"]
    for i, (name, text) in enumerate(fields):
        prefix = ("" if i == 0 else item_sep) + '"' + name + '"' + kv_sep
        parts.extend([lit(prefix), text])
    parts.append("'}'")
    return "concat(" + ", ".join(parts) + ")"


def json_string(name: str) -> Column:
    """A string column, by name, as a quoted JSON string literal; NULL gives ``null``."""
    return F.expr(json_string_sql(ident(name)))
