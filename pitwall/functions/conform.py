"""Typed values from source text, with the loader's coercions.

* integers accept whole numbers written with a zero fraction (``12.0`` is 12);
  other fractions, text and out-of-range values give NULL;
* floating-point columns parse as doubles;
* dates parse with one declared format; impossible dates give NULL;
* text is kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pitwall.functions.sqltext import ident
from pitwall.specs import Col

DATE_FORMAT = "yyyy-MM-dd"


def typed_sql(x: str, col: Col, keep_double: bool = False) -> str:
    """SQL text converting text ``x`` to the column's declared type (NULL when impossible).

    ``keep_double`` leaves floating-point values as doubles (event ids are
    computed from the unnarrowed value, as the publisher sees it).
    """
    if col.is_integral:
        d = f"try_cast(trim({x}) AS DECIMAL(28,9))"
        v = f"try_cast(CASE WHEN {d} = floor({d}) THEN floor({d}) END AS BIGINT)"
        if col.range is not None:
            v = f"CASE WHEN {v} BETWEEN {col.range[0]} AND {col.range[1]} THEN {v} END"
        return f"CAST({v} AS {col.dtype.simpleString().upper()})"
    if col.is_float:
        v = f"try_cast(trim({x}) AS DOUBLE)"
        return v if keep_double else f"CAST({v} AS {col.dtype.simpleString().upper()})"
    if isinstance(col.dtype, T.DateType):
        return f"try_to_date({x}, '{DATE_FORMAT}')"
    if isinstance(col.dtype, T.StringType):
        return x
    return f"try_cast({x} AS {col.dtype.simpleString().upper()})"


def type_columns(df: DataFrame, cols: list[Col], keep_double: bool = False) -> DataFrame:
    """Convert text columns (named as the declared columns) to their declared types, in place.

    The conversion runs as three successive projections -- decimal parse,
    whole-number check, range check and cast -- each referring to the
    previous one's column, so every value is parsed once and the generated
    code stays small (Catalyst keeps projections apart rather than repeat a
    non-trivial expression).
    """
    names = {c.name for c in cols}
    by_name = {c.name: c for c in cols}

    def stage(make) -> list[str]:
        out = []
        for name in df_cols:
            x = ident(name)
            c = by_name.get(name)
            out.append(f"{make(x, c)} AS {x}" if c is not None else x)
        return out

    df_cols = df.columns
    if not names:
        return df
    parsed = df.selectExpr(*stage(lambda x, c: f"try_cast(trim({x}) AS DECIMAL(28,9))" if c.is_integral else x))
    whole = parsed.selectExpr(
        *stage(lambda x, c: f"CASE WHEN {x} = floor({x}) THEN try_cast(floor({x}) AS BIGINT) END" if c.is_integral else x)
    )

    def final(x: str, c: Col) -> str:
        if c.is_integral:
            v = x if c.range is None else f"CASE WHEN {x} BETWEEN {c.range[0]} AND {c.range[1]} THEN {x} END"
            return f"CAST({v} AS {c.dtype.simpleString().upper()})"
        return typed_sql(x, c, keep_double)

    return whole.selectExpr(*stage(final))
