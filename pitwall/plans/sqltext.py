"""Helpers that write the SQL statement kept beside each model as an executable statement of its result.

The SQL is plain ANSI-style text (window functions, ``coalesce``, ``count(DISTINCT ...)``)
over tables registered under their raw names; tests run it on an embedded
engine and compare with the Spark result.
"""

from __future__ import annotations

from pitwall.specs import TableSpec


def latest_rows_sql(spec: TableSpec, source: str | None = None) -> str:
    """SQL for the latest version per key of a raw table (same tie-break as the operator)."""
    source = source or spec.name
    keys = ", ".join(spec.key)
    rest = [c.name for c in spec.columns if c.name not in spec.key and c.name != spec.version]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in [spec.version, *rest])
    cols = ", ".join(spec.names)
    return (
        f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn "
        f"FROM {source}) WHERE rn = 1)"
    )
