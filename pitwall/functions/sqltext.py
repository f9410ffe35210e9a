"""Helpers for writing Spark SQL expression text.

Wide per-column expressions (null tokens, typing, JSON escaping) are built as
SQL text and handed to Spark as one expression each; composing them call by
call through the Python Column API costs thousands of round trips to the JVM
when a plan touches many columns.
"""

from __future__ import annotations


def raw(s: str) -> str:
    """A Spark SQL raw string literal (no escape processing); ``s`` must not contain a quote."""
    if "'" in s:
        raise ValueError("raw literals cannot hold a single quote")
    return "r'" + s + "'"


def lit(s: str) -> str:
    """A Spark SQL string literal of any text."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
