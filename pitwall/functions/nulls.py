"""Null tokens of the CSV sources."""

from __future__ import annotations

from pitwall.functions.sqltext import lit

# Text that stands for a missing value in the CSV files: the loader's own tokens
# (empty, \N, N, NULL, null) and pandas' default NA spellings.
NULL_TOKENS = (
    "",
    "\\N",
    "N",
    "NULL",
    "null",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NaN",
    "None",
    "n/a",
    "nan",
)

_TOKENS_SQL = "(" + ", ".join(lit(t) for t in NULL_TOKENS) + ")"


def null_if_token_sql(x: str) -> str:
    """SQL text: NULL when ``x`` is one of :data:`NULL_TOKENS`, else ``x``."""
    return f"CASE WHEN {x} IN {_TOKENS_SQL} THEN CAST(NULL AS STRING) ELSE {x} END"


