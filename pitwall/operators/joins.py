"""Left equi-join that fills unmatched columns the way the platform's SQL engine does.

The warehouse engine does not produce NULLs for the right side of an
unmatched left-join row unless the column is declared nullable: a NOT NULL
text column reads ``''`` and a NOT NULL number reads ``0``.  Marts depend on
that (an unknown race lands in year 0; a race without results counts a
podium), so :func:`left_join_defaults` reproduces it, with
``unmatched="null"`` giving standard SQL instead.

No broadcast is forced: at scale the dimension sides grow with the data, so
the join strategy is left to Catalyst and adaptive execution, which broadcast
a side only when its measured size is under the configured threshold and
split skewed partitions of the probe side otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Tables of one row per file are broadcast up to this many files, and joined by shuffle beyond.
BROADCAST_FILES = 100_000


def small_side(files: DataFrame) -> DataFrame:
    """A stored table of one row per file as the smaller side of a join: broadcast if its count allows."""
    return F.broadcast(files) if files.count() <= BROADCAST_FILES else files


def type_default(dtype: T.DataType) -> Column:
    """The value a NOT NULL column of this type takes when a join finds no match."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.TimestampType):
        return F.lit(0).cast("timestamp")
    raise TypeError(f"no default for {dtype}")


def fill_defaults(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL by the type default in the given columns."""
    cols = set(columns)
    return df.select(
        *[
            F.coalesce(F.col(f.name), type_default(f.dataType)).alias(f.name) if f.name in cols else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def left_join_defaults(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    not_null: Iterable[str],
    unmatched: str = "default",
) -> DataFrame:
    """``left LEFT JOIN right USING (on)``; unmatched ``not_null`` right columns take type defaults.

    ``unmatched="null"`` keeps standard NULLs.  Right columns not listed in
    ``not_null`` (the nullable ones) stay NULL in either mode.
    """
    if unmatched not in ("default", "null"):
        raise ValueError("unmatched must be 'default' or 'null'")
    joined = left.join(right, list(on), "left")
    if unmatched == "null":
        return joined
    fill = [c for c in not_null if c not in on]
    return fill_defaults(joined, fill)
