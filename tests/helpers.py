"""Small builders for test tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall import specs

BASE = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def filler(c: specs.Col):
    if c.nullable:
        return None
    if isinstance(c.dtype, T.StringType):
        return "x"
    if isinstance(c.dtype, (T.FloatType, T.DoubleType)):
        return 0.0
    if isinstance(c.dtype, T.DateType):
        return dt.date(2000, 1, 1)
    if isinstance(c.dtype, T.TimestampType):
        return BASE
    return 0


def raw_table(spark: SparkSession, spec: specs.TableSpec, rows: list[dict]) -> DataFrame:
    """A raw table with the given columns set; ``v`` (seconds) orders ``loaded_at``; the rest are constants."""
    out = []
    for r in rows:
        r = dict(r)
        v = r.pop("v", 0)
        full = []
        for c in spec.columns:
            if c.name == spec.version and spec.version == "loaded_at":
                full.append(BASE + dt.timedelta(seconds=v))
            else:
                full.append(r.get(c.name, filler(c)))
        out.append(tuple(full))
    # Stored tables read back with every column nullable; so do these.
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in spec.schema.fields])
    return spark.createDataFrame(out, schema)


def canon(rows) -> list[tuple]:
    def norm(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 9)
        return x

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
