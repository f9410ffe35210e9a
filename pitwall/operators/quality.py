"""Declared key tests: not-null and unique, evaluated as Spark aggregations.

Both tests of one model run in a single pass: group by the key (the models
are already partitioned by their key after deduplication, so Catalyst reuses
that partitioning), then one global aggregate counts NULL-key rows and
repeated non-NULL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (the failing rows of a not-null test)."""
    return df.where(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def key_test_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_rows`` and ``repeated_values`` of ``column`` in one pass."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_values"),
    )


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_rows``, the rows whose ``column`` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("null_rows"))
