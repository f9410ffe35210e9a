"""Consecutive row numbers and fixed-size batches without a single-task window.

A replay cuts each table's rows, in a fixed order, into consecutive batches
of ``size`` numbered from 1.  A global ``row_number()`` would pull each
table into one task, so numbers are built from per-file offsets instead:

* **Fast path.**  Source rows are file lines.  When every file's data lines
  are numbered densely (2, 3, ..., n), a row's number is the lines of
  earlier files plus ``line_no - 1``; the offsets are a running sum over one
  row per file, joined back by path (broadcast when their count allows).
* **General path.**  Otherwise rows are range-partitioned on the order,
  sorted inside each partition and tagged with a partition-local index; a
  prefix sum over the (partition, group) segment counts -- at most
  ``partitions x groups`` rows, broadcast with that proven bound -- turns the
  index into a global number.  The tagged rows are checkpointed to the
  shared checkpoint folder so the indices stay fixed under recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import small_side


def check_batch_size(size: int) -> int:
    if not isinstance(size, int) or size < 1:
        raise ValueError(f"batch size must be a positive integer, got {size!r}")
    return size


def batch_of(row_number: F.Column, size: int) -> F.Column:
    """Batch (from 1) of a row numbered from 1."""
    return ((row_number - F.lit(1)) / F.lit(size)).cast("long") + F.lit(1)


def file_stats(rows: DataFrame, group: str) -> DataFrame:
    """Per (group, path): rows and line-number span -- one row per file."""
    return rows.groupBy(group, "path").agg(
        F.count(F.lit(1)).alias("file_rows"), F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")
    )


def number_lines(
    rows: DataFrame,
    group: str,
    out: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``1..n`` within ``group`` in ``(path, line_no)`` order; adds column ``out``."""
    stats = file_stats(rows, group).checkpoint()
    dense = stats.agg(
        F.coalesce(
            F.bool_and((F.col("file_rows") == 0) | ((F.col("first_line") == 2) & (F.col("last_line") - 1 == F.col("file_rows")))),
            F.lit(True),
        )
    ).first()[0]
    if not dense:
        return number_in_order(rows, [group], ["path", "line_no"], out, partitions)
    # Rows of earlier files of the same group: a running sum over one row per file.
    w = Window.partitionBy(group).orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(group, "path", F.coalesce(F.sum("file_rows").over(w), F.lit(0)).cast("long").alias("rows_before"))
    return rows.join(small_side(offsets), [group, "path"], "inner").withColumn(
        out, (F.col("rows_before") + F.col("line_no") - F.lit(1)).cast("long")
    ).drop("rows_before")


def number_in_order(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """General distributed numbering of rows within ``groups`` by ``order`` (unique within a group)."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    tagged = (
        rows.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    seg = tagged.groupBy("__pid", *groups).agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    numbered = tagged.join(F.broadcast(seg.drop("__n")), ["__pid", *groups], "inner")
    return numbered.withColumn(out, (F.col("__before") + F.col("__mid") - F.col("__first") + F.lit(1)).cast("long")).drop(
        "__pid", "__mid", "__first", "__before"
    )
