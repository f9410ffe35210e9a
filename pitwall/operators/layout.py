"""Physical layout of written tables.

Rows are range-partitioned on (storage partition, key) before a partitioned
write: each task then writes a contiguous key range of few storage
partitions, and a storage partition holding a third of the rows is split
across several tasks instead of landing on one, as hash partitioning on the
partition column alone would do.  Inside each task rows are sorted by
partition and key, so Parquet min/max statistics let key lookups skip row
groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def clustered(df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Rows laid out for a partitioned write, by this many tasks or as many as their size asks for."""
    keys = [*partition_by, *sort_by]
    if not keys:
        return df
    if partition_by:
        df = df.repartitionByRange(*keys) if tasks is None else df.repartitionByRange(tasks, *keys)
    return df.sortWithinPartitions(*keys)
