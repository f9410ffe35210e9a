"""Reading stored tables.

A table lives at ``<folder>/<name>.parquet``, a file or a folder of files, and
goes on growing at ``<folder>/<name>/`` (see :mod:`pitwall.sources.growing`).
Once it has a catalog view, readers follow that.  Readers project the declared columns with their
declared types so downstream plans see one schema however the files were
written; Catalyst prunes the projection down to the columns a plan uses and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.session import path_exists
from pitwall.sources.growing import has_view, view_of


def table_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Where the rows of a table lie."""
    folder = folder.rstrip("/")
    found = [path for path in (f"{folder}/{name}.parquet", f"{folder}/{name}") if path_exists(spark, path)]
    if not found:
        raise FileNotFoundError(f"no table {name!r} under {folder}")
    return found


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table; a declared one has its declared column order and types."""
    try:
        spec = specs.spec(name)
    except KeyError:
        return spark.read.parquet(table_paths(spark, folder, name)[0])
    if has_view(spark, folder.rstrip("/"), name):
        return conform_to_spec(spark.table(view_of(folder.rstrip("/"), name)), spec)
    rows = [conform_to_spec(spark.read.parquet(path), spec) for path in table_paths(spark, folder, name)]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def conform_to_spec(df: DataFrame, spec: specs.TableSpec) -> DataFrame:
    cols = []
    for c in spec.columns:
        if c.name not in df.columns:
            raise ValueError(f"table {spec.name} lacks column {c.name}; has {df.columns}")
        field = df.schema[c.name]
        cols.append(F.col(c.name) if field.dataType == c.dtype else F.col(c.name).cast(c.dtype).alias(c.name))
    return df.select(*cols)


class Tables:
    """Lazy readers for every table under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def raw(self) -> dict[str, DataFrame]:
        return {name: self(name) for name in specs.RAW_TABLES}


def read_stored(spark: SparkSession, table: str, spec: specs.TableSpec, race_ids: list[int] | None = None) -> DataFrame:
    """Read a raw table of the catalog that is stored by ``race_id div 100``, such as a kept one.

    With ``race_ids`` the read is limited to those races.  A filter on
    ``race_id`` alone cannot prune ``race_id div 100`` partitions, so the
    derived predicate on the partition column is added as well and only the
    partitions holding those races are opened.
    """
    df = spark.table(table)
    if race_ids is not None:
        ids = sorted(set(int(r) for r in race_ids))
        if spec.partition_expr == "race_id div 100":
            df = df.where(F.col(spec.partition_col).isin(sorted({r // 100 for r in ids})))
        df = df.where(F.col("race_id").isin(ids))
    return conform_to_spec(df, spec)
