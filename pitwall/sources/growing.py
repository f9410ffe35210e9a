"""Stored tables that go on growing, and the catalog views that compact them.

Every load and every micro-batch adds a folder of its own to a table,
``<folder>/<table>/source=<writer>/batch=<n>/``.  These arrivals are never
changed.  They hold their storage partition as a column and are sorted by it:
with a folder for each partition, a small batch would be thousands of files, and
every reader would have to list those of all batches.  Upkeep folds them into a kept table, an external
catalog table with one partition for each storage partition, and names it in a
view, together with everything that arrives later::

    SELECT ... FROM results_kept_3 UNION ALL SELECT ... FROM <arrivals after the folded ones>

Readers use the view, so new rows show at once and compacted ones replace the
old in one step.  Only partitions that changed are written again: the next kept
table takes the others from where they lie.  An expired partition is left out,
without a rewrite.

The catalog remembers the view.  If it doesn't outlive the session, the next
session reads all arrivals again, and upkeep starts anew; no row is lost.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable
from hashlib import md5
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.functions.sqltext import ident, lit
from pitwall.operators.layout import clustered
from pitwall.session import names_in, path_exists

#: Kept partitions lie below this folder, which scans of the tables ignore.
KEPT = "_kept"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def database(folder: str) -> str:
    """The catalog database of a folder's tables: its name and a digest of its path."""
    folder = folder.rstrip("/")
    return f"{re.sub('[^a-z0-9]+', '_', folder.rpartition('/')[2].lower())}_{md5(folder.encode()).hexdigest()[:8]}"


def view_of(folder: str, name: str) -> str:
    return f"{ident(database(folder))}.{ident(name)}"


def has_view(spark: SparkSession, folder: str, name: str) -> bool:
    return spark.catalog.databaseExists(database(folder)) and spark.catalog.tableExists(f"{database(folder)}.{name}")


# ---- arrivals ----------------------------------------------------------------------


def batches_of(spark: SparkSession, writer: str) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in names_in(spark, writer) if name.startswith("batch="))


def add_arrival(rows: DataFrame, spec: specs.TableSpec, table: str, source: str = "load", batch: int | None = None, small: bool = False) -> None:
    """Append rows to the table at path ``table``, sorted by storage partition and key.

    ``small`` arrivals, such as log rows, are only merged into few files.

    Each writer has its own ``source`` name and adds one batch at a time.  A writer that numbers its
    batches itself replaces what an earlier attempt at the same batch wrote.
    """
    spark, (part, expression) = rows.sparkSession, spec.storage
    writer = f"{table}/source={source}"
    number = max(batches_of(spark, writer), default=-1) + 1 if batch is None else batch
    out = rows.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns]).withColumn(part, F.expr(expression))
    out = out.hint("rebalance") if small else clustered(out, [part] if spec.partition_expr else [], spec.key)
    out.write.mode("errorifexists" if batch is None else "overwrite").parquet(f"{writer}/batch={number}")


def read_arrivals(spark: SparkSession, spec: specs.TableSpec, table: str, parts: list[int] | None = None) -> DataFrame:
    """All rows that ever arrived, or those of some storage partitions, whose row groups alone are then read."""
    part = spec.storage[0]
    schema = spec.schema.add("source", "string").add("batch", "long")
    rows = spark.read.schema(schema if part in spec.names else schema.add(part, "long")).parquet(table)
    return (rows if parts is None else rows.where(F.col(part).isin(parts))).select(*spec.names, "source", "batch")


def finished(spark: SparkSession, table: str) -> dict[str, int]:
    """The last whole batch of every writer; one that is still being written has no success marker yet."""
    out = {}
    for name in names_in(spark, table):
        if name.startswith("source="):
            whole = (n for n in reversed(batches_of(spark, f"{table}/{name}")) if path_exists(spark, f"{table}/{name}/batch={n}/_SUCCESS"))
            if (last := next(whole, None)) is not None:
                out[name.partition("=")[2]] = last
    return out


def after(folded: dict[str, int]) -> str:
    """SQL condition for arrivals later than the given batches."""
    cases = " ".join(f"WHEN {lit(source)} THEN batch > {n}" for source, n in folded.items())
    return f"CASE source {cases} ELSE true END" if cases else "true"


# ---- the view ------------------------------------------------------------------------


def define_view(spark: SparkSession, folder: str, spec: specs.TableSpec, kept: str = "", folded: dict[str, int] | None = None) -> None:
    """Switch readers to a kept table and the arrivals after ``folded``."""
    table, columns = f"{folder}/{spec.name}", ", ".join(map(ident, spec.names))
    stored = [kept] if kept else [f"parquet.`{table}.parquet`"] if path_exists(spark, f"{table}.parquet") else []
    texts = [f"SELECT {columns} FROM {s}" for s in stored] + [f"SELECT {columns} FROM parquet.`{table}` WHERE {after(folded or {})}"]
    properties = f"'kept' = {lit(kept)}, 'folded' = {lit(json.dumps(folded or {}))}"
    spark.sql(f"CREATE OR REPLACE VIEW {view_of(folder, spec.name)} TBLPROPERTIES ({properties}) AS {' UNION ALL '.join(texts)}")


def ensure_view(spark: SparkSession, folder: str, spec: specs.TableSpec) -> None:
    """Make the table's view if the catalog has none yet."""
    if not has_view(spark, folder, spec.name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ident(database(folder))}")
        table = f"{folder}/{spec.name}"
        if any(not name.startswith(("source=", "_", ".")) for name in names_in(spark, table)):
            raise ValueError(f"{table} holds files that were not added as arrivals; store them as {table}.parquet")
        none = f"{table}/source=none/batch=0"
        if not path_exists(spark, none):
            # A file without rows, so that the view has a schema before the first arrival.
            spark.createDataFrame([], spec.schema).write.parquet(none)
        define_view(spark, folder, spec)


def open_view(spark: SparkSession, folder: str, spec: specs.TableSpec) -> DataFrame:
    """The table as a view that shows new rows at once; made if the catalog has none yet."""
    folder = folder.rstrip("/")
    ensure_view(spark, folder, spec)
    return spark.table(view_of(folder, spec.name))


def partitions(spark: SparkSession, kept: str) -> dict[str, str]:
    """Where each partition of a kept table lies, from one listing of its files."""
    folders = {unquote(file.rpartition("/")[0]) for file in spark.table(kept).inputFiles()}
    return {at.rpartition("/")[2]: at for at in folders}


def value_in(partition: str) -> int | None:
    """The number in ``part=3``."""
    value = partition.partition("=")[2]
    return None if value == NULL_PARTITION else int(value)


def value_of(partition: str) -> str:
    """``part=3`` as SQL."""
    value = value_in(partition)
    return f"{ident(partition.partition('=')[0])} = {'null' if value is None else value}"


def fold(
    spark: SparkSession,
    folder: str,
    spec: specs.TableSpec,
    keep: Callable[[DataFrame], DataFrame],
    first: DataFrame | None = None,
    again: Iterable[int] = (),
    since: int | None = None,
) -> DataFrame:
    """Fold what has arrived into the table's kept rows, and return the table.

    ``keep`` reduces the rows of whole storage partitions.  It sees the partitions that something
    arrived in and those in ``again``; partitions below ``since`` are dropped.  ``first`` gives the rows of a
    table that has none yet.  One upkeep job runs at a time, while loads go on.
    """
    folder = folder.rstrip("/")
    ensure_view(spark, folder, spec)
    table, (part, expression) = f"{folder}/{spec.name}", spec.storage
    state = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {view_of(folder, spec.name)}").collect()}
    kept, folded, done = state["kept"], json.loads(state["folded"]), finished(spark, table)

    rows = read_arrivals(spark, spec, table).where(f"{after(folded)} AND NOT ({after(done)})").select(*spec.names)
    if not kept and first is None and path_exists(spark, f"{table}.parquet"):
        first = spark.read.parquet(f"{table}.parquet")
    if not kept and first is not None:
        rows = rows.unionByName(first.select(*spec.names))
    rows = rows.withColumn(part, F.expr(expression))
    living = F.lit(True) if since is None else F.col(part) >= since
    # At most one value for each storage partition.
    changed = {f"{part}={NULL_PARTITION if v is None else v}" for (v,) in rows.where(living).select(part).distinct().collect()}
    places = partitions(spark, kept) if kept else {}
    living_places = {p: at for p, at in places.items() if since is None or ((value := value_in(p)) is not None and value >= since)}
    changed |= {f"{part}={v}" for v in again} & set(places)
    if kept and not changed and living_places == places:
        return spark.table(view_of(folder, spec.name))

    if kept and changed:
        values = {value_in(p) for p in changed}
        own = F.col(part).isin(sorted(values - {None})) | (F.col(part).isNull() & F.lit(None in values))
        rows = rows.unionByName(spark.table(kept).where(own).select(*rows.columns))
    target = f"{folder}/{KEPT}/{spec.name}-{uuid.uuid4().hex}"
    if changed:
        out = keep(rows.where(living).select(*spec.names)).select(*spec.names).withColumn(part, F.expr(expression))
        # With that many partitions a task's time goes into files, not rows, so small tasks aren't merged.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        clustered(out, [part] if spec.partition_expr else [], spec.key, tasks if len(changed) > tasks else None).write.partitionBy(part).parquet(target)
    written = {name: f"{target}/{name}" for name in names_in(spark, target) if "=" in name}

    number = int(kept.rpartition("_")[2].strip("`")) + 1 if kept else 1
    following = view_of(folder, f"{spec.name}_kept_{number}")
    columns = ", ".join(f"{ident(c.name)} {c.dtype.simpleString()}" for c in spec.columns if c.name != part)
    kind = next((c.dtype.simpleString() for c in spec.columns if c.name == part), "bigint")
    spark.sql(f"CREATE TABLE {following} ({columns}, {ident(part)} {kind}) USING parquet PARTITIONED BY ({ident(part)}) LOCATION '{target}'")
    now = {p: at for p, at in living_places.items() if p not in changed} | written
    if now:
        spark.sql(f"ALTER TABLE {following} ADD " + " ".join(f"PARTITION ({value_of(p)}) LOCATION '{at}'" for p, at in now.items()))
    define_view(spark, folder, spec, following, {**folded, **done})
    # Readers that found the view before the switch may still ask for the table it named.
    spark.sql(f"DROP TABLE IF EXISTS {view_of(folder, f'{spec.name}_kept_{number - 2}')}")
    return spark.table(view_of(folder, spec.name))
