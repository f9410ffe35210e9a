"""Loading CSV sources: the static load of dimensions and the event backfill through topics.

Both read CSV files as text lines ``(path, line_no, line)`` and conform them
with :mod:`pitwall.operators.csvtext`.  Lines are parsed once, into typed rows in
a working folder; these are checked file by file, and only then published.

**Static load.**  Files of drivers, constructors, circuits and races run in
that table order, then by path.  A file that lacks a declared column, or
has a NULL or out-of-range value in a NOT NULL column, fails whole, and so does
a table without a file; the first failure ends the run and later files are not
loaded.  The rows of a table's accepted files are appended as one arrival, each file
stamped with its own ``loaded_at``.  Every processed file logs one audit
batch; a failure also logs an error sharing the batch id and ends the run's
status with ``failed``.

**Event backfill.**  The results, qualifying, lap_times and pit_stops files
are cut, per table in ``(path, line_no)`` order, into consecutive batches of
``batch_size`` (see :mod:`pitwall.operators.batches`).  Each row becomes one
keyed message: the key is the row's content-addressed event id, the value
the JSON envelope (``event_id, run_id, source_file, published_at``) plus the
row with NULLs written out.  Messages are written to the table's topic as a
Kafka sink would receive them; offline the topic is a folder of Parquet
files with Kafka's record columns, which the ingestion streams read.  All
batches of a table go out in one distributed write, so they share its start
and finish times, while their messages are stamped a millisecond apart; consumers pace themselves (``maxOffsetsPerTrigger`` /
``maxFilesPerTrigger``) instead of the producer sleeping between batches.

**Archive import.**  All eight tables' files go straight into raw tables: every
good file, or nothing at all if a table has no file.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import specs
from pitwall.functions.ids import with_event_id
from pitwall.functions.jsontext import json_object_sql, json_string_sql, json_value_sql
from pitwall.functions.sqltext import ident, lit
from pitwall.operators.batches import batch_of, check_batch_size, number_in_order, number_lines
from pitwall.operators.csvtext import Sources, conform_lines, folder_of, read_sources
from pitwall.plans.audit import AuditLog, elapsed_ms
from pitwall.session import new_work_dir, path_exists
from pitwall.sources.growing import add_arrival


class LoadError(Exception):
    """A source file or table that cannot be loaded as declared."""


@dataclass(frozen=True)
class FileCheck:
    """What parsing a file found."""

    path: str
    records: int
    bad_records: int
    first_line: int | None
    last_line: int | None
    missing: list[str]

    @property
    def fault(self) -> str | None:
        """Why the file can't be loaded."""
        if self.missing:
            return f"missing required columns {', '.join(self.missing)}"
        if self.bad_records:
            return f"{self.bad_records} rows with surplus fields, an open quote, or NULL or out-of-range values in NOT NULL columns"
        return None


@dataclass(frozen=True)
class Parsed:
    """A table's typed rows in a working folder, and its files in path order."""

    spec: specs.TableSpec
    rows: DataFrame
    files: list[FileCheck]


def parse_table(sources: Sources, spec: specs.TableSpec, work: str, keep_double: bool = False) -> Parsed:
    """Parse all lines of a table once and check every file."""
    spark, path = sources.records.sparkSession, f"{work}/{spec.name}"
    conform_lines(sources, spec, keep_double).write.parquet(path)
    rows = spark.read.parquet(path)
    found = rows.groupBy("path").agg(F.count("*").alias("n"), F.count_if(~F.col("row_ok")).alias("bad"), F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    # One row for each file, as in a file listing.
    counts = {r["path"]: tuple(r)[1:] for r in found.collect()}
    return Parsed(spec, rows, [FileCheck(f.path, *counts.get(f.path, (0, 0, None, None)), f.missing(spec)) for f in sources.of(spec.name)])


def parse_tables(lines: DataFrame, tables: Sequence[specs.TableSpec], keep_double: bool = False) -> list[Parsed]:
    """Parse tables side by side."""
    sources, work = read_sources(lines), new_work_dir(lines.sparkSession, "parsed")
    with ThreadPoolExecutor(len(tables)) as pool:
        return list(pool.map(lambda spec: parse_table(sources, spec, work, keep_double), tables))


def in_order(parsed: Parsed) -> DataFrame:
    """The rows with their ``row_number`` from 1, by path and line."""
    if any(f.records and (f.first_line, f.last_line) != (2, f.records + 1) for f in parsed.files):
        return number_in_order(parsed.rows, [], ["path", "line_no"])
    # Every line after the header is a record: a row's number follows from its line and the files before.
    before = list(accumulate((f.records for f in parsed.files), initial=-1))
    offsets = parsed.rows.sparkSession.createDataFrame([(f.path, n) for f, n in zip(parsed.files, before)], "path string, before long")
    return parsed.rows.join(offsets, "path").withColumn("row_number", F.col("before") + F.col("line_no"))


def append_files(parsed: Parsed, files: Sequence[FileCheck], raw_root: str, started: dt.datetime) -> None:
    """Append the rows of some files to the raw table.

    Stamps rise in path order, so a correction in a later file is the newer version.
    """
    spark = parsed.rows.sparkSession
    stamps = [(f.path, epoch_micros(started) // 1000 + i) for i, f in enumerate(files)]
    loaded = spark.createDataFrame(stamps, "path string, ms long").select("path", F.timestamp_millis("ms").alias("loaded_at"))
    add_arrival(parsed.rows.join(loaded, "path"), parsed.spec, f"{raw_root}/{parsed.spec.name}")


def static_load(
    spark: SparkSession,
    lines: DataFrame,
    raw_root: str,
    audit: AuditLog,
    run_id: str | None = None,
) -> DataFrame:
    """Load the dimension CSV files into raw tables; returns one report row per processed file."""
    run_id = run_id or str(uuid.uuid4())
    clock = audit.clock
    report: list[tuple] = []

    def load(parsed: Parsed) -> None:
        table, started = parsed.spec.name, clock()
        good = parsed.files[: next((i for i, f in enumerate(parsed.files) if f.fault), None)]
        try:
            if good:
                append_files(parsed, good, raw_root, started)
        except Exception as err:
            audit.failed_batch(run_id, table, table, started, err)
            raise
        for f in good:
            audit.batch(run_id, f.path, table, f.records, started, clock(), "success")
            report.append((table, f.path, f.records, "success"))
        if not parsed.files or len(good) < len(parsed.files):
            source, fault = (parsed.files[len(good)].path, parsed.files[len(good)].fault) if parsed.files else (table, "no source file")
            err = LoadError(f"{source}: {fault}")
            audit.failed_batch(run_id, source, table, started, err)
            if parsed.files:
                report.append((table, source, 0, "failed"))
            raise err

    try:
        with audit.run("load_static", run_id):
            # In order: nothing is loaded after a failure.
            for parsed in parse_tables(lines, specs.STATIC_TABLES):
                load(parsed)
    except LoadError:
        pass
    return spark.createDataFrame(report, "target_table string, path string, rows_loaded bigint, status string")


def archive_import(spark: SparkSession, lines: DataFrame, raw_root: str, audit: AuditLog, run_id: str | None = None) -> DataFrame:
    """Load every good CSV file of all raw tables, or nothing if a table has no file.

    One report row per file, and one for each table without any: ``missing``, ``skipped``, ``loaded`` or ``refused``.
    """
    run_id = run_id or str(uuid.uuid4())
    clock = audit.clock
    report: list[tuple] = []

    def refuse(table: str, path: str | None, fault: str) -> None:
        audit.failed_batch(run_id, path or table, table, clock(), LoadError(f"{path or table}: {fault}"))

    try:
        with audit.run("archive_import", run_id):
            tables = parse_tables(lines, list(specs.RAW_TABLES.values()))
            absent = [p.spec.name for p in tables if not p.files]
            for parsed in tables:
                table, started = parsed.spec.name, clock()
                if table in absent:
                    refuse(table, None, "no source file")
                    report.append((table, None, "missing", 0))
                if absent:
                    report += [(table, f.path, "skipped", 0) for f in parsed.files]
                    continue
                good = [f for f in parsed.files if not f.fault]
                if good:
                    append_files(parsed, good, raw_root, started)
                for f in parsed.files:
                    if f.fault:
                        refuse(table, f.path, f.fault)
                        report.append((table, f.path, "refused", 0))
                    else:
                        audit.batch(run_id, f.path, table, f.records, started, clock(), "success")
                        report.append((table, f.path, "loaded", f.records))
            faulty = sum(status in ("missing", "refused") for _, _, status, _ in report)
            if faulty:
                raise LoadError(f"{faulty} files or tables were not loaded")
    except LoadError:
        pass
    return spark.createDataFrame(report, "target_table string, path string, status string, rows_loaded bigint")


# ---- event backfill ------------------------------------------------------------

EVENT_TABLE_NAMES = tuple(s.name for s in specs.EVENT_TABLES)
PUBLISHED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("batch_number", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def select_tables(tables: str | Sequence[str] | None) -> list[specs.TableSpec]:
    """``None`` or ``'all'`` for every event table, else the named ones; unknown names fail."""
    if tables is None or tables == "all":
        return list(specs.EVENT_TABLES)
    names = [tables] if isinstance(tables, str) else list(tables)
    unknown = [n for n in names if n not in EVENT_TABLE_NAMES]
    if unknown:
        raise ValueError(f"unknown event tables {unknown}; expected some of {list(EVENT_TABLE_NAMES)}")
    return [s for s in specs.EVENT_TABLES if s.name in names]


def epoch_micros(t: dt.datetime) -> int:
    return round(t.timestamp() * 1_000_000)


def event_messages(rows: DataFrame, spec: specs.TableSpec, run_id: str, first_published: dt.datetime, topic: str) -> DataFrame:
    """Conformed, numbered rows of one table as keyed messages (plus path, line_no, batch_number).

    Each batch is published a millisecond after the one before, so its
    corrections are the newer versions.

    Floating-point columns are still doubles here, as the publisher holds them.
    """
    data = spec.data_columns
    published = f"timestamp_micros({epoch_micros(first_published)} + (batch_number - 1) * 1000)"
    value = json_object_sql(
        [
            ("event_id", json_string_sql("event_id")),
            ("run_id", json_string_sql(lit(run_id))),
            ("source_file", json_string_sql(lit(f"{spec.name}.csv"))),
            ("published_at", json_string_sql(f"date_format({published}, '{PUBLISHED_AT_FORMAT}')")),
        ]
        + [(c.name, json_value_sql(ident(c.name), T.DoubleType() if c.is_float else c.dtype)) for c in data],
        compact=False,
    )
    with_id = with_event_id(rows, spec)
    return with_id.selectExpr(
        "path", "line_no", f"{lit(topic)} AS topic", "event_id", "batch_number", f"{value} AS value", "row_number", f"{published} AS published_at"
    )


def write_topic(
    messages: DataFrame, topic: str, topic_root: str, first_offset: int = 0, fmt: str = "files", options: dict | None = None
) -> None:
    """Write keyed messages to their topic.

    ``fmt="kafka"`` uses Spark's Kafka sink (``options`` carry
    ``kafka.bootstrap.servers``); ``"files"`` writes Parquet with Kafka's
    record columns under ``<topic_root>/<topic>/``, one partition per topic
    with offsets in publish order, which keeps corrections in arrival order,
    and notes which source line and batch each record came from.
    """
    keyed = messages.select(
        F.encode("event_id", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic",
        "row_number", "published_at", "path", "line_no", "batch_number",
    )
    if fmt == "kafka":
        keyed.select("key", "value", "topic").write.format("kafka").options(**(options or {})).save()
        return
    if fmt != "files":
        raise ValueError("fmt must be 'files' or 'kafka'")
    records = keyed.select(
        "key", "value", "topic", F.lit(0).alias("partition"), (F.col("row_number") - 1 + first_offset).alias("offset"),
        F.col("published_at").alias("timestamp"), "path", "line_no", "batch_number",
    )
    records.sortWithinPartitions("offset").write.mode("append").parquet(f"{topic_root}/{topic}")


def topic_end(spark: SparkSession, path: str) -> tuple[int, dt.datetime | None]:
    """The next free offset of a topic kept as files, and the time of its last record."""
    if not path_exists(spark, path):
        return 0, None
    last = spark.read.parquet(path).agg(F.max("offset"), F.unix_micros(F.max("timestamp"))).first()
    if last[0] is None:
        return 0, None
    return last[0] + 1, dt.datetime.fromtimestamp(last[1] / 1_000_000, dt.timezone.utc)


def event_backfill(
    spark: SparkSession,
    lines: DataFrame,
    topic_root: str,
    audit: AuditLog,
    run_id: str | None = None,
    batch_size: int = 1000,
    tables: str | Sequence[str] | None = None,
    fmt: str = "files",
    options: dict | None = None,
) -> DataFrame:
    """Publish event tables' CSV rows as keyed JSON messages in numbered batches under one run."""
    check_batch_size(batch_size)
    chosen = select_tables(tables)
    run_id = run_id or str(uuid.uuid4())
    clock = audit.clock

    def publish(parsed: Parsed) -> DataFrame:
        spec, started = parsed.spec, clock()
        source = f"{spec.name}.csv"
        faults = [f"{f.path}: {f.fault}" for f in parsed.files if f.fault] if parsed.files else [f"{spec.name}: no source file"]
        if faults:
            more = f" ({len(faults) - 1} more files fail)" if len(faults) > 1 else ""
            err = LoadError(faults[0] + more)
            audit.failed_batch(run_id, source, spec.name, started, err)
            raise err
        numbered = in_order(parsed).withColumn("batch_number", batch_of(F.col("row_number"), batch_size))
        topic = specs.topic_for(spec.name)
        offset, latest = topic_end(spark, f"{topic_root}/{topic}") if fmt == "files" else (0, None)
        begin = started if latest is None else max(started, latest + dt.timedelta(milliseconds=1))
        messages = event_messages(numbered, spec, run_id, begin, topic)
        try:
            write_topic(messages, topic, topic_root, offset, fmt, options)
        except Exception as err:
            audit.failed_batch(run_id, source, spec.name, started, err)
            raise
        finished = clock()
        # All batches are full but the last.
        total = sum(f.records for f in parsed.files)
        rows_in_batch = F.least(F.lit(batch_size), F.lit(total) - F.col("id") * batch_size)
        per_batch = spark.range(-(-total // batch_size)).select(
            F.expr("uuid()").alias("batch_id"),
            F.lit(run_id).alias("run_id"),
            F.lit(source).alias("source_name"),
            F.lit("raw").alias("target_database"),
            F.lit(spec.name).alias("target_table"),
            rows_in_batch.cast("long").alias("rows_loaded"),
            F.lit(started).cast("timestamp").alias("started_at"),
            F.lit(finished).cast("timestamp").alias("finished_at"),
            F.lit(elapsed_ms(started, finished)).cast("long").alias("duration_ms"),
            F.lit("success").alias("status"),
            F.lit("").alias("error_message"),
            F.lit(clock()).cast("timestamp").alias("created_at"),
        )
        audit.batches_from(per_batch)
        if fmt == "files":
            # Earlier records of the topic may lack the columns that say where a record came from.
            origin = "path string, line_no long, batch_number long"
            schema = T.StructType([*specs.TOPIC_RECORD_SCHEMA, *T.StructType.fromDDL(origin)])
            stored = spark.read.schema(schema).parquet(f"{topic_root}/{topic}").where(F.col("offset") >= offset)
            messages = stored.withColumn("event_id", F.decode("key", "UTF-8")).withColumn("value", F.decode("value", "UTF-8"))
        return messages.select(*BACKFILL_SCHEMA.names)

    published: list[DataFrame] = []
    try:
        with audit.run("replay_loader", run_id):
            # Floats stay doubles, as the event ids need them.
            tables = parse_tables(lines, chosen, keep_double=True)
            sound = next((i for i, p in enumerate(tables) if not p.files or any(f.fault for f in p.files)), len(tables))
            # Tables before the first faulty one go out side by side; nothing after it does.
            with ThreadPoolExecutor(len(tables)) as pool:
                published = list(pool.map(publish, tables[:sound]))
            for parsed in tables[sound : sound + 1]:
                publish(parsed)
    except LoadError:
        pass
    return reduce(DataFrame.unionByName, published, spark.createDataFrame([], BACKFILL_SCHEMA))


def check_source_files(lines: DataFrame) -> DataFrame:
    """Before a load: one row per CSV file, and one per raw table that has none, with what would fail."""
    report: list[tuple] = []
    for parsed in parse_tables(lines, list(specs.RAW_TABLES.values())):
        table = parsed.spec.name
        report += [(table, f.path, f.records, sorted(f.missing), None if f.missing else f.bad_records, not f.fault) for f in parsed.files]
        if not parsed.files:
            report.append((table, None, 0, None, None, False))
    schema = "target_table string, path string, records bigint, missing_columns array<string>, bad_records bigint, loadable boolean"
    return lines.sparkSession.createDataFrame(report, schema)


def replay_batch_plan(lines: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Per event table and batch: rows and the first and last source line of the batch."""
    check_batch_size(batch_size)
    rows = lines.where(F.col("line_no") > 1).select(
        folder_of(F.col("path")).alias("target_table"), "path", "line_no"
    ).where(F.col("target_table").isin(*EVENT_TABLE_NAMES))
    numbered = number_lines(rows, "target_table")
    b = numbered.withColumn("batch_number", batch_of(F.col("row_number"), batch_size))
    agg = b.groupBy("target_table", "batch_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("path", "line_no")).alias("first"),
        F.max(F.struct("path", "line_no")).alias("last"),
    )
    return agg.select(
        "target_table", "batch_number", "rows",
        F.col("first.path").alias("first_path"), F.col("first.line_no").alias("first_line_no"),
        F.col("last.path").alias("last_path"), F.col("last.line_no").alias("last_line_no"),
    )


REPLAY_BATCH_PLAN_SQL = """
SELECT target_table, batch_number, count(*) AS rows,
       arg_min(path, row_number) AS first_path, arg_min(line_no, row_number) AS first_line_no,
       arg_max(path, row_number) AS last_path, arg_max(line_no, row_number) AS last_line_no
FROM (SELECT split_part(path, '/', -2) AS target_table, path, line_no,
             row_number() OVER (PARTITION BY split_part(path, '/', -2) ORDER BY path, line_no) AS row_number,
             (row_number() OVER (PARTITION BY split_part(path, '/', -2) ORDER BY path, line_no) - 1) // 1000 + 1 AS batch_number
      FROM source_lines
      WHERE line_no > 1 AND split_part(path, '/', -2) IN ('results', 'qualifying', 'lap_times', 'pit_stops'))
GROUP BY 1, 2
"""
