"""Declarations of every table the platform stores.

One :class:`TableSpec` per table is the single source for the Spark schema,
nullability, unsigned ranges, business key, storage partition, the CSV header
spellings and the topic name.  Operators take the spec instead of repeating
column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Unsigned ranges of the stored integer widths.
U8 = (0, 255)
U16 = (0, 65_535)
U32 = (0, 4_294_967_295)


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    nullable: bool = False
    range: tuple[int, int] | None = None

    @property
    def is_integral(self) -> bool:
        return isinstance(self.dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))

    @property
    def is_float(self) -> bool:
        return isinstance(self.dtype, (T.FloatType, T.DoubleType))


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    version: str = "loaded_at"
    # Storage partition as a SQL expression over the row, or None.
    partition_expr: str | None = None
    partition_col: str | None = None
    # CSV header spellings that differ from the stored column names.
    header_renames: dict[str, str] = field(default_factory=dict)
    # Columns parsed as dates from CSV text.
    date_columns: tuple[str, ...] = ()
    topic: str | None = None

    @property
    def storage(self) -> tuple[str, str]:
        """Storage partition column and its SQL expression; other tables have one partition."""
        return (self.partition_col, self.partition_expr) if self.partition_expr else ("part", "0")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def data_columns(self) -> tuple[Col, ...]:
        """Columns a source row carries, i.e. everything but the version stamp."""
        return tuple(c for c in self.columns if c.name != self.version)

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.data_columns if not c.nullable]


LONG, INT, STR, DBL, FLT = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.FloatType()
DATE, TS = T.DateType(), T.TimestampType()

# camelCase CSV headers and the stored snake_case names they map to, for every file.
CAMEL_CASE_HEADERS = {
    "driverId": "driver_id",
    "driverRef": "driver_ref",
    "constructorId": "constructor_id",
    "constructorRef": "constructor_ref",
    "circuitId": "circuit_id",
    "circuitRef": "circuit_ref",
    "raceId": "race_id",
    "resultId": "result_id",
    "qualifyId": "qualify_id",
    "positionText": "position_text",
    "positionOrder": "position_order",
    "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
    "statusId": "status_id",
}

_LOADED = Col("loaded_at", TS)
_RACE_PART = "race_id div 100"


def _month(column: str) -> dict[str, str]:
    """Stored by month, as ``yyyymm``."""
    return {"partition_expr": f"year({column}) * 100 + month({column})", "partition_col": "month"}


DRIVERS = TableSpec(
    "drivers",
    (
        Col("driver_id", LONG, range=U32),
        Col("driver_ref", STR),
        Col("number", INT, True, U16),
        Col("code", STR, True),
        Col("forename", STR),
        Col("surname", STR),
        Col("dob", DATE, True),
        Col("nationality", STR),
        Col("url", STR),
        _LOADED,
    ),
    key=("driver_id",),
    date_columns=("dob",),
)

CONSTRUCTORS = TableSpec(
    "constructors",
    (
        Col("constructor_id", LONG, range=U32),
        Col("constructor_ref", STR),
        Col("name", STR),
        Col("nationality", STR),
        Col("url", STR),
        _LOADED,
    ),
    key=("constructor_id",),
)

CIRCUITS = TableSpec(
    "circuits",
    (
        Col("circuit_id", LONG, range=U32),
        Col("circuit_ref", STR),
        Col("name", STR),
        Col("location", STR),
        Col("country", STR),
        Col("lat", DBL),
        Col("lng", DBL),
        Col("alt", INT, True),
        Col("url", STR),
        _LOADED,
    ),
    key=("circuit_id",),
)

RACES = TableSpec(
    "races",
    (
        Col("race_id", LONG, range=U32),
        Col("year", INT, range=U16),
        Col("round", INT, range=U8),
        Col("circuit_id", LONG, range=U32),
        Col("name", STR),
        Col("race_date", DATE),
        Col("race_time", STR, True),
        Col("url", STR),
        _LOADED,
    ),
    key=("race_id",),
    partition_expr="year",
    partition_col="year",
    header_renames={"date": "race_date", "time": "race_time"},
    date_columns=("race_date",),
)

RESULTS = TableSpec(
    "results",
    (
        Col("result_id", LONG, range=U32),
        Col("race_id", LONG, range=U32),
        Col("driver_id", LONG, range=U32),
        Col("constructor_id", LONG, range=U32),
        Col("number", INT, True, U16),
        Col("grid", INT),
        Col("position", INT, True, U8),
        Col("position_text", STR, True),
        Col("position_order", INT, range=U8),
        Col("points", FLT),
        Col("laps", INT, range=U16),
        Col("time", STR, True),
        Col("milliseconds", LONG, True, U32),
        Col("fastest_lap", INT, True, U16),
        Col("rank", INT, True, U8),
        Col("fastest_lap_time", STR, True),
        Col("fastest_lap_speed", FLT, True),
        Col("status_id", LONG, range=U32),
        _LOADED,
    ),
    key=("result_id",),
    partition_expr=_RACE_PART,
    partition_col="race_part",
    topic="f1.raw.results.v1",
)

LAP_TIMES = TableSpec(
    "lap_times",
    (
        Col("race_id", LONG, range=U32),
        Col("driver_id", LONG, range=U32),
        Col("lap", INT, range=U16),
        Col("position", INT, range=U8),
        Col("lap_time", STR),
        Col("milliseconds", LONG, range=U32),
        _LOADED,
    ),
    key=("race_id", "driver_id", "lap"),
    partition_expr=_RACE_PART,
    partition_col="race_part",
    header_renames={"time": "lap_time"},
    topic="f1.raw.lap-times.v1",
)

PIT_STOPS = TableSpec(
    "pit_stops",
    (
        Col("race_id", LONG, range=U32),
        Col("driver_id", LONG, range=U32),
        Col("stop", INT, range=U8),
        Col("lap", INT, range=U16),
        Col("pit_time", STR),
        Col("duration", STR),
        Col("milliseconds", LONG, range=U32),
        _LOADED,
    ),
    key=("race_id", "driver_id", "stop"),
    partition_expr=_RACE_PART,
    partition_col="race_part",
    header_renames={"time": "pit_time"},
    topic="f1.raw.pit-stops.v1",
)

QUALIFYING = TableSpec(
    "qualifying",
    (
        Col("qualify_id", LONG, range=U32),
        Col("race_id", LONG, range=U32),
        Col("driver_id", LONG, range=U32),
        Col("constructor_id", LONG, range=U32),
        Col("number", INT, range=U16),
        Col("position", INT, range=U8),
        Col("q1", STR, True),
        Col("q2", STR, True),
        Col("q3", STR, True),
        _LOADED,
    ),
    key=("qualify_id",),
    partition_expr=_RACE_PART,
    partition_col="race_part",
    topic="f1.raw.qualifying.v1",
)

# Loaded from CSV files directly.
STATIC_TABLES = (DRIVERS, CONSTRUCTORS, CIRCUITS, RACES)
# Published to topics and landed by the ingestion streams.
EVENT_TABLES = (RESULTS, QUALIFYING, LAP_TIMES, PIT_STOPS)
# All raw tables in their reporting order.
RAW_TABLES = {s.name: s for s in (DRIVERS, CONSTRUCTORS, CIRCUITS, RACES, RESULTS, QUALIFYING, LAP_TIMES, PIT_STOPS)}
TOPICS = {s.topic: s for s in EVENT_TABLES}

# Audit tables of the loader.
LOAD_BATCHES = TableSpec(
    "load_batches",
    (
        Col("batch_id", STR),
        Col("run_id", STR),
        Col("source_name", STR),
        Col("target_database", STR),
        Col("target_table", STR),
        Col("rows_loaded", LONG),
        Col("started_at", TS),
        Col("finished_at", TS),
        Col("duration_ms", LONG),
        Col("status", STR),
        Col("error_message", STR),
        Col("created_at", TS),
    ),
    key=("source_name", "target_table", "started_at", "batch_id"),
    version="created_at",
    **_month("started_at"),
)

LOAD_ERRORS = TableSpec(
    "load_errors",
    (
        Col("error_id", STR),
        Col("run_id", STR),
        Col("batch_id", STR, True),
        Col("source_name", STR),
        Col("target_database", STR),
        Col("target_table", STR),
        Col("error_message", STR),
        Col("error_details", STR),
        Col("occurred_at", TS),
    ),
    key=("source_name", "target_table", "occurred_at", "error_id"),
    version="occurred_at",
    **_month("occurred_at"),
)

RUN_STATUS = TableSpec(
    "run_status",
    (
        Col("status_time", TS),
        Col("component", STR),
        Col("status", STR),
        Col("message", STR),
        Col("details", STR),
    ),
    key=("component", "status_time"),
    version="status_time",
    **_month("status_time"),
)

ROLLUP_1M = TableSpec(
    "loader_stats_1m",
    (
        Col("minute", TS),
        Col("source_name", STR),
        Col("target_table", STR),
        Col("rows_loaded", LONG),
        Col("batches_count", LONG),
        Col("success_count", LONG),
        Col("failed_count", LONG),
        Col("total_duration_ms", LONG),
    ),
    key=("minute", "source_name", "target_table"),
    version="minute",
    **_month("minute"),
)

# Topic record columns as a Kafka consumer receives them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", STR, False),
        T.StructField("partition", INT, False),
        T.StructField("offset", LONG, False),
        T.StructField("timestamp", TS, False),
    ]
)

# Envelope fields a publisher writes in front of the row.
ENVELOPE_FIELDS = ("event_id", "run_id", "source_file", "published_at")

TOPIC_PREFIX = "f1"


def topic_for(table: str, prefix: str = TOPIC_PREFIX) -> str:
    """Topic name of an event table: ``<prefix>.raw.<table with hyphens>.v1``."""
    return f"{prefix}.raw.{table.replace('_', '-')}.v1"


def spec(name: str) -> TableSpec:
    if name in RAW_TABLES:
        return RAW_TABLES[name]
    for s in (LOAD_BATCHES, LOAD_ERRORS, RUN_STATUS, ROLLUP_1M):
        if s.name == name:
            return s
    raise KeyError(f"unknown table {name!r}")
