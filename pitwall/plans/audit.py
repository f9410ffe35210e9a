"""The loader's audit log: batches, errors and run status, stored by month.

Rows are appended; retention (30 days) is applied by the upkeep job.  A
failed batch and its error share one ``batch_id``.  Run status rows follow
``started`` then ``finished`` or ``failed``; ``details`` is the run id, or
``run_id=<id>; error=<text>`` on failure.  Batch rows of a distributed
publish are derived from a DataFrame (one row per batch) rather than built
on the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import specs
from pitwall.sources.growing import add_arrival
from pitwall.sources.tables import read_table

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def elapsed_ms(start: dt.datetime, end: dt.datetime) -> int:
    """Whole milliseconds between two instants, truncated."""
    delta = end - start
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def millis(ts: dt.datetime) -> dt.datetime:
    """Truncate to the millisecond (the stored precision of load stamps)."""
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


@dataclass
class AuditLog:
    """Audit tables under ``root``.

    Rows built on the driver, and batch rows derived from data, are buffered
    and written in one append per table when a run ends (successfully or
    not) or on :meth:`flush`, so a run costs at most three small writes.
    """

    spark: SparkSession
    root: str
    clock: Clock = field(default=utc_now)
    _pending: dict = field(default_factory=dict, repr=False)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _buffer(self, table: str, row: tuple) -> None:
        self._pending.setdefault(table, []).append(row)

    def flush(self) -> None:
        """Write buffered rows, one append per audit table."""
        pending, self._pending = self._pending, {}
        for table, items in pending.items():
            spec = specs.spec(table)
            rows = [i for i in items if isinstance(i, tuple)]
            frames = [i for i in items if not isinstance(i, tuple)]
            out = self.spark.createDataFrame(rows, spec.schema) if rows else None
            for f in frames:
                f = f.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns])
                out = f if out is None else out.unionByName(f)
            if out is not None:
                add_arrival(out, spec, self.path(table), "log", small=True)

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    # ---- rows built on the driver (a handful per run) ----

    def batch(
        self,
        run_id: str,
        source: str,
        target: str,
        rows: int,
        started: dt.datetime,
        finished: dt.datetime,
        status: str,
        error: str = "",
        batch_id: str | None = None,
        target_database: str = "raw",
    ) -> str:
        if status not in ("success", "failed"):
            raise ValueError("status must be 'success' or 'failed'")
        batch_id = batch_id or str(uuid.uuid4())
        row = (
            batch_id, run_id, source, target_database, target, int(rows), started, finished,
            elapsed_ms(started, finished), status, error, self.clock(),
        )
        self._buffer("load_batches", row)
        return batch_id

    def error(
        self,
        run_id: str,
        source: str,
        target: str,
        message: str,
        details: str,
        batch_id: str | None = None,
        target_database: str = "raw",
    ) -> str:
        error_id = str(uuid.uuid4())
        row = (error_id, run_id, batch_id, source, target_database, target, message, details, self.clock())
        self._buffer("load_errors", row)
        return error_id

    def failed_batch(self, run_id: str, source: str, target: str, started: dt.datetime, exc: BaseException) -> str:
        """A zero-row failed batch and an error row sharing its ``batch_id``."""
        message = f"{type(exc).__name__}: {exc}"
        batch_id = self.batch(run_id, source, target, 0, started, self.clock(), "failed", message)
        self.error(run_id, source, target, message, repr(exc), batch_id)
        return batch_id

    def status(self, component: str, status: str, message: str, details: str = "") -> None:
        self._buffer("run_status", (self.clock(), component, status, message, details))

    @contextmanager
    def run(self, component: str, run_id: str):
        """``started``, then ``finished`` or ``failed`` (with the error) around a job."""
        self.status(component, "started", f"{component} started", run_id)
        try:
            yield
        except Exception as exc:
            self.status(component, "failed", f"{component} failed", f"run_id={run_id}; error={exc}")
            raise
        else:
            self.status(component, "finished", f"{component} finished", run_id)
        finally:
            self.flush()

    # ---- rows derived from data ----

    def batches_from(self, per_batch: DataFrame) -> None:
        """Add batch rows given as a DataFrame shaped like ``load_batches`` (written on flush)."""
        self._buffer("load_batches", per_batch)
