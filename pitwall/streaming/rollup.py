"""The per-minute load rollup maintained incrementally from the audit stream.

Every micro-batch adds partial counters to the minutes of its rows'
``started_at``; a row arriving days late still counts in its own minute,
because no watermark is used and the rollup is never finalised.  Partials are
arrivals of the rollup table, one batch each, so a retried batch replaces
itself instead of counting twice.  Readers always sum the partials per key, and
compaction folds them while the stream goes on.  The audit log's 30-day
retention does not touch the rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall import specs
from pitwall.plans.monitoring import rollup_1m, sum_partials
from pitwall.sources.growing import add_arrival
from pitwall.sources.tables import read_table

SPEC = specs.ROLLUP_1M


def start_rollup(audit_rows: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the rollup table of ``folder`` current from a stream of the audit log."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_arrival(rollup_1m(batch), SPEC, f"{folder}/{SPEC.name}", "stream", batch_id, small=True)

    writer = audit_rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("rollup_1m_stream")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The current rollup of ``folder``: all its partial rows, summed per key."""
    return sum_partials(read_table(spark, folder, SPEC.name))
