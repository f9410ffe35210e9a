"""Time-to-live for audit logs.

A row expires once its timestamp, truncated to the second, plus the
retention period is at or before ``now``.  Audit tables are stored
partitioned by month, so whole months that lie entirely past the horizon are
dropped without reading them and only the boundary month is filtered and
rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETENTION_DAYS = 30


def expiry_horizon(now: dt.datetime, days: int = RETENTION_DAYS) -> dt.datetime:
    """Rows stamped (to the second) at or before this instant have expired at ``now``."""
    return now - dt.timedelta(days=days)


def alive(ts: Column, now: dt.datetime, days: int = RETENTION_DAYS) -> Column:
    """True for rows still inside the retention period at ``now``.

    ``trunc_second(ts) + days > now``  ⟺  ``trunc_second(ts) > now - days``
    ⟺ ``ts >= trunc_second(now - days) + 1s`` when ``now - days`` is whole
    seconds; written with the truncation so it is exact for any ``now``.
    """
    horizon = F.lit(expiry_horizon(now, days)).cast("timestamp")
    return F.date_trunc("second", ts) > horizon


def expire_rows(df: DataFrame, ts_col: str, now: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """The rows that remain after applying the retention at ``now``, unchanged."""
    # The coarse bound lets Parquet skip row groups; the exact test follows.
    coarse = F.col(ts_col) >= F.lit(expiry_horizon(now, days) - dt.timedelta(seconds=1)).cast("timestamp")
    return df.where(coarse & alive(F.col(ts_col), now, days))


def month_key(ts: Column) -> Column:
    """Storage partition of audit rows: ``yyyymm`` of the timestamp."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def first_living_month(now: dt.datetime, days: int = RETENTION_DAYS) -> int:
    """The earliest month (``yyyymm``) that can hold a row inside the retention period at ``now``."""
    first = expiry_horizon(now, days).replace(microsecond=0) + dt.timedelta(seconds=1)
    return first.year * 100 + first.month
