"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Results are grouped and deduplicated by arrival batches of this duration.
BATCH_INTERVAL = 10 * SECOND

# A delivery is late if it arrives more than this long after the post's event time.
LATENESS_THRESHOLD = 10 * MINUTE


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(ts: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), period_micros)


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def arrival_batch_id(received_at: Column | str = "received_at") -> Column:
    """Return a delivery's arrival batch ID."""
    return period_number(received_at, BATCH_INTERVAL)


def batch_start(batch_id: Column) -> Column:
    """Return the start timestamp of an arrival batch."""
    return F.timestamp_micros(batch_id * BATCH_INTERVAL)


def is_late(
    ts: Column | str = "ts", received_at: Column | str = "received_at"
) -> Column:
    """Return whether the delivery delay exceeds ``LATENESS_THRESHOLD``."""
    return elapsed_micros(ts, received_at) > LATENESS_THRESHOLD
