"""Column expressions for match time and arrival time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlytics.codes import PERIOD_START_MINUTES

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_finite(value: str) -> Column:
    """Return whether a double is neither infinite nor NaN, or null for null input."""
    return F.expr(f"abs({value}) < double('Infinity')")


def exact_minute() -> Column:
    """Return an event's fractional match minute, or null if ``match_period`` or ``event_sec`` is invalid.

    First-half stoppage time is capped at minute 45, so it never overlaps the second half.
    """
    when_clauses = " ".join(
        f"WHEN '{period}' THEN {start}"
        for period, start in PERIOD_START_MINUTES.items()
    )
    minute = f"event_sec / 60 + CASE match_period {when_clauses} END"
    capped_minute = f"IF(match_period = '1H', least({minute}, {PERIOD_START_MINUTES['2H']}), {minute})"
    return F.when(is_finite("event_sec"), F.expr(capped_minute))


def match_minute() -> Column:
    """Return :func:`exact_minute` rounded down to a whole minute."""
    return F.floor(exact_minute())


def abs_diff_millis(first_sec: Column, second_sec: Column) -> Column:
    """Return the absolute difference between two times given in seconds, rounded to whole milliseconds."""
    return F.floor(F.abs(second_sec - first_sec) * 1000 + 0.5)


def epoch_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch, regardless of the session time zone."""
    return F.expr(f"bigint(CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6)) * 1000000)")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({timestamp})")


def window_index(timestamp: str, seconds: int) -> Column:
    """Return the index of the tumbling window containing a TIMESTAMP_NTZ, counted from the Unix epoch."""
    return F.expr(
        f"floor(floor(CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6))) / {seconds}D)"
    )


def window_start(timestamp: str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr(f"INTERVAL '{seconds}' SECOND") * window_index(
        timestamp, seconds
    )
