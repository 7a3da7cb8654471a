"""Predicates and time helpers.

Null handling follows SQL three-valued logic on purpose: a payment whose
approval, fraud flag or whole fraud assessment is unknown is *not* a
legitimate decline, and a row with an unknown creation time is in no year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legit_decline(approved="approved", is_fraud="fraud_check.is_fraud") -> Column:
    """Declined and assessed as not fraud.

    Evaluates to null (so a ``where`` drops the row) when the approval, the
    fraud flag or the whole fraud assessment struct is null.
    """
    return (_col(approved) == F.lit(False)) & (_col(is_fraud) == F.lit(False))


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open [Jan 1 of ``year``, Jan 1 of ``year + 1``) as TIMESTAMP_NTZ literals."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return lo, hi


def in_year(ts, year: int) -> Column:
    """Calendar year of a wall-clock timestamp equals ``year``.

    Written as a range rather than ``year(ts) = y`` so that both bounds reach
    the Parquet scan as pushed filters (min/max row-group pruning).
    """
    lo, hi = year_bounds(year)
    c = _col(ts)
    return (c >= lo) & (c < hi)


def created_in_year(year: int, column: str = "created_at") -> Column:
    return in_year(column, year)


def month_start(ts) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def interval_micros(interval) -> Column:
    """A day-to-second interval as whole microseconds (BIGINT)."""
    iv = _col(interval)
    whole = (
        F.extract(F.lit("DAY"), iv).cast("long") * 86_400
        + F.extract(F.lit("HOUR"), iv).cast("long") * 3_600
        + F.extract(F.lit("MINUTE"), iv).cast("long") * 60
    )
    return (whole * 1_000_000 + F.extract(F.lit("SECOND"), iv) * 1_000_000).cast("long")


def wall_clock_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ, on the wall clock.

    Computed from the NTZ interval, so it does not depend on the session time
    zone (casting NTZ to TIMESTAMP would, and would shift across daylight
    saving changes).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return interval_micros(_col(ts) - epoch)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision.

    The wall-clock difference of two TIMESTAMP_NTZ values, whatever the
    session time zone.
    """
    return interval_micros(_col(later) - _col(earlier)) / F.lit(1_000_000.0)
