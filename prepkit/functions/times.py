"""Strict parsing of ride time texts into TIMESTAMP_NTZ, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two time layouts delivered by the ride feed:
#   YYYY-MM-DD HH:MM:SS with an optional fraction of 1 to 6 digits, and
#   M/D/YYYY HH:MM:SS with a one- or two-digit month and day.
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)(\.\d{1,6})?$"
US_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{2}):(\d{2}):([0-5]\d)$"


def _make(y, mo, d, h, mi, sec) -> Column:
    return F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"),
        sec.cast("decimal(8,6)"),
    )


def parse_ride_time(text: str | Column) -> Column:
    """Parse a ride time text; NULL when it matches neither layout or is not a real time.

    The layout is decided by a strict pattern match. A text in the first layout is then a
    plain TIMESTAMP_NTZ literal, so ``try_cast`` reads it (and yields NULL for impossible
    dates such as February 30). For the second layout the fields come from one split on the
    separators and ``try_make_timestamp_ntz`` assembles them.
    """
    c = F.col(text) if isinstance(text, str) else text
    p = F.split(c, "[/ :]")
    us = _make(F.get(p, 2), F.get(p, 0), F.get(p, 1), F.get(p, 3), F.get(p, 4), F.get(p, 5))
    return F.when(c.rlike(ISO_TIME), c.try_cast("timestamp_ntz")).when(c.rlike(US_TIME), us)


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ, independent of the session zone."""
    return _epoch_ntz() + F.make_dt_interval(secs=seconds)


def truncate_to_hour(ts: Column) -> Column:
    """Floor a TIMESTAMP_NTZ to its clock hour using only its calendar fields.

    ``date_trunc``, ``date_format`` and ``timestamp_diff`` pass wall-clock values through the
    session zone, which moves an hour that a daylight-saving change skips in that zone.
    Subtracting the minute and second fields is plain arithmetic on the wall clock.
    """
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts).cast("double")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Wall-clock seconds (with fractions) from ``earlier`` to ``later``, both TIMESTAMP_NTZ,
    computed from calendar fields only, so no session zone is involved."""
    days = F.datediff(F.to_date(later), F.to_date(earlier))
    return days * 86400.0 + _seconds_of_day(later) - _seconds_of_day(earlier)
