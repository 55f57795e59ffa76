"""UTC calendar and bucket arithmetic on timestamps.

Everything is computed from epoch seconds, so results do not depend on the
session time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, seconds: int) -> Column:
    """Start of the ``seconds``-wide bucket holding ``ts``, aligned to 1970-01-01 UTC."""
    secs = F.unix_micros(_col(ts))
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(secs - F.pmod(secs, width))


def utc_day(ts) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def hour_start(ts) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return bucket_start(ts, 3600)


def parse_duration_seconds(text) -> int:
    """Seconds in a duration such as ``"5 seconds"``, ``"1 hour"`` or ``"15 minutes"``; ints pass through."""
    if isinstance(text, (int, float)):
        return int(text)
    units = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    parts = str(text).strip().lower().split()
    if len(parts) == 1:
        return int(parts[0])
    amount, unit = parts
    unit = unit.rstrip("s")
    if unit not in units:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(float(amount) * units[unit])


def utc_instant(value) -> Column:
    """A timestamp literal for ``value``, read as UTC unless it carries its own offset.

    Accepts a ``datetime``, a ``date`` (its midnight) or ISO-8601 text such as
    ``"2026-03-01"``, ``"2026-03-01 12:00"`` or ``"2026-03-01T12:00:00+01:00"``.
    The session time zone plays no part.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = (value - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))

