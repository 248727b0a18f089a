"""Time helpers that do not depend on the session time zone.

Payload times are ISO-8601 text with an explicit offset; days are UTC dates
unless an organisation's zone is given. Dates are computed from epoch
microseconds so the answer is the same whatever ``spark.sql.session.timeZone``
the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# ISO-8601 date-time with a mandatory offset: Z or +hh:mm / -hh:mm.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# A strict calendar date argument: exactly YYYY-MM-DD, nothing around it.
STRICT_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_instant(s: Column | str) -> Column:
    """ISO-8601 text with an offset as TIMESTAMP; anything else gives NULL."""
    s = _c(s)
    return F.when(s.rlike(ISO_WITH_OFFSET), s.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A TIMESTAMP truncated to its UTC hour."""
    micros = F.floor(F.unix_micros(_c(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR
    return F.timestamp_micros(micros)


def utc_midnight(day: Column | str) -> Column:
    """00:00 UTC of a DATE as a TIMESTAMP."""
    return F.timestamp_micros(F.unix_date(_c(day)).cast("long") * MICROS_PER_DAY)


def local_midnight_utc(day: Column | str, zone: Column | str) -> Column:
    """Local midnight of ``day`` in ``zone`` (an IANA zone) as a UTC instant.

    ``to_utc_timestamp`` reads the UTC wall clock of its input as a wall
    clock in ``zone``; feeding it 00:00 UTC of the day yields the instant of
    the zone's local midnight, independent of the session time zone.
    """
    return F.to_utc_timestamp(utc_midnight(day), _c(zone))


def strict_date(s: Column | str) -> Column:
    """A YYYY-MM-DD argument as DATE; NULL when malformed or not a calendar date."""
    s = _c(s)
    return F.when(s.rlike(STRICT_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def monday_of(day: Column | str) -> Column:
    """The Monday that starts the ISO week of a DATE."""
    return F.date_sub(_c(day), F.pmod(F.dayofweek(_c(day)) + 5, 7))
