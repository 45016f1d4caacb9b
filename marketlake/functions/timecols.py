"""Time arithmetic that does not depend on the session time zone.

``snapshot_ts`` values are UTC wall-clock times stored without a zone.  Spark
casts such values through the session zone for some operations (differences,
epoch conversion), which shifts results across daylight-saving changes.  The
helpers below work on calendar fields and epoch counts instead.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND



def epoch_ntz() -> Column:
    """1970-01-01 00:00 as a zone-less timestamp."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read as UTC."""
    seconds = (
        F.unix_date(F.to_date(ts)).cast("long") * 86_400
        + F.hour(ts).cast("long") * 3_600
        + F.minute(ts).cast("long") * 60
    )
    fraction = (F.extract(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    return seconds * MICROS_PER_SECOND + fraction


def ntz_from_micros(micros: Column) -> Column:
    """The zone-less timestamp that is ``micros`` after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (``TIMESTAMP`` with zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def order_key(snapshot_ts: Column, processed_at: Column) -> Column:
    """One sortable scalar for (snapshot_ts, processed_at).

    Aggregates such as ``max_by`` keep a hash-based plan with a scalar key,
    where a struct key would force a sort-based one.  processed_at is shifted
    into [0, 10**17) microseconds, which covers well over a thousand years
    either side of 1970.
    """
    ts = ntz_micros(snapshot_ts).cast("decimal(38,0)")
    run = (F.unix_micros(processed_at) + F.lit(5 * 10**16)).cast("decimal(38,0)")
    return (ts * F.lit(10**17).cast("decimal(38,0)") + run).cast("decimal(38,0)")


def to_epoch_micros(value: dt.datetime) -> int:
    """Epoch microseconds of a Python datetime; a naive value is read as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return calendar.timegm(value.timetuple()) * MICROS_PER_SECOND + value.microsecond


def instant_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP`` literal for an instant; a naive datetime is read as UTC."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def date_parts(date: Column) -> tuple[Column, Column, Column]:
    """Zero-padded 'yyyy', 'MM', 'dd' strings of a date."""
    return (
        F.lpad(F.year(date).cast("string"), 4, "0"),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    )


def partition_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by zero-padded partition strings (NULL when not a date)."""
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def parse_report_date(text: Column) -> Column:
    """A 'yyyy-MM-dd' report date string as a date (NULL when malformed)."""
    return F.try_to_date(text, "yyyy-MM-dd")
