"""UTC time expressions that do not depend on the session time zone.

Quotes are stamped in UTC. Spark's `to_date`, `hour` and `date_format` read
the session time zone, so a job run from a session set to another zone would
put late-evening quotes on the wrong day. These helpers work on the UTC
instant directly, stay inside whole-stage codegen and need no UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Exact shape of timestamps in landing documents and envelopes,
# `yyyy-MM-dd HH:mm:ss`; anything else is not a timestamp.
TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TEXT_GROUPS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

# The first day a history backfill asks the provider for.
HISTORY_START = "2010-01-01 00:00:00"

# Largest epoch in milliseconds that still names a year below 10000.
MAX_EPOCH_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_midnight(d: Column | str) -> Column:
    """The instant at which a date begins in UTC."""
    days = F.unix_date(_col(d)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def format_utc(ts: Column | str) -> Column:
    """Render an instant as UTC `yyyy-MM-dd HH:mm:ss` text, truncating sub-seconds.

    Built from whole days and seconds since the epoch, so neither the
    session time zone nor its daylight-saving changes can shift it.
    """
    micros = F.unix_micros(_col(ts))
    seconds = F.floor(micros / F.lit(1_000_000))
    of_day = F.pmod(seconds, F.lit(86_400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(of_day / 3600).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), clock)


def parse_utc(text: Column | str) -> Column:
    """Parse text of the exact form `yyyy-MM-dd HH:mm:ss` as a UTC instant.

    Anything else, including impossible dates such as month 13 or second 60,
    gives NULL. The fields go to `try_make_timestamp` with the UTC zone, so
    the session time zone plays no part.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TEXT_GROUPS, i).try_cast("int")

    made = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), part(6), F.lit("UTC"))
    return F.when(t.rlike(TEXT_PATTERN) & (part(6) < 60), made)


def lit_utc(value: str | dt.datetime) -> Column:
    """A literal UTC instant from `yyyy-MM-dd HH:mm:ss` text or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        micros = int(value.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(micros))
    parsed = dt.datetime.strptime(str(value), "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return lit_utc(parsed)


def lit_date(value: str | dt.date) -> Column:
    """A literal date from `yyyy-MM-dd` text or a date."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)))


def epoch_millis_to_ts(millis: Column) -> Column:
    """Epoch milliseconds to a UTC instant; NULL outside years 1970 to 9999."""
    return F.when((millis >= 0) & (millis <= F.lit(MAX_EPOCH_MS)), F.timestamp_millis(millis))
