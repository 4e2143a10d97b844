"""UTC time arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# JSON writer options that format timestamps in UTC with microsecond precision.
JSON_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# ISO-8601 timestamp with Z or an offset. Spark's cast alone would also accept strings without a time zone.
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_MINUTES_BEFORE_ZONE = r"(?<=T\d\d:\d\d)(?=[Z+-])"


def period_number(ts: Column | str, seconds: Column | int) -> Column:
    """Return the index of the epoch-aligned period of length `seconds` that contains `ts`."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Return the start timestamp of the period identified by `period_number`."""
    return F.timestamp_seconds(period_number(ts, seconds) * seconds)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(ts, HOUR), F.lit(24)).cast("int")


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def iso_millis(ts: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, truncated to milliseconds, e.g. ``2025-02-10T08:00:00.250Z``."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    millis = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(
        F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("."), millis, F.lit("Z")
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a time zone; null for other input, including invalid dates like 30 February."""
    with_seconds = F.regexp_replace(text, _MINUTES_BEFORE_ZONE, ":00")
    return F.when(
        text.rlike(_ISO_INSTANT),
        F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )
