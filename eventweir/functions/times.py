"""UTC date and time arithmetic, independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.text import is_full_match

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


class TimeFormat(NamedTuple):
    """A Spark datetime pattern with a zone offset, and a regex the input must fully match.

    The regex is needed because the pattern alone also accepts lowercase letters and signed years.
    """

    pattern: str
    shape: str = ".*"


_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"

# The event schema's timestamp format: whole seconds, then Z, +HH or +HHmm.
SCHEMA_TIME = TimeFormat(
    "yyyy-MM-dd'T'HH:mm:ssX", _DATETIME_PATTERN + r"(Z|[+-]\d\d(\d\d)?)"
)
# The ISO 8601 format used by most client libraries: optional fractional seconds, then Z or +HH:mm.
EXTENDED_TIME = TimeFormat(
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    _DATETIME_PATTERN + r"(\.\d{1,6})?(Z|[+-]\d\d:\d\d)",
)
TIME_FORMATS = {"schema": SCHEMA_TIME, "extended": EXTENDED_TIME}


def parse_time(text: Column, formats: Sequence[TimeFormat]) -> Column:
    """Parse a timestamp with the first matching format; null if none matches or it is invalid."""
    candidates = [
        F.try_to_timestamp(F.when(is_full_match(text, regex), text), F.lit(pattern))
        for pattern, regex in formats
    ]
    return F.coalesce(*candidates)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def end_of_day(epoch_day: int) -> int:
    """Return the last microsecond of a UTC epoch day, in microseconds since the epoch."""
    return (epoch_day + 1) * to_micros(DAY) - 1


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Adding an interval would be affected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period indexed by `period_number`."""
    return F.timestamp_micros(period_index * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """The instant as `2026-03-01T10:00:00Z`, with any fraction cut off."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return F.concat(F.translate(timestamp_ntz.cast("string"), " ", "T"), F.lit("Z"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def weeks_between(start_monday: Column | str, end_date: Column | str) -> Column:
    """Return the zero-based week index of `end_date`, counting from `start_monday`."""
    return F.floor(F.datediff(end_date, start_monday) / 7).cast("int")
