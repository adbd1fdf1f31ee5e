"""UTC timestamp parsing, truncation and arithmetic, independent of the session time zone.

String and timestamp inputs are passed as column names or SQL expressions.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros, unix_date, unix_micros

from kerbside.domain import DAY_PARTS, NIGHT

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d++)?+"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def parse_timestamp(text: str) -> Column:
    """Parse ISO-8601 timestamps, assuming UTC if there is no offset. Invalid input returns null.

    The format is validated because a plain cast also accepts date-only and time-only values,
    single-digit fields and time zone names.
    """
    is_utc = "current_timezone() IN ('UTC', 'Etc/UTC')"
    is_valid = rf"{text} RLIKE r'\A *+{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}? *+\z'"
    with_zone = f"if({is_utc} OR {text} RLIKE ':.*[Z+-]', {text}, rtrim({text}) || 'Z')"
    fast_path = _timestamp_fast_path_sql(text, zone=f"if({is_utc}, '', 'Z')")
    return expr(
        f"try_cast(coalesce({fast_path}, if({is_valid}, {with_zone}, NULL)) AS timestamp)"
    )


def _timestamp_fast_path_sql(text: str, zone: str) -> str:
    """Build SQL that prepares the two most common timestamp formats for casting without a regex.

    Skipping the regex saves about 20% of scan time. With a four-digit year, the seconds end at
    character 19 only if every field has two digits. The offset is replaced with fractional-second
    zeros, so the cast rejects any unexpected characters after the seconds.
    """
    return f"""
        CASE WHEN endswith({text}, '+00:00') AND {text} >= '1' AND instr({text}, '-') = 5 THEN
          CASE WHEN octet_length({text}) = 25
                 THEN substr({text}, 1, 19) || '.0' || {zone}
               WHEN octet_length({text}) = 32 AND instr({text}, '.') = 20
                 THEN substr({text}, 1, 26) || '0000000' || {zone}
          END
        END"""


def parse_date(text: str) -> Column:
    """Parse yyyy-MM-dd dates, ignoring surrounding spaces. Invalid dates return null."""
    return expr(
        rf"if({text} RLIKE r'\A *{_DATE_PATTERN} *\z', try_cast({text} AS date), NULL)"
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Convert a datetime to a SQL timestamp expression. The datetime must be timezone-aware."""
    return f"timestamp_micros({to_micros(timestamp - EPOCH)})"


def _period_start_micros_sql(timestamp: str, duration: timedelta) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(duration)}))"


def period_number(timestamp: str, duration: timedelta) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    return expr(
        f"{_period_start_micros_sql(timestamp, duration)} div {to_micros(duration)}"
    )


def period_start(timestamp: str, duration: timedelta) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period of the given duration."""
    return expr(f"timestamp_micros({_period_start_micros_sql(timestamp, duration)})")


def period_end(timestamp: str, duration: timedelta) -> Column:
    """Return the exclusive end of the period containing the timestamp."""
    return expr(
        f"timestamp_micros({_period_start_micros_sql(timestamp, duration)} + {to_micros(duration)})"
    )


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def utc_date(timestamp: str) -> Column:
    return expr(
        f"date_from_unix_date(int({_period_start_micros_sql(timestamp, DAY)} div {to_micros(DAY)}))"
    )


def is_in_dates(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Check membership in `dates` by epoch day, as PySpark date literals fail before year 1000."""
    return unix_date(date_col).isin([(day - EPOCH.date()).days for day in dates])


def start_of_day(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return timestamp_micros(unix_date(date_col).cast("bigint") * to_micros(DAY))


def elapsed(start: str, end: str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` in the given unit, including the fractional part."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {to_micros(unit)}")


def is_within(start: str, end: str, limit: timedelta) -> Column:
    """Check whether `end` is at most `limit` after `start`."""
    return expr(f"unix_micros({end}) - unix_micros({start}) <= {to_micros(limit)}")


def time_of_day(timestamp: str) -> Column:
    """Bucket a timestamp by UTC hour into morning_peak, midday, evening_peak or night."""
    hour = f"pmod(unix_micros({timestamp}), {to_micros(DAY)}) div {to_micros(HOUR)}"
    when_clauses = [
        f"WHEN {hour} >= {start_hour} AND {hour} < {end_hour} THEN '{label}'"
        for label, start_hour, end_hour in DAY_PARTS
    ]
    return expr(f"CASE {' '.join(when_clauses)} ELSE '{NIGHT}' END")
