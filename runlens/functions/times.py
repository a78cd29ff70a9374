"""Timestamp parsing and bucketing. All operations use UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName, floor_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Timestamp format accepted in requests: the time of day and the offset are optional.
REQUESTED_TIME_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d+)?)?{_ISO_OFFSET}?)?"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - _EPOCH)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def milliseconds_until(end_time: datetime, start_time: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from ``start_time`` to ``end_time``, rounded down."""
    return floor_divide(epoch_micros(end_time) - F.unix_micros(start_time), 1000)


def in_time_range(
    column: str, after: datetime | None = None, before: datetime | None = None
) -> Column:
    """Check whether the timestamp is in the half-open range ``[after, before)``. A null timestamp fails any bound."""
    condition = F.lit(True)
    if after is not None:
        condition &= F.col(column) >= instant(after)
    if before is not None:
        condition &= F.col(column) < instant(before)
    return condition


def prune_day_partitions(
    df: DataFrame, after: datetime | None, before: datetime | None
) -> DataFrame:
    """Prune ``day`` partitions that are entirely outside the time range. No-op if there is no ``day`` column."""
    if "day" in df.columns and after is not None:
        df = df.filter(F.col("day") >= utc_day(instant(after)))
    if "day" in df.columns and before is not None:
        df = df.filter(F.col("day") <= utc_day(instant(before)))
    return df


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset at microsecond precision. Return null for any other text.

    The format is validated first because a plain cast would also accept a bare year, padding or a missing offset.
    """
    second_precision_pattern = rf"^{_ISO_MINUTE}:\d\d(?:\.\d+)?{_ISO_OFFSET}\z"
    minute_precision_pattern = rf"^({_ISO_MINUTE})({_ISO_OFFSET})\z"
    return (
        F.when(F.rlike(text, F.lit(second_precision_pattern)), text)
        .when(
            F.rlike(text, F.lit(minute_precision_pattern)),
            F.regexp_replace(text, minute_precision_pattern, "$1:00$2"),
        )
        .try_cast("timestamp")
    )


def parse_requested_time(text: Column) -> Column:
    """Like ``parse_iso``, but the time of day defaults to midnight and the offset defaults to UTC."""
    with_time = F.regexp_replace(text, r"^\d{4}-\d\d-\d\d\z", "$0T00:00")
    return parse_iso(F.regexp_replace(with_time, r"T[\d:.]+\z", "$0Z"))


def parse_log_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC. Return null for other formats and invalid dates."""
    is_well_formed = text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(is_well_formed, F.concat(text, F.lit("Z"))).try_cast("timestamp")


def parse_span_ms(text: Column) -> Column:
    """Parse a ``hh:mm:ss`` or ``d.hh:mm:ss`` duration into milliseconds. Return null for any other text."""
    parts = F.split(
        F.regexp_substr(text, F.lit(r"^(\d{1,4}\.)?\d\d:\d\d:\d\d\z")), "[.:]"
    ).cast("array<bigint>")
    days, hours, minutes, seconds = (
        F.try_element_at(parts, F.lit(index)) for index in range(-4, 0)
    )
    return (((F.zeroifnull(days) * 24 + hours) * 60 + minutes) * 60 + seconds) * 1000


def time_bucket_index(timestamp: ColumnOrName, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), bucket_micros)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, MICROS_PER_DAY))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        time_bucket_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
