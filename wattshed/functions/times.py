"""Time arithmetic in UTC.

``date_trunc``, ``to_date`` and interval addition depend on the session time zone. These helpers use epoch
microseconds instead, so results are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# An ISO-8601 timestamp with "Z" or an offset. Seconds and fractional seconds are optional.
ZONED_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
LOCAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d\z"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    return micros(to_utc(dt) - EPOCH)


def floor_datetime(dt: datetime, width: timedelta) -> datetime:
    """Round ``dt`` down to the start of its time bucket."""
    return EPOCH + (to_utc(dt) - EPOCH) // width * width


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def shift_timestamp(time: ColumnOrName, duration: timedelta) -> Column:
    """Shift ``time`` by an exact duration, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(time) + micros(duration))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding down even for negative dividends."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def bucket_index(time: ColumnOrName, width: timedelta) -> Column:
    """Return the number of whole buckets between the epoch and ``time``."""
    return floor_divide(F.unix_micros(time), micros(width))


def bucket_start(index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a bucket. This is the inverse of :func:`bucket_index`."""
    return F.timestamp_micros(as_column(index).cast("bigint") * micros(width))


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket."""
    time_micros = F.unix_micros(time)
    return F.timestamp_micros(time_micros - F.pmod(time_micros, F.lit(micros(width))))


def utc_hour(time: ColumnOrName = "time") -> Column:
    """Truncate ``time`` to the UTC hour, aliased as ``hour``."""
    return time_bucket(time, HOUR).alias("hour")


def utc_day(time: ColumnOrName = "time") -> Column:
    """Return the UTC date of ``time``, aliased as ``day``."""
    return F.date_from_unix_date(bucket_index(time, DAY).cast("int")).alias("day")


def to_wall_clock(time: ColumnOrName, time_zone: str) -> Column:
    """Shift ``time`` so that the UTC helpers above return local wall-clock values for ``time_zone``."""
    return F.from_utc_timestamp(time, time_zone)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with "Z" or an offset. Returns null for other formats and invalid dates."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(text.rlike(ZONED_ISO_TIMESTAMP_PATTERN), parsed)


def parse_local_time(text: Column, time_zone: str) -> Column:
    """Parse a local time like "2024-03-10 01:30". DST overlaps resolve to the earlier instant and gaps to null."""
    wall_clock = parse_iso_timestamp(
        F.concat(F.replace(text, F.lit(" "), F.lit("T")), F.lit("Z"))
    )
    utc_time = F.to_utc_timestamp(wall_clock, time_zone)
    return F.when(
        text.rlike(LOCAL_TIMESTAMP_PATTERN)
        & (to_wall_clock(utc_time, time_zone) == wall_clock),
        utc_time,
    )
