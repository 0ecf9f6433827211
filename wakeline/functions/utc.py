"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_LOCAL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant(dt: datetime) -> Column:
    return F.timestamp_micros(F.lit(micros(to_utc(dt) - _EPOCH)))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The result is exact beyond double precision."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods of length ``period_micros`` between the epoch and ``timestamp``."""
    return floor_divide(F.unix_micros(timestamp), period_micros)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(MILLISECOND)))


def local_to_micros(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, interpreting it as UTC."""
    return ((timestamp - F.expr(_LOCAL_EPOCH)).cast("decimal(19,6)") * SECOND).cast(
        "bigint"
    )


def local_from_micros(value: Column) -> Column:
    return F.expr(_LOCAL_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * value
