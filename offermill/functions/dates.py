"""Calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def day_of(timestamp: Column | str, utc_offset_hours: int = 0) -> Column:
    """Return the date of a timestamp, in UTC or at a fixed UTC offset."""
    epoch_days = F.floor((F.unix_seconds(timestamp) + utc_offset_hours * HOUR) / DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day_of(timestamp), "month")


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, UTC))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if it falls outside the years 1 to 9999."""
    return F.when(
        millis.between(-62_135_596_800_000, 253_402_300_799_999),
        F.timestamp_millis(millis),
    )
