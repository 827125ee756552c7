"""Month keys, date keys and durations. Results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default range of years that reports cover and that time series treat as plausible.
DEFAULT_YEARS = range(2007, 2028)
_PERIOD_BASE_YEAR = 2000


def year_month(year: Column, month: Column) -> Column:
    """Build the ``YYYY-MM`` serving key. The month is padded or truncated to two characters."""
    return F.concat(
        year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )


def is_in_year_range(year: Column, years: range) -> Column:
    """Check whether a year falls within a contiguous range of years."""
    return year.between(years[0], years[-1])


def is_calendar_month(year: Column, month: Column, years: range) -> Column:
    """Check whether a year and month are in range. Ingest validation accepts any integers."""
    return is_in_year_range(year, years) & month.between(1, 12)


def to_period(year: Column, month: Column) -> Column:
    """Convert a year and month to a sequential month index."""
    return ((year - _PERIOD_BASE_YEAR) * 12 + month - 1).cast("int")


def period_to_year(period: Column) -> Column:
    """Return the year for a month index from :func:`to_period`."""
    return F.floor(period / 12) + _PERIOD_BASE_YEAR


def period_to_month(period: Column) -> Column:
    """Return the month (1 to 12) for a month index from :func:`to_period`."""
    return (F.pmod(period, F.lit(12)) + 1).cast("long")


def to_date_key(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYYMMDD``, the format used for date partitions."""
    return F.replace(timestamp.cast("date").cast("string"), F.lit("-"))


def to_epoch_day(timestamp: Column) -> Column:
    """Convert a timestamp to days since 1970-01-01."""
    return F.unix_date(timestamp.cast("date"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would apply daylight saving time."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        zero,
        zero,
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two timestamps, with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double")
