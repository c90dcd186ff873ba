"""Percentages, numeric binning and UTC timestamp truncation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if the total is 0."""
    return F.try_divide(part * 100.0, total)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer value down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), HOUR_MICROS))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    midnight_micros = floor_to(F.unix_micros(timestamp), DAY_MICROS)
    return F.date_from_unix_date(
        F.call_function("div", midnight_micros, F.lit(DAY_MICROS)).cast("int")
    )
