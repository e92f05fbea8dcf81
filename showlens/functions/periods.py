"""Calendar period expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp_col: str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp_col) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    return F.timestamp_seconds(period_index * period_seconds)


def month_start(timestamp_col: str) -> Column:
    return F.trunc(
        F.date_from_unix_date(period_number(timestamp_col, DAY).cast("int")), "month"
    )


def gap_exceeds(start: Column | str, end: Column | str, seconds: int) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > seconds * 1_000_000


def decade(year_col: str) -> Column:
    return F.col(year_col) - F.pmod(year_col, F.lit(10))
