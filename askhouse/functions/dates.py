"""Date keys and durations for TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"
SECONDS_PER_HOUR = 3600


def month_number(ts: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(ts) * 12 + F.month(ts) - 1


def format_month_number(month_index: Column) -> Column:
    """Format a month number as ``yyyy-MM``, or ``unknown`` if it is null."""
    formatted = F.format_string(
        "%04d-%02d", F.floor(month_index / 12), F.pmod(month_index, 12) + 1
    )
    return F.when(month_index.isNull(), UNKNOWN_MONTH).otherwise(formatted)


def format_month(ts: str) -> Column:
    """Format a timestamp as ``yyyy-MM``, or ``unknown`` if it is null."""
    return F.coalesce(
        F.date_format(F.trunc(F.to_date(ts), "month"), "yyyy-MM"), F.lit(UNKNOWN_MONTH)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from start to end, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def period_number(ts: Column, seconds: int) -> Column:
    """Return the index of the timestamp's epoch-aligned tumbling window of length ``seconds``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.floor(F.floor(seconds_between(epoch, ts)).cast("bigint") / seconds)
