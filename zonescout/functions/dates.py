"""Truncation of timestamps to UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_quarter(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC quarter."""
    return F.trunc(utc_day(timestamp), "quarter")
