"""Truncate timestamps to UTC hours and days, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

from twinsight.functions import ColumnOrName


def utc_hour(timestamp: ColumnOrName) -> Column:
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3600) * 3600)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
