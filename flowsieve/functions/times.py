"""Bucket timestamps into UTC periods, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = timedelta(days=1)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the period containing ``timestamp``, aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(duration // timedelta(microseconds=1)))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    epoch_days = F.unix_seconds(period_start(timestamp, _DAY)) / _DAY.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))
