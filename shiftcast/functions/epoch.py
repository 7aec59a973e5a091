"""Epoch-second values as UTC wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest accepted epoch second: 2100-01-01 00:00:00 UTC.
EPOCH_MAX_SECONDS = 4102444800



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def numeric_value(c: Column, dtype: T.DataType) -> Column:
    """A candidate column's numeric reading; text that is not a number gives null."""
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    return c.try_cast("double")


def epoch_to_utc(c: Column, dtype: T.DataType, guard: bool = True) -> Column:
    """Seconds since 1970-01-01 UTC as a zone-free (NTZ) timestamp.

    Adding to the NTZ epoch keeps the result independent of the session time
    zone.  With ``guard`` values outside [0, EPOCH_MAX_SECONDS] become null.
    """
    if isinstance(dtype, T.IntegralType):
        seconds = c.cast("long")
        ts = F.timestamp_add("SECOND", seconds, epoch_ntz())
        value = seconds
    else:
        value = numeric_value(c, dtype)
        ts = F.timestamp_add("MICROSECOND", (value * 1_000_000).cast("long"), epoch_ntz())
    if guard:
        ok = value.between(0, EPOCH_MAX_SECONDS)
        return F.when(ok, ts)
    return F.when(value.isNotNull() & ~F.isnan(value.cast("double")), ts)


def utc_date_of_seconds(seconds: Column) -> Column:
    """UTC calendar date of an epoch second, by integer arithmetic."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_hour_of_seconds(seconds: Column) -> Column:
    return F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")
