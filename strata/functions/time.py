"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_seconds_to_timestamp(x: Column, low: float = 1e9, high: float = 1e11) -> Column:
    """UTC timestamp of plausible epoch seconds (strictly between ``low`` and ``high``).

    Fractions are truncated toward zero; any other value gives null.
    """
    return F.when((x > low) & (x < high), F.timestamp_seconds(x.try_cast("bigint")))


def iso_timestamp(text: Column) -> Column:
    """Lenient ISO-8601 text to a timestamp; a full date is required."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}([T ].*)?$"), F.try_to_timestamp(t))
