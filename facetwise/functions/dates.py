"""Calendar parts.  Epoch seconds are split with integer arithmetic, so the
results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(epoch_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    return F.floor(F.pmod(epoch_seconds, F.lit(86400)) / 3600).cast("bigint")


def sunday_week(day: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53 (days before the
    year's first Sunday are week 0)."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("bigint")


def epoch_day_bound(day_literal) -> int:
    """Epoch seconds at 00:00 UTC of a Python date."""
    from datetime import datetime, timezone

    return int(datetime(day_literal.year, day_literal.month, day_literal.day, tzinfo=timezone.utc).timestamp())
