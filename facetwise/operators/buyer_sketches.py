"""Distinct buyers over any range of days, from one stored sketch per day.

Distinct counts can't be added up: a buyer of two days would count twice in their month.  The
HyperLogLog sketches of single days can be merged, so every longer period is estimated from
them and the sales fact is read once per day of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2^14 registers, 16 KB a day: a standard error of 0.8 %
TRAILING_DAYS = 28


def daily_buyer_sketches(fact: DataFrame) -> DataFrame:
    """(checkout_date, buyers) with one sketch of customer keys per day of sales."""
    known = fact.where(F.col("checkout_date").isNotNull() & F.col("customer_sk").isNotNull())
    return known.groupBy("checkout_date").agg(F.hll_sketch_agg("customer_sk", SKETCH_BITS).alias("buyers"))


def buyers_between(sketches: DataFrame, first_day, last_day) -> float:
    """Estimated distinct buyers from ``first_day`` to ``last_day``, both included."""
    chosen = sketches.where(F.col("checkout_date").between(F.lit(first_day), F.lit(last_day)))
    return float(chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("buyers"))).first()[0] or 0)


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct buyers of each day, calendar month and year, and of the trailing 28
    days up to each day between the first and the last one; periods without buyers are left out."""
    day = F.col("checkout_date")
    newest = sketches.agg(F.max("checkout_date")).first()[0]

    def period(name: str, first, last) -> F.Column:
        return F.struct(F.lit(name).alias("period"), first.alias("first_day"), last.alias("last_day"))

    year = F.trunc(day, "year")
    calendar = F.array(
        period("day", day, day),
        period("month", F.trunc(day, "month"), F.last_day(day)),
        period("year", year, F.date_sub(F.add_months(year, 12), 1)),
    )
    ends = F.sequence(day, F.least(F.date_add(day, TRAILING_DAYS - 1), F.lit(newest).cast("date")))
    trailing = F.transform(ends, lambda end: period(f"{TRAILING_DAYS} days", F.date_sub(end, TRAILING_DAYS - 1), end))
    return (
        sketches.select(F.explode(F.concat(calendar, trailing)).alias("p"), "buyers")
        .groupBy("p.period", "p.first_day", "p.last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers_est"))
    )
