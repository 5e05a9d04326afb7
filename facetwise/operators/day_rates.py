"""Sales converted at the exchange rate of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions import codes, dates
from facetwise.operators.facts import RATE_ROW_LIMIT
from facetwise.operators.joins import broadcast_if_small


def attach_day_rate(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Add day_rate, valid on ``day``, and latest_rate to ``sales`` (currency, ip_country_code, day).

    ``history`` holds one row per change of a symbol's rate (currency_raw, country_short_code,
    valid_from, exchange_rate_to_usd_amount), in any order.  Rates of the buyer's country go
    before those scoped GLOBAL, also on days before the country's first one.  A rate that doesn't
    exist is NULL: the symbol is unknown, or the day is NULL or before the first rate.

    Between two changes every day gets a row of its own, so the latest earlier rate is found by
    equality and never by comparing a sale with all rates of its symbol."""
    changes = history.select(
        F.col("currency_raw").alias("symbol"),
        F.col("country_short_code").alias("scope"),
        "valid_from",
        F.col("exchange_rate_to_usd_amount").alias("rate"),
    )
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("symbol", "scope").orderBy("valid_from")), 1)
    daily = changes.withColumn("until", F.coalesce(until, "valid_from")).select(
        "symbol", "scope", F.explode(F.sequence("valid_from", "until")).alias("rate_day"), F.col("rate").alias("day_rate")
    )
    latest = changes.groupBy("symbol", "scope").agg(
        F.max("valid_from").alias("last_change"), F.max_by("rate", "valid_from").alias("latest_rate")
    )
    own = broadcast_if_small(latest.select("symbol", "scope", F.lit(True).alias("has_own")), RATE_ROW_LIMIT)
    scoped = (
        sales.join(own, (F.col("currency") == own["symbol"]) & (F.col("ip_country_code") == own["scope"]), "left")
        .withColumn("rate_scope", F.when(F.col("has_own"), F.col("ip_country_code")).otherwise("GLOBAL"))
        .drop("symbol", "scope", "has_own")
    )
    latest = broadcast_if_small(latest, RATE_ROW_LIMIT)
    rated = scoped.join(
        latest, (F.col("currency") == latest["symbol"]) & (F.col("rate_scope") == latest["scope"]), "left"
    ).drop("symbol", "scope")
    daily = broadcast_if_small(daily)
    # From the last change on, that change's own row counts.
    on_day = F.when(F.col("day").isNotNull(), F.least("day", "last_change"))
    return rated.join(
        daily,
        (F.col("currency") == daily["symbol"]) & (F.col("rate_scope") == daily["scope"]) & (on_day == daily["rate_day"]),
        "left",
    ).drop("symbol", "scope", "rate_scope", "last_change", "rate_day")


def revenue_at_day_rates(lines: DataFrame, history: DataFrame) -> DataFrame:
    """USD revenue per UTC checkout month and currency, at the rate of each sale's day and at
    the latest one; without a rate, 1.0 is used.

    A rate depends on day, symbol and country only, so lines are summed by these first and the
    rates join the few sums."""
    sums = lines.groupBy(dates.utc_date(F.col("time_stamp")).alias("day"), "currency", "ip_country_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price")
    )
    one = F.lit(1.0)
    return (
        attach_day_rate(sums, history)
        .groupBy(
            F.year("day").cast("bigint").alias("year"),
            F.month("day").cast("bigint").alias("month"),
            codes.resolve_currency_code(F.col("currency"), F.col("ip_country_code")).alias("currency_code"),
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(F.col("day_rate").isNull(), F.col("lines")).otherwise(0)).alias("lines_without_day_rate"),
            F.sum(F.col("price") * F.coalesce("day_rate", one)).alias("revenue_usd_day_rate"),
            F.sum(F.col("price") * F.coalesce("latest_rate", one)).alias("revenue_usd_latest_rate"),
        )
    )
