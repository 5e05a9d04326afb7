"""The sales fact: checkout lines keyed to the dimensions, converted to USD and
classified, one row per line and per matching store row."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetwise.config import WarehouseConfig
from facetwise.functions import classify, codes, dates, keys, parsing
from facetwise.operators.joins import broadcast_if_small
from facetwise.operators.store_lists import count_rows, row_per_store_key
from facetwise.schemas import FACT_COLUMNS

# The rate list is seed data of a few dozen rows; above this size it would not be
# broadcast.
RATE_ROW_LIMIT = 100_000


def checkout_time(df: DataFrame) -> DataFrame:
    """UTC timestamp, date and calendar parts from epoch seconds (time-zone free)."""
    ts = F.col("time_stamp")
    day = dates.utc_date(ts)
    return df.select(
        "*",
        F.timestamp_seconds(ts).alias("checkout_timestamp"),
        day.alias("checkout_date"),
        F.year(day).cast("bigint").alias("checkout_year"),
        F.month(day).cast("bigint").alias("checkout_month"),
        F.dayofmonth(day).cast("bigint").alias("checkout_day"),
        F.dayofweek(day).cast("bigint").alias("checkout_day_of_week"),
        dates.utc_hour(ts).alias("checkout_hour"),
    )


def resolve_currency(df: DataFrame) -> DataFrame:
    return df.withColumn("currency_code", codes.resolve_currency_code(F.col("currency"), F.col("ip_country_code")))


def attach_exchange_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """USD rate per line: a rate row with the same symbol (byte for byte) whose scope
    is GLOBAL or the buyer's IP country; no match converts at 1.0.  A line that
    matches two rate rows appears twice, as a join does."""
    r = broadcast_if_small(
        rates.select(
            F.col("currency_raw").alias("_rate_symbol"),
            F.col("country_short_code").alias("_rate_scope"),
            F.col("exchange_rate_to_usd_amount").alias("_rate"),
        ),
        RATE_ROW_LIMIT,
    )
    cond = (df["currency"] == r["_rate_symbol"]) & (
        (r["_rate_scope"] == "GLOBAL") | (r["_rate_scope"] == df["ip_country_code"])
    )
    joined = df.join(r, cond, "left")
    return joined.withColumn("exchange_rate", F.coalesce(F.col("_rate"), F.lit(1.0))).drop(
        "_rate_symbol", "_rate_scope", "_rate"
    )


def revenue_measures(df: DataFrame) -> DataFrame:
    """Quantity 1 per line; local price and revenue equal the price, USD equals
    price times rate; cost, profit and margin are empty doubles."""
    usd = F.col("price") * F.col("exchange_rate")
    null_double = F.lit(None).cast("double")
    return df.select(
        "*",
        F.lit(1).cast("bigint").alias("quantity"),
        F.col("price").alias("unit_price_local"),
        F.col("price").alias("revenue_local"),
        usd.alias("unit_price_usd"),
        usd.alias("revenue_usd"),
        null_double.alias("cost_usd"),
        null_double.alias("gross_profit_usd"),
        null_double.alias("gross_margin_pct"),
    )


def classify_lines(df: DataFrame, config: WarehouseConfig) -> DataFrame:
    """Screen size and device, browser, system and traffic labels.  The user agent
    and referrer are lower-cased once, in their own projection, instead of once
    per rule."""
    lowered = df.select("*", F.lower("user_agent").alias("_ua"), F.lower("referrer_url").alias("_ref"))
    ua = F.col("_ua")
    return lowered.select(
        "*",
        parsing.screen_part(F.col("resolution"), 0).alias("screen_width"),
        parsing.screen_part(F.col("resolution"), 1).alias("screen_height"),
        classify.device_type(ua).alias("device_type"),
        classify.browser(ua).alias("browser"),
        classify.operating_system(ua).alias("operating_system"),
        classify.traffic_source(F.col("referrer_url"), config.brand, F.col("_ref")).alias("traffic_source"),
    ).drop("_ua", "_ref")


def sale_flags(df: DataFrame) -> DataFrame:
    email = F.col("email_address")
    return df.select(
        "*",
        F.coalesce(F.col("show_recommendation") == "true", F.lit(False)).alias("has_recommendation"),
        F.col("user_id_db").isNotNull().alias("is_registered_user"),
        F.col("user_id_db").isNull().alias("is_guest_user"),
        (email.isNotNull() & (email != "")).alias("has_email"),
        F.col("option_id").isNotNull().alias("has_customization"),
        (F.col("revenue_usd") > 0).alias("is_revenue_generating"),
    )


def quality_status(customer_sk: Column, product_sk: Column, store_sk: Column, order_date_sk: Column) -> Column:
    """The first missing dimension key, else Valid."""
    return (
        F.when(customer_sk.isNull(), "Missing Customer")
        .when(product_sk.isNull(), "Missing Product")
        .when(store_sk.isNull(), "Missing Store")
        .when(order_date_sk.isNull(), "Missing Date")
        .otherwise("Valid")
    )


def calendar_date_sk(day: Column, config: WarehouseConfig) -> Column:
    """The date dimension's key for a day inside the calendar range, else NULL.
    The calendar is generated from the range, so no join is needed."""
    inside = (day >= F.lit(config.calendar_start)) & (day <= F.lit(config.calendar_end))
    return F.when(inside, keys.date_sk(day))


def line_keys(
    lines: DataFrame,
    products: DataFrame,
    config: WarehouseConfig = WarehouseConfig(),
    customers: DataFrame | None = None,
) -> DataFrame:
    """Add customer_sk, order_date_sk and product_sk (one row per line).

    When ``customers`` is None the customer dimension is the one built from these
    same lines, so every non-NULL customer_key has a row and its key is the hash
    itself; this saves shuffling the fact by customer.  Dates likewise come from
    the calendar range.  Products are broadcast only after a size check.  Expects
    ``customer_key`` and ``checkout_date`` columns."""
    df = lines
    if customers is None:
        df = df.withColumn("customer_sk", keys.customer_sk(F.col("customer_key")))
    else:
        c = customers.select(F.col("customer_key").alias("_ck"), "customer_sk")
        df = df.join(c, df["customer_key"] == c["_ck"], "left").drop("_ck")
    df = df.withColumn("order_date_sk", calendar_date_sk(F.col("checkout_date"), config))
    p = broadcast_if_small(products.select(F.col("product_id").alias("_pid"), "product_sk"))
    return df.join(p, df["product_id"] == p["_pid"], "left").drop("_pid")


def store_keys(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Add store_sk, the list of keys of the line's store (one per store code); NULL when the
    store matches none."""
    listed = stores.groupBy(F.col("store_id").alias("_sid")).agg(F.sort_array(F.collect_list("store_sk")).alias("store_sk"))
    s = broadcast_if_small(listed)
    return lines.join(s, lines["store_id"] == s["_sid"], "left").drop("_sid")


def lookup_dimension_keys(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    config: WarehouseConfig = WarehouseConfig(),
    customers: DataFrame | None = None,
) -> DataFrame:
    """Add customer_sk, order_date_sk, product_sk and store_sk; a line repeats once per code of
    its store."""
    keyed = store_keys(line_keys(lines, products, config, customers), stores)
    return keyed.withColumn("store_sk", F.explode_outer("store_sk"))


def fact_sale(
    lines: DataFrame,
    rates: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    config: WarehouseConfig = WarehouseConfig(),
    customers: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The fact rows for the given checkout lines, in the fact's column order,
    followed by any ``keep`` columns of the lines (such as store_id)."""
    return row_per_store_key(listed_fact_sale(lines, rates, products, stores, config, customers, keep))


def listed_fact_sale(
    lines: DataFrame,
    rates: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    config: WarehouseConfig = WarehouseConfig(),
    customers: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``fact_sale`` with one row per line, whose ``store_sk`` is the list of its store's keys."""
    df = checkout_time(lines.withColumn("customer_key", keys.customer_key(F.col("user_id_db"), F.col("device_id"))))
    df = resolve_currency(df)
    df = attach_exchange_rate(df, rates)
    df = revenue_measures(df)
    df = line_keys(df, products, config, customers)
    df = classify_lines(df, config)
    df = sale_flags(df)
    audit = F.timestamp_seconds(F.lit(config.as_of_epoch))
    df = df.select(
        "*",
        keys.order_item_sk(F.col("order_id"), F.col("product_id"), F.col("option_id"), F.col("value_id")).alias("order_item_sk"),
        keys.location_sk(F.col("ip_country_code"), F.col("ip_city")).alias("location_sk"),
        F.col("currency").alias("currency_symbol"),
        audit.alias("created_at"),
        audit.alias("updated_at"),
    )
    pre = [c for c in FACT_COLUMNS if c not in ("store_sk", "data_quality_status")]
    df = df.select(*pre, *[c for c in ("store_id",) + tuple(keep) if c not in pre])
    df = count_rows(store_keys(df, stores))
    df = df.withColumn(
        "data_quality_status",
        quality_status(F.col("customer_sk"), F.col("product_sk"), F.col("store_sk"), F.col("order_date_sk")),
    )
    return df.select(*FACT_COLUMNS, *keep)


def increment_start(high_water: object, lookback_days: int):
    """First day a later load takes, given the stored latest day."""
    if high_water is None:
        return None
    return high_water - timedelta(days=lookback_days) + timedelta(days=1)


def select_increment(lines: DataFrame, high_water, lookback_days: int = 0) -> DataFrame:
    """Lines dated strictly after ``high_water - lookback_days`` (UTC day of
    time_stamp); every line, NULL times included, when there is no high-water mark.

    The bound is also stated on the raw epoch seconds, so the Parquet scan can skip
    row groups of older events."""
    start = increment_start(high_water, lookback_days)
    if start is None:
        return lines
    return lines.where(
        (F.col("time_stamp") >= F.lit(dates.epoch_day_bound(start)))
        & (dates.utc_date(F.col("time_stamp")) >= F.lit(start))
    )
