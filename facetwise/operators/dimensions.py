"""Dimensions: customers, products, calendar, stores and locations.

Each is rebuilt in full from all history.  Top-row-per-key choices use explicit
tie-breaks so that a rebuild gives the same rows whatever the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetwise.config import WarehouseConfig
from facetwise.functions import codes, dates, keys
from facetwise.operators import staging
from facetwise.operators.asof import latest_before

PROFILE_COLUMNS = ["user_id_db", "device_id", "email_address", "user_agent", "resolution", "ip"]


def _audit(config: WarehouseConfig, updated: bool = True) -> list[Column]:
    ts = F.timestamp_seconds(F.lit(config.as_of_epoch))
    cols = [ts.alias("created_at")]
    if updated:
        cols.append(ts.alias("updated_at"))
    return cols


def with_customer_key(lines: DataFrame) -> DataFrame:
    return lines.withColumn("customer_key", keys.customer_key(F.col("user_id_db"), F.col("device_id")))


# ---------------------------------------------------------------- customers

def _latest_profile_struct() -> Column:
    """Ordering struct whose minimum is the newest line (NULL times last), ties by
    the six profile columns ascending with NULLs last."""
    newest = [F.col("time_stamp").isNull().alias("t_null"), (-F.col("time_stamp")).alias("t_neg")]
    return F.struct(*newest, *_ordered_profile())


def _ordered_profile() -> list[Column]:
    """The profile columns, each behind a flag that sorts its NULLs last."""
    pairs = [(F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}")) for c in PROFILE_COLUMNS]
    return [column for pair in pairs for column in pair]


def _profile_columns(struct_col: str) -> list[Column]:
    return [
        F.col(f"{struct_col}.v_{c}").alias("customer_id" if c == "user_id_db" else c)
        for c in PROFILE_COLUMNS
    ]


def latest_customer_profile(lines: DataFrame) -> DataFrame:
    """Per buyer key, contact and device details of the newest checkout line.

    A plain aggregation (minimum of an ordering struct), so a hot key such as the
    shared empty account id is pre-aggregated on every map task."""
    agg = with_customer_key(lines).groupBy("customer_key").agg(F.min(_latest_profile_struct()).alias("p"))
    return agg.select("customer_key", *_profile_columns("p"))


def customer_lifetime(lines: DataFrame) -> DataFrame:
    """Per buyer key: distinct orders, summed local price (every line, mixed
    currencies), first and last order time."""
    return with_customer_key(lines).groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("price").alias("lifetime_value"),
        F.timestamp_seconds(F.min("time_stamp")).alias("first_order_at"),
        F.timestamp_seconds(F.max("time_stamp")).alias("last_order_at"),
    )


def dim_customers(lines: DataFrame, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """One row per buyer key with the latest profile and lifetime totals.  The NULL
    key (no account and no cookie) keeps one row with 0 orders and NULL totals,
    because its lines match no key."""
    agg = with_customer_key(lines).groupBy("customer_key").agg(
        F.min(_latest_profile_struct()).alias("p"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("value"),
        F.min("time_stamp").alias("first_ts"),
        F.max("time_stamp").alias("last_ts"),
    )
    known = F.col("customer_key").isNotNull()
    return agg.select(
        keys.customer_sk(F.col("customer_key")).alias("customer_sk"),
        "customer_key",
        *_profile_columns("p"),
        F.when(known, F.col("orders")).otherwise(F.lit(0)).cast("bigint").alias("total_orders"),
        F.when(known, F.col("value")).alias("lifetime_value"),
        F.when(known, F.timestamp_seconds("first_ts")).alias("first_order_at"),
        F.when(known, F.timestamp_seconds("last_ts")).alias("last_order_at"),
        *_audit(config),
    )


def customer_history(events: DataFrame) -> DataFrame:
    """Customer profiles with the time span in which each was valid: one row per customer
    and profile change over the checkouts that give sales lines.

    Of several profiles in one second the first by its columns counts (NULLs last).  Changes
    are found inside each customer-day and joined across days over one row per active day,
    so a key shared by very many buyers is not one task's work."""
    has_lines = F.exists("cart_products", lambda item: F.size(item["option"]) > 0)
    sales = with_customer_key(events.where((F.col("collection") == staging.CHECKOUT) & has_lines)).where(
        F.col("customer_key").isNotNull() & F.col("time_stamp").isNotNull()
    )
    seen = (
        sales.groupBy("customer_key", "time_stamp")
        .agg(F.min(F.struct(*_ordered_profile())).alias("p"))
        .withColumn("day", F.floor(F.col("time_stamp") / 86400))
    )
    of_day = ["customer_key", "day"]
    in_day = Window.partitionBy(*of_day).orderBy("time_stamp")
    by_day = Window.partitionBy("customer_key").orderBy("day")

    closing = seen.groupBy(*of_day).agg(F.max_by("p", "time_stamp").alias("closing"))
    before = closing.select(*of_day, F.lag("closing").over(by_day).alias("before"))
    changes = (
        seen.withColumn("earlier", F.lag("p").over(in_day))
        .join(before, of_day)
        .where(~F.col("p").eqNullSafe(F.coalesce("earlier", "before")))
        .select(*of_day, "time_stamp", "p")
    )
    opening = changes.groupBy(*of_day).agg(F.min("time_stamp").alias("opening"))
    after = opening.select(*of_day, F.lead("opening").over(by_day).alias("after"))
    until = F.coalesce("later", "after")
    return changes.withColumn("later", F.lead("time_stamp").over(in_day)).join(after, of_day).select(
        keys.customer_sk(F.col("customer_key")).alias("customer_sk"),
        "customer_key",
        *_profile_columns("p"),
        F.timestamp_seconds("time_stamp").alias("valid_from"),
        F.timestamp_seconds(until).alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def sales_by_profile(priced_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Lines, orders and USD revenue per row of the customer ``history``: each line counts for the
    profile that its customer had at checkout.  Lines without customer or time are left out."""
    sales = with_customer_key(priced_lines).where(F.col("customer_key").isNotNull() & F.col("time_stamp").isNotNull())
    starts = history.select("customer_key", F.unix_seconds("valid_from").alias("time_stamp"), "valid_from")
    profile = latest_before(sales, starts, "customer_key", "valid_from")
    sums = sales.join(profile, ["customer_key", "time_stamp"]).groupBy("customer_key", "valid_from").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"), F.sum("revenue_usd").alias("revenue_usd")
    )
    return history.join(sums, ["customer_key", "valid_from"]).select(
        "customer_key", "valid_from", "valid_to", "is_current", "customer_id", *PROFILE_COLUMNS[1:],
        "lines", "orders", "revenue_usd",
    )


# ---------------------------------------------------------------- products

PRODUCT_TIE_COLUMNS = [
    "sku", "name", "product_type", "product_type_value", "gender", "category_name", "category",
    "attribute_set", "attribute_set_id", "material_design", "price", "min_price", "max_price",
    "min_price_format", "max_price_format", "gold_weight", "fixed_silver_weight",
    "none_metal_weight", "has_platinum_palladium", "qty", "store_code", "type_id",
    "collection_id", "collection", "visible_contents", "is_eternity",
    "is_bracelet_without_chain", "brand_line", "size_cm", "category_name_clean", "price_tier",
]


def dedupe_products(stg_products: DataFrame) -> DataFrame:
    """One catalog row per product: the greatest crawled_url in binary order, ties
    by the other columns ascending, NULLs last.  The row_number filter plans as a
    partial top-1 before the shuffle, so a product crawled very often is reduced
    on each map task."""
    order = [F.col("crawled_url").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in PRODUCT_TIE_COLUMNS]
    w = Window.partitionBy("product_id").orderBy(*order)
    return stg_products.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def flag_products(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.coalesce(F.col("gold_weight") > 0, F.lit(False)).alias("has_gold"),
        F.coalesce(F.col("fixed_silver_weight") > 0, F.lit(False)).alias("has_silver"),
        F.coalesce(F.col("qty") > 0, F.lit(False)).alias("is_in_stock"),
    )


def price_spread(min_price: Column, max_price: Column) -> tuple[Column, Column]:
    rng = max_price - min_price
    pct = F.round(F.try_divide(rng, F.nullif(min_price, F.lit(0.0))) * 100, 2)
    return rng, pct


def dim_products(stg_products: DataFrame, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """One row per product from the deduplicated catalog."""
    top = flag_products(dedupe_products(stg_products))
    rng, pct = price_spread(F.col("min_price"), F.col("max_price"))
    return top.select(
        keys.product_sk(F.col("product_id")).alias("product_sk"),
        "product_id", "sku", "name", "product_type", "product_type_value", "brand_line", "size_cm",
        "gender", F.col("category_name_clean").alias("category_name"), "category", "attribute_set",
        "attribute_set_id", "collection_id", "collection", "material_design", "gold_weight",
        "fixed_silver_weight", "none_metal_weight", "has_gold", "has_silver",
        "has_platinum_palladium", F.col("price").alias("current_price"), "min_price", "max_price",
        "min_price_format", "max_price_format", "price_tier",
        rng.alias("price_range"), pct.alias("price_range_pct"),
        F.col("qty").alias("stock_qty"), "is_in_stock", "is_eternity", "is_bracelet_without_chain",
        F.col("crawled_url").alias("product_url"), "store_code", "type_id",
        *_audit(config),
    )


# ---------------------------------------------------------------- calendar

def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day, start and end inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )


def _long(c: Column) -> Column:
    return c.cast("bigint")


def dim_date(spark: SparkSession, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """The calendar with parts, labels and flags; weeks start on Sunday."""
    d = F.col("date")
    return date_spine(spark, config.calendar_start, config.calendar_end).select(
        keys.date_sk(d).alias("date_sk"),
        _long(F.date_format(d, "yyyyMMdd")).alias("date_key"),
        d,
        _long(F.year(d)).alias("year"),
        _long(F.quarter(d)).alias("quarter"),
        _long(F.month(d)).alias("month"),
        dates.sunday_week(d).alias("week"),
        _long(F.dayofmonth(d)).alias("day"),
        _long(F.dayofyear(d)).alias("day_of_year"),
        _long(F.dayofweek(d)).alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_year"),
        F.concat(F.date_format(d, "MMM"), F.lit(" "), F.year(d).cast("string")).alias("month_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d == F.trunc(d, "month")).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.date_format(d, "yyyy-MM-dd").alias("date_formatted"),
        *_audit(config, updated=False),
    )


# ---------------------------------------------------------------- stores

def store_geo_counts(lines: DataFrame) -> DataFrame:
    """Checkout lines per store and buyer location (partial aggregation first)."""
    return (
        lines.where(F.col("store_id").isNotNull() & F.col("ip_country_code").isNotNull())
        .groupBy("store_id", "ip_country_code", "ip_country_name", "ip_continent")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "store_id",
            F.col("ip_country_code").alias("country_code"),
            F.col("ip_country_name").alias("country"),
            F.col("ip_continent").alias("continent"),
            "lines",
        )
    )


def primary_store_country(lines: DataFrame) -> DataFrame:
    """Per store, the buyer location group with the most lines; ties by country
    code, then continent, ascending with NULLs last."""
    counts = store_geo_counts(lines)
    w = Window.partitionBy("store_id").orderBy(
        F.col("lines").desc(), F.col("country_code").asc_nulls_last(), F.col("continent").asc_nulls_last()
    )
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("store_id", "country_code", "country", F.col("continent").alias("region"))
    )


def store_code_pairs(stg_products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (store_code, store_id) pairs whose catalog rows and checkout lines
    share a product.  Both sides are reduced to distinct pairs before the join."""
    catalog = (
        stg_products.where(F.col("store_code").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "store_code")
        .distinct()
    )
    sold = (
        lines.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "store_id")
        .distinct()
    )
    return catalog.join(sold, "product_id").select("store_code", "store_id").distinct()


def attach_store_codes(primary: DataFrame, pairs: DataFrame, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """Each located store with each of its codes; a store with none gets the
    prefix plus its lower-case country code."""
    joined = primary.join(pairs, "store_id", "left")
    return joined.withColumn(
        "store_code",
        F.coalesce(F.col("store_code"), F.concat(F.lit(config.store_code_prefix), F.lower("country_code"))),
    )


def store_url(country_code: Column, brand: str) -> Column:
    suffix = (
        F.when(country_code == "US", "com").when(country_code == "GB", "co.uk").otherwise(F.lower(country_code))
    )
    return F.concat(F.lit(f"https://www.{brand}."), suffix)


def dim_store(lines: DataFrame, stg_products: DataFrame, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """Stores inferred from where their buyers are, one row per store and code."""
    stores = attach_store_codes(primary_store_country(lines), store_code_pairs(stg_products, lines), config)
    cc = F.col("country_code")
    return stores.where(F.col("store_id").isNotNull()).select(
        keys.store_sk(F.col("store_id"), F.col("store_code")).alias("store_sk"),
        "store_id", "store_code", "country_code", "country", "region",
        codes.lookup(codes.CURRENCY_BY_COUNTRY, cc, codes.DEFAULT_CURRENCY).alias("currency_code"),
        codes.lookup(codes.CURRENCY_NAME_BY_COUNTRY, cc, codes.DEFAULT_CURRENCY_NAME).alias("currency_name"),
        codes.lookup(codes.LANGUAGE_BY_COUNTRY, cc, codes.DEFAULT_LANGUAGE).alias("language"),
        store_url(cc, config.brand).alias("store_url"),
        F.lit(True).alias("is_active"),
        *_audit(config),
    )


# ---------------------------------------------------------------- locations

def dim_location(lines: DataFrame, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """Distinct located places; the key hashes country and city only, so one city
    name in two regions shares a key."""
    places = (
        lines.where(F.col("ip_country_code").isNotNull())
        .select("ip_country_code", "ip_country_name", "ip_city", "ip_region_name", "ip_continent")
        .distinct()
    )
    return places.select(
        keys.location_sk(F.col("ip_country_code"), F.col("ip_city")).alias("location_sk"),
        F.col("ip_country_code").alias("country_code"),
        F.col("ip_country_name").alias("country"),
        F.col("ip_city").alias("city"),
        F.col("ip_region_name").alias("state_region"),
        F.col("ip_continent").alias("continent"),
        *_audit(config, updated=False),
    )
