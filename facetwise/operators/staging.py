"""Staging: successful checkouts flattened to option lines, valid IP locations with
country names, and the typed, labelled product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.config import WarehouseConfig
from facetwise.functions import codes, parsing
from facetwise.schemas import CHECKOUT_LINE_COLUMNS, EVENT_SCALARS

CHECKOUT = "checkout_success"
EVENT_COLUMNS = [n for n, _ in EVENT_SCALARS]
GEO_COLUMNS = ["ip_country_code", "ip_country_name", "ip_city", "ip_region_name", "ip_continent"]


# ---------------------------------------------------------------- checkouts

def filter_checkouts(events: DataFrame) -> DataFrame:
    """Events whose collection is exactly 'checkout_success' (case and spaces
    matter); the equality is pushed into the Parquet scan."""
    return events.where(F.col("collection") == CHECKOUT)


def flatten_cart(checkouts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event, cart item and option.  An empty or NULL cart or option
    list gives no row; an option whose fields are all NULL still gives one."""
    keep = EVENT_COLUMNS if keep is None else keep
    items = checkouts.select(*keep, F.explode("cart_products").alias("item"))
    return items.select(
        *keep,
        F.col("item.product_id").alias("product_id"),
        F.col("item.price").alias("price"),
        F.col("item.currency").alias("currency"),
        F.explode("item.option").alias("opt"),
    ).select(
        *keep, "product_id", "price", "currency",
        F.col("opt.option_id").alias("option_id"),
        F.col("opt.option_label").alias("option_label"),
        F.col("opt.value_id").alias("value_id"),
        F.col("opt.value_label").alias("value_label"),
    )


def normalize_prices(checkouts: DataFrame) -> DataFrame:
    """Each distinct non-NULL price text of checkout cart items with its number."""
    texts = (
        checkouts.select(F.explode("cart_products.price").alias("price_text"))
        .where(F.col("price_text").isNotNull())
        .distinct()
    )
    return texts.select("price_text", parsing.shop_price(F.col("price_text")).alias("price"))


# ---------------------------------------------------------------- IP locations

def filter_valid_ips(ips: DataFrame) -> DataFrame:
    """Rows that can place an address: an IP and a real country code.  NOT IN also
    drops a NULL country; 'NA' (Namibia) passes."""
    return ips.where(
        F.col("ip").isNotNull()
        & F.col("country_short").isNotNull()
        & ~F.col("country_short").isin(*codes.INVALID_COUNTRY_MARKERS)
    )


def _with_country_name(spark: SparkSession, df: DataFrame, code_col: str, name_col: str) -> DataFrame:
    # The code list has a fixed size (ISO 3166), so broadcasting it is bounded.
    names = F.broadcast(codes.country_name_table(spark))
    return df.join(names, df[code_col] == names["code"], "left").select(
        *[df[c] for c in df.columns],
        F.coalesce(names["name"], df[code_col]).alias(name_col),
    )


def decode_countries(spark: SparkSession, ips: DataFrame) -> DataFrame:
    """Distinct country codes of valid rows with their English names; a code the
    list lacks is its own name."""
    valid = filter_valid_ips(ips).select(F.col("country_short").alias("country_code")).distinct()
    return _with_country_name(spark, valid, "country_code", "country_name")


def stg_ip(spark: SparkSession, ips: DataFrame) -> DataFrame:
    """Valid IP-location rows with decoded country names; not deduplicated."""
    valid = filter_valid_ips(ips).select("ip", "city", "region", F.col("country_short").alias("country_code"))
    return _with_country_name(spark, valid, "country_code", "country_name")


def _geo_lookup(stg_ip_df: DataFrame) -> DataFrame:
    return stg_ip_df.select(
        F.col("ip").alias("geo_ip"),
        F.col("country_code").alias("ip_country_code"),
        F.col("country_name").alias("ip_country_name"),
        F.col("city").alias("ip_city"),
        F.col("region").alias("ip_region_name"),
        F.col("region").alias("ip_continent"),
    )


def enrich_geo(events: DataFrame, stg_ip_df: DataFrame) -> DataFrame:
    """Left join on the exact IP text; an address listed twice gives two rows.

    The lookup grows with traffic, so no broadcast is forced: adaptive execution
    broadcasts it at run time when it is small and splits skewed (proxy) addresses
    otherwise."""
    geo = _geo_lookup(stg_ip_df)
    joined = events.join(geo, events["ip"] == geo["geo_ip"], "left")
    return joined.drop("geo_ip")


def stg_checkout(spark: SparkSession, events: DataFrame, ips: DataFrame) -> DataFrame:
    """Checkout option lines with numeric price and the buyer's IP location.

    Events are located before the cart is flattened, so the join shuffles one row
    per event rather than one per option line."""
    checkouts = filter_checkouts(events).select(*EVENT_COLUMNS, "cart_products")
    located = enrich_geo(checkouts, stg_ip(spark, ips))
    lines = flatten_cart(located, keep=EVENT_COLUMNS + GEO_COLUMNS)
    return lines.withColumn("price", parsing.shop_price(F.col("price"))).select(*CHECKOUT_LINE_COLUMNS)


def checkout_items_keep_optionless(spark: SparkSession, events: DataFrame, ips: DataFrame) -> DataFrame:
    """Checkout lines at item grain: an item without options gives one line with
    NULL option fields, and an item with n options spreads its price over n lines."""
    checkouts = filter_checkouts(events).select(*EVENT_COLUMNS, "cart_products")
    located = enrich_geo(checkouts, stg_ip(spark, ips))
    keep = EVENT_COLUMNS + GEO_COLUMNS
    items = located.select(*keep, F.explode("cart_products").alias("item"))
    n_options = F.size(F.coalesce(F.col("item.option"), F.array()))
    lines = items.select(
        *keep,
        F.col("item.product_id").alias("product_id"),
        F.col("item.currency").alias("currency"),
        (parsing.shop_price(F.col("item.price")) / F.greatest(n_options, F.lit(1))).alias("price"),
        F.explode_outer(
            F.when(n_options > 0, F.col("item.option"))
        ).alias("opt"),
    )
    return lines.select(
        *[c for c in CHECKOUT_LINE_COLUMNS if c not in ("option_id", "option_label", "value_id", "value_label")],
        F.col("opt.option_id").alias("option_id"),
        F.col("opt.option_label").alias("option_label"),
        F.col("opt.value_id").alias("value_id"),
        F.col("opt.value_label").alias("value_label"),
    ).select(*CHECKOUT_LINE_COLUMNS)


# ---------------------------------------------------------------- catalog

def type_products(products: DataFrame) -> DataFrame:
    """Catalog rows with a product id, numbers and flags typed from scraped text."""
    c = F.col
    return products.where(c("product_id").isNotNull()).select(
        "product_id", "sku", "name", "product_type", "product_type_value", "gender",
        "category_name", "category", "attribute_set", "attribute_set_id", "material_design",
        parsing.decimal_text(c("price")).alias("price"),
        parsing.decimal_text(c("min_price")).alias("min_price"),
        parsing.decimal_text(c("max_price")).alias("max_price"),
        "min_price_format", "max_price_format",
        parsing.decimal_text(c("gold_weight")).alias("gold_weight"),
        parsing.decimal_text(c("fixed_silver_weight")).alias("fixed_silver_weight"),
        parsing.decimal_text(c("none_metal_weight")).alias("none_metal_weight"),
        parsing.integer_text(c("platinum_palladium_info_in_alloy")).alias("has_platinum_palladium"),
        parsing.integer_text(c("qty")).alias("qty"),
        "crawled_url", "store_code", "type_id", "collection_id", "collection", "visible_contents",
        parsing.is_integer_one(c("show_popup_quantity_eternity")).alias("is_eternity"),
        parsing.is_integer_one(c("bracelet_without_chain")).alias("is_bracelet_without_chain"),
    )


def stg_products(products: DataFrame, config: WarehouseConfig = WarehouseConfig()) -> DataFrame:
    """Typed catalog rows plus brand line, size, clean category and price tier."""
    typed = type_products(products)
    return typed.select(
        "*",
        parsing.brand_line(F.col("name"), config.brand_upper).alias("brand_line"),
        parsing.size_cm(F.col("name")).alias("size_cm"),
        parsing.clean_category(F.col("category_name")).alias("category_name_clean"),
        parsing.price_tier(F.col("price")).alias("price_tier"),
    )


def publish_views(spark: SparkSession, views: dict[str, DataFrame]) -> list[str]:
    """Expose staging results to SQL users as temporary views; nothing is stored."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
