"""Declared schemas of the raw inputs.  Nothing is inferred when reading."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

OPTION = T.StructType(
    [
        T.StructField("option_id", S),
        T.StructField("option_label", S),
        T.StructField("value_id", S),
        T.StructField("value_label", S),
    ]
)

CART_ITEM = T.StructType(
    [
        T.StructField("product_id", L),
        T.StructField("price", S),
        T.StructField("currency", S),
        T.StructField("option", T.ArrayType(OPTION)),
    ]
)

EVENT_SCALARS = [
    ("time_stamp", L),
    ("ip", S),
    ("user_agent", S),
    ("resolution", S),
    ("user_id_db", S),
    ("device_id", S),
    ("api_version", S),
    ("store_id", S),
    ("local_time", S),
    ("show_recommendation", S),
    ("current_url", S),
    ("referrer_url", S),
    ("email_address", S),
    ("order_id", S),
]

EVENTS = T.StructType(
    [T.StructField("collection", S)]
    + [T.StructField(n, t) for n, t in EVENT_SCALARS]
    + [T.StructField("cart_products", T.ArrayType(CART_ITEM))]
)

IP_LOCATIONS = T.StructType(
    [T.StructField(n, S) for n in ("ip", "city", "region", "country_short")]
)

PRODUCT_TEXT_COLUMNS = [
    "sku", "name", "product_type", "product_type_value", "gender", "category_name",
    "category", "attribute_set", "attribute_set_id", "material_design", "price",
    "min_price", "max_price", "min_price_format", "max_price_format", "gold_weight",
    "fixed_silver_weight", "none_metal_weight", "platinum_palladium_info_in_alloy", "qty",
    "crawled_url", "store_code", "type_id", "collection_id", "collection",
    "visible_contents", "show_popup_quantity_eternity", "bracelet_without_chain",
]

PRODUCTS = T.StructType(
    [T.StructField("product_id", L)] + [T.StructField(n, S) for n in PRODUCT_TEXT_COLUMNS]
)

EXCHANGE_RATES = T.StructType(
    [
        T.StructField("currency_raw", S),
        T.StructField("country_short_code", S),
        T.StructField("exchange_rate_to_usd_amount", T.DoubleType()),
    ]
)

RATE_HISTORY = T.StructType(
    [
        T.StructField("currency_raw", S),
        T.StructField("country_short_code", S),
        T.StructField("valid_from", T.DateType()),
        T.StructField("exchange_rate_to_usd_amount", T.DoubleType()),
    ]
)

# Column order of the staged checkout lines.
CHECKOUT_LINE_COLUMNS = [n for n, _ in EVENT_SCALARS] + [
    "product_id", "price", "currency", "option_id", "option_label", "value_id", "value_label",
    "ip_country_code", "ip_country_name", "ip_city", "ip_region_name", "ip_continent",
]

FACT_COLUMNS = [
    "order_item_sk", "customer_sk", "order_date_sk", "product_sk", "store_sk", "location_sk",
    "order_id", "product_id", "option_id", "value_id", "checkout_timestamp", "checkout_date",
    "checkout_year", "checkout_month", "checkout_day", "checkout_day_of_week", "checkout_hour",
    "local_time", "option_label", "value_label", "currency_symbol", "currency_code",
    "exchange_rate", "ip_country_code", "ip_country_name", "ip_city", "ip_region_name",
    "ip_continent", "user_agent", "resolution", "screen_width", "screen_height", "device_type",
    "browser", "operating_system", "current_url", "referrer_url", "traffic_source",
    "has_recommendation", "api_version", "quantity", "unit_price_local", "revenue_local",
    "unit_price_usd", "revenue_usd", "cost_usd", "gross_profit_usd", "gross_margin_pct",
    "is_registered_user", "is_guest_user", "has_email", "has_customization",
    "is_revenue_generating", "created_at", "updated_at", "data_quality_status",
]
