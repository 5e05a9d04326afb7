"""Named jobs: each takes a SparkSession and the folder of one delivery of the raw
tables (``raw_events``, ``raw_events_next``, ``ip_locations``, ``products``,
``exchange_rate``, each ``<name>.parquet``) and returns a DataFrame.

Jobs over the stored warehouse build it once per session and input folder under
the shared folder (``spark.checkpoint.dir``) and read the stored tables; jobs that
change the warehouse (incremental loads, merges, writes) work on a fresh copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise import storage
from facetwise.config import WarehouseConfig
from facetwise.functions import classify, codes, keys, parsing
from facetwise.operators import dimensions as dims
from facetwise.operators import (
    analytics,
    buyer_journeys,
    buyer_sketches,
    day_rates,
    facts,
    recommendations,
    reports,
    staging,
)
from facetwise.plans.warehouse import (
    Warehouse,
    build_dimensions,
    build_staging,
    build_warehouse,
    checkout_lines,
    fact_rows_with_store,
    listed_fact_rows,
    listed_rows_with_store,
    load_exchange_rates,
    materialize,
    stage_increment,
)
from facetwise.schemas import FACT_COLUMNS
from facetwise.session import configure, new_work_dir
from facetwise.sources import sinks
from facetwise.sources.readers import Sources
from facetwise.streaming import jobs as streams

CONFIG = WarehouseConfig()
BOTH_DELIVERIES = ("raw_events", "raw_events_next")
_BUILT: dict[tuple, Warehouse] = {}


def sources(spark: SparkSession, folder: str, *events: str) -> Sources:
    configure(spark)
    return Sources(spark, folder, events or ("raw_events",))


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse built from the main delivery, once per session and folder."""
    configure(spark)
    key = (folder, id(spark.sparkContext._jsc))
    wh = _BUILT.get(key)
    if wh is None or not storage.has_data_files(spark, wh.path("fact_sale")):
        root = new_work_dir(spark, "warehouse")
        wh = build_warehouse(spark, sources(spark, folder), root, CONFIG)
        _BUILT[key] = wh
    return wh


def _lines(spark, folder, *events) -> DataFrame:
    src = sources(spark, folder, *events)
    return staging.stg_checkout(spark, src.events(), src.ip_locations())


def _checkouts(spark, folder) -> DataFrame:
    return staging.filter_checkouts(sources(spark, folder).events())


def _stg_products(spark, folder) -> DataFrame:
    return staging.stg_products(sources(spark, folder).products(), CONFIG)


# ---------------------------------------------------------------- sources

def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    return sources(spark, folder).events()


def scan_ip_locations(spark: SparkSession, folder: str) -> DataFrame:
    return sources(spark, folder).ip_locations()


def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    return sources(spark, folder).products()


def load_exchange_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "rates")
    return load_exchange_rates(spark, sources(spark, folder).exchange_rates(), f"{work}/exchange_rate", f"{work}/_staged")


# ---------------------------------------------------------------- staging

def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Make ``df`` the view ``name`` and read it by that name."""
    staging.publish_views(spark, {name: df})
    return spark.table(name)


def stg_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Valid IP locations with country names, published as the view ``stg_ip``."""
    return _publish(spark, "stg_ip", staging.stg_ip(spark, sources(spark, folder).ip_locations()))


def stg_checkout(spark: SparkSession, folder: str) -> DataFrame:
    """Located checkout lines, published as the view ``stg_checkout``."""
    return _publish(spark, "stg_checkout", _lines(spark, folder))


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """The typed and labelled catalog, published as the view ``stg_products``."""
    return _publish(spark, "stg_products", _stg_products(spark, folder))


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    stg = build_staging(spark, sources(spark, folder), CONFIG)
    staging.publish_views(spark, stg.views())
    return spark.table("stg_ip")


def filter_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    return _checkouts(spark, folder)


def flatten_cart(spark: SparkSession, folder: str) -> DataFrame:
    return staging.flatten_cart(_checkouts(spark, folder), keep=["order_id", "time_stamp", "store_id"])


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_prices(_checkouts(spark, folder))


def filter_valid_ips(spark: SparkSession, folder: str) -> DataFrame:
    return staging.filter_valid_ips(sources(spark, folder).ip_locations())


def decode_countries(spark: SparkSession, folder: str) -> DataFrame:
    return staging.decode_countries(spark, sources(spark, folder).ip_locations())


def enrich_geo(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    events = staging.filter_checkouts(src.events()).select("order_id", "time_stamp", "ip")
    return staging.enrich_geo(events, staging.stg_ip(spark, src.ip_locations()))


def checkout_items_keep_optionless(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return staging.checkout_items_keep_optionless(spark, src.events(), src.ip_locations())


def type_products(spark: SparkSession, folder: str) -> DataFrame:
    return staging.type_products(sources(spark, folder).products()).select(
        "product_id", "crawled_url", "price", "min_price", "max_price", "gold_weight", "fixed_silver_weight",
        "none_metal_weight", "qty", "has_platinum_palladium", "is_eternity", "is_bracelet_without_chain",
    )


def extract_name_attributes(spark: SparkSession, folder: str) -> DataFrame:
    names = (
        sources(spark, folder).products()
        .where(F.col("product_id").isNotNull() & F.col("name").isNotNull())
        .select("name")
        .distinct()
    )
    return names.select(
        "name",
        parsing.brand_line(F.col("name"), CONFIG.brand_upper).alias("brand_line"),
        parsing.size_cm(F.col("name")).alias("size_cm"),
    )


def clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    cats = sources(spark, folder).products().where(F.col("product_id").isNotNull()).select("category_name").distinct()
    return cats.select("category_name", parsing.clean_category(F.col("category_name")).alias("category_name_clean"))


def tier_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _stg_products(spark, folder).select("product_id", "crawled_url", "price", "price_tier")


# ---------------------------------------------------------------- dimensions

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_customers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_products")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_date")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_store")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("dim_location")


def latest_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return dims.latest_customer_profile(_lines(spark, folder))


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return dims.customer_lifetime(_lines(spark, folder))


def dedupe_products(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dedupe_products(_stg_products(spark, folder)).select("product_id", "crawled_url", "store_code", "price")


def flag_products(spark: SparkSession, folder: str) -> DataFrame:
    return dim_products(spark, folder).select("product_id", "has_gold", "has_silver", "is_in_stock")


def price_spread(spark: SparkSession, folder: str) -> DataFrame:
    return dim_products(spark, folder).select("product_id", "min_price", "max_price", "price_range", "price_range_pct")


def store_geo_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dims.store_geo_counts(_lines(spark, folder))


def primary_store_country(spark: SparkSession, folder: str) -> DataFrame:
    return dims.primary_store_country(_lines(spark, folder))


def store_code_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return dims.store_code_pairs(_stg_products(spark, folder), _lines(spark, folder))


def attach_store_codes(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    pairs = dims.store_code_pairs(_stg_products(spark, folder), lines)
    return dims.attach_store_codes(dims.primary_store_country(lines), pairs, CONFIG).select(
        "store_id", "store_code", "country_code"
    )


def store_currency(spark: SparkSession, folder: str) -> DataFrame:
    primary = dims.primary_store_country(_lines(spark, folder))
    cc = F.col("country_code")
    return primary.select(
        "store_id", "country_code",
        codes.lookup(codes.CURRENCY_BY_COUNTRY, cc, codes.DEFAULT_CURRENCY).alias("currency_code"),
        codes.lookup(codes.CURRENCY_NAME_BY_COUNTRY, cc, codes.DEFAULT_CURRENCY_NAME).alias("currency_name"),
    )


def store_url(spark: SparkSession, folder: str) -> DataFrame:
    return dim_store(spark, folder).select(
        "store_id", "store_code", "country_code", dims.store_url(F.col("country_code"), CONFIG.brand).alias("store_url")
    )


def store_language(spark: SparkSession, folder: str) -> DataFrame:
    primary = dims.primary_store_country(_lines(spark, folder))
    return primary.select(
        "store_id", "country_code",
        codes.lookup(codes.LANGUAGE_BY_COUNTRY, F.col("country_code"), codes.DEFAULT_LANGUAGE).alias("language"),
    )


# ---------------------------------------------------------------- fact parts

def fact_sale(spark: SparkSession, folder: str) -> DataFrame:
    return built_warehouse(spark, folder).table("fact_sale")


def checkout_time(spark: SparkSession, folder: str) -> DataFrame:
    df = facts.checkout_time(_checkouts(spark, folder).select("order_id", "time_stamp", "local_time"))
    return df.select(
        "order_id", "time_stamp", "checkout_timestamp", "checkout_date", "checkout_year", "checkout_month",
        "checkout_day", "checkout_day_of_week", "checkout_hour", "local_time",
    )


def _priced_lines(spark, folder, *events) -> DataFrame:
    src = sources(spark, folder, *events)
    lines = staging.stg_checkout(spark, src.events(), src.ip_locations())
    return facts.revenue_measures(facts.attach_exchange_rate(lines, src.exchange_rates()))


def revenue_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _priced_lines(spark, folder).select(
        "order_id", "product_id", "option_id", "value_id", "exchange_rate", "quantity", "unit_price_local",
        "revenue_local", "unit_price_usd", "revenue_usd", "cost_usd", "gross_profit_usd", "gross_margin_pct",
    )


def flag_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts.sale_flags(_priced_lines(spark, folder)).select(
        "order_id", "product_id", "option_id", "value_id", "has_recommendation", "is_registered_user",
        "is_guest_user", "has_email", "has_customization", "is_revenue_generating",
    )


def _distinct_checkout_values(spark, folder, column) -> DataFrame:
    return _checkouts(spark, folder).select(column).distinct()


def screen_size(spark: SparkSession, folder: str) -> DataFrame:
    r = F.col("resolution")
    return _distinct_checkout_values(spark, folder, "resolution").select(
        "resolution", parsing.screen_part(r, 0).alias("screen_width"), parsing.screen_part(r, 1).alias("screen_height")
    )


def _user_agents(spark, folder):
    return _distinct_checkout_values(spark, folder, "user_agent")


def classify_device(spark: SparkSession, folder: str) -> DataFrame:
    return _user_agents(spark, folder).select("user_agent", classify.device_type(F.lower("user_agent")).alias("device_type"))


def classify_browser(spark: SparkSession, folder: str) -> DataFrame:
    return _user_agents(spark, folder).select("user_agent", classify.browser(F.lower("user_agent")).alias("browser"))


def classify_os(spark: SparkSession, folder: str) -> DataFrame:
    return _user_agents(spark, folder).select(
        "user_agent", classify.operating_system(F.lower("user_agent")).alias("operating_system")
    )


def classify_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_checkout_values(spark, folder, "referrer_url").select(
        "referrer_url", classify.traffic_source(F.col("referrer_url"), CONFIG.brand).alias("traffic_source")
    )


def resolve_currency(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _lines(spark, folder).select(F.col("currency").alias("currency_symbol"), "ip_country_code").distinct()
    return pairs.select(
        "currency_symbol", "ip_country_code",
        codes.resolve_currency_code(F.col("currency_symbol"), F.col("ip_country_code")).alias("currency_code"),
    )


def attach_exchange_rate(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _lines(spark, folder).select("currency", "ip_country_code").distinct()
    rated = facts.attach_exchange_rate(pairs, sources(spark, folder).exchange_rates())
    return rated.select(F.col("currency").alias("currency_symbol"), "ip_country_code", "exchange_rate")


def lookup_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    lines = facts.checkout_time(
        checkout_lines(wh).withColumn("customer_key", keys.customer_key(F.col("user_id_db"), F.col("device_id")))
    )
    keyed = facts.lookup_dimension_keys(lines, wh.table("dim_products"), wh.table("dim_store"), CONFIG)
    return keyed.select(
        "order_id", "product_id", "option_id", "value_id", "store_id", "customer_sk", "order_date_sk",
        "product_sk", "store_sk",
    )


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    lines = checkout_lines(wh)

    def kind(name: str, text: F.Column, df: DataFrame) -> DataFrame:
        t = df.select(text.alias("natural_key")).distinct()
        return t.select(F.lit(name).alias("kind"), "natural_key", keys.surrogate_key(F.col("natural_key")).alias("sk"))

    parts = [
        kind("customer", keys.customer_key(F.col("user_id_db"), F.col("device_id")), lines),
        kind("product", F.col("product_id").cast("string"), wh.table("dim_products")),
        kind("date", F.date_format("date", "yyyy-MM-dd"), wh.table("dim_date")),
        kind("store", F.concat("store_id", "store_code"), wh.table("dim_store")),
        kind("location", keys.location_text(F.col("ip_country_code"), F.col("ip_city")), lines),
        kind("order_item", keys.order_item_text(F.col("order_id"), F.col("product_id"), F.col("option_id"), F.col("value_id")), lines),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_status_counts(built_warehouse(spark, folder).listed_fact())


def quality_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_status_counts(built_warehouse(spark, folder).listed_fact(), by_day=True)


# ---------------------------------------------------------------- sinks and loads

def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an older dim_products in place with the current one."""
    wh = built_warehouse(spark, folder)
    target = new_work_dir(spark, "dim_products")
    older = wh.table("dim_products").where(F.col("price_tier") == "Luxury").withColumn("name", F.lit("older crawl"))
    sinks.write_table(older, target, f"{target}_staging")
    return sinks.write_table(wh.table("dim_products"), target, f"{target}_staging")


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    target = new_work_dir(spark, "fact_sale")
    sinks.write_partitioned(built_warehouse(spark, folder).listed_fact(), target)
    return sinks.read_partitioned(spark, target, FACT_COLUMNS)


def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    target = new_work_dir(spark, "fact_sale_clustered")
    sinks.write_clustered(built_warehouse(spark, folder).listed_fact(), target)
    return sinks.read_partitioned(spark, target, FACT_COLUMNS)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    wh = build_warehouse(spark, sources(spark, folder), new_work_dir(spark, "warehouse"), CONFIG)
    return wh.row_counts()


def _first_load(spark, folder) -> Warehouse:
    return build_warehouse(spark, sources(spark, folder), new_work_dir(spark, "warehouse"), CONFIG)


def fact_sale_incremental(spark: SparkSession, folder: str) -> DataFrame:
    wh = _first_load(spark, folder)
    build_warehouse(spark, sources(spark, folder, *BOTH_DELIVERIES), wh.root, CONFIG)
    return wh.table("fact_sale")


def fact_sale_incremental_lookback(spark: SparkSession, folder: str) -> DataFrame:
    wh = _first_load(spark, folder)
    build_warehouse(spark, sources(spark, folder, *BOTH_DELIVERIES), wh.root, CONFIG, lookback_days=7)
    return wh.table("fact_sale")


def fact_sale_resume(spark: SparkSession, folder: str) -> DataFrame:
    """An incremental load stopped after staging and after publishing some of its
    days, then run again: the rerun finishes the staged load."""
    wh = _first_load(spark, folder)
    both = sources(spark, folder, *BOTH_DELIVERIES)
    rebuilt = build_staging(spark, both, CONFIG)
    lines = materialize(rebuilt.stg_checkout, f"{wh.work}/stg_checkout")
    build_dimensions(wh, lines, rebuilt.stg_products)
    manifest = stage_increment(wh, lines)
    sinks.publish_merge(spark, wh.path("fact_sale"), manifest, wh.fact_loads, FACT_COLUMNS, only_days=manifest.days[::2])
    build_warehouse(spark, both, wh.root, CONFIG)
    return wh.table("fact_sale")


def select_increment(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    high_water = sinks.latest_day(spark, wh.path("fact_sale"))
    return facts.select_increment(_lines(spark, folder, *BOTH_DELIVERIES), high_water, 0)


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the next delivery's new fact lines into a stored first-load fact."""
    wh = _first_load(spark, folder)
    both = sources(spark, folder, *BOTH_DELIVERIES)
    rebuilt = build_staging(spark, both, CONFIG)
    lines = materialize(rebuilt.stg_checkout, f"{wh.work}/stg_checkout")
    build_dimensions(wh, lines, rebuilt.stg_products)
    high_water = sinks.latest_day(spark, wh.path("fact_sale"))
    delta = listed_fact_rows(wh, facts.select_increment(lines, high_water, 0))
    sinks.upsert_by_key(spark, wh.path("fact_sale"), delta, wh.fact_loads, FACT_COLUMNS, index=wh.fact_days)
    return wh.table("fact_sale")


# ---------------------------------------------------------------- reports

def revenue_by_month_country(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return reports.revenue_by_month_country(_lines(spark, folder), src.exchange_rates())


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return reports.sales_report(wh.table("fact_sale"), wh.table("dim_date"), wh.table("dim_location"), wh.table("dim_products"))


def revenue_by_day_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_day_store(fact_rows_with_store(built_warehouse(spark, folder)))


def daily_sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales_kpis(fact_sale(spark, folder))


def channel_device_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_device_mix(built_warehouse(spark, folder).listed_fact())


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_country(fact_sale(spark, folder))


def option_value_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.option_value_popularity(_lines(spark, folder))


def unlocated_checkout_ips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unlocated_checkout_ips(_lines(spark, folder), sources(spark, folder).ip_locations())


def unconverted_currency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unconverted_currency_audit(_lines(spark, folder), sources(spark, folder).exchange_rates())


def catalog_price_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalog_price_anomalies(dim_products(spark, folder))


def product_recrawl_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_recrawl_changes(_stg_products(spark, folder))


def duplicate_and_late_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    deliveries = {name: src.with_events(name).events() for name in BOTH_DELIVERIES}
    return reports.duplicate_and_late_event_audit(deliveries, "raw_events")


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return reports.customer_rfm(wh.listed_fact(), wh.table("dim_customers"))


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_retention_monthly(_lines(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    tables = {
        "dim_customers": "customer_sk",
        "dim_products": "product_sk",
        "dim_date": "date_sk",
        "dim_store": "store_sk",
        "dim_location": "location_sk",
        "fact_sale": "order_item_sk",
    }
    frames = {name: wh.listed_fact() if name == "fact_sale" else wh.table(name) for name in tables}
    return reports.check_primary_keys({name: (frames[name], key) for name, key in tables.items()})


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    fks = {
        "customer_sk": ("dim_customers", wh.table("dim_customers"), "customer_sk"),
        "order_date_sk": ("dim_date", wh.table("dim_date"), "date_sk"),
        "product_sk": ("dim_products", wh.table("dim_products"), "product_sk"),
        "store_sk": ("dim_store", wh.table("dim_store"), "store_sk"),
        "location_sk": ("dim_location", wh.table("dim_location"), "location_sk"),
    }
    return reports.check_foreign_keys(wh.listed_fact(), fks)



def revenue_at_day_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per currency at each day's exchange rate and at the latest one."""
    return day_rates.revenue_at_day_rates(_lines(spark, folder), sources(spark, folder).exchange_rate_history())


def fact_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Why the fact's revenue exceeds what buyers ordered, per month and currency symbol."""
    wh = built_warehouse(spark, folder)
    return reports.revenue_reconciliation(sources(spark, folder).events(), checkout_lines(wh), wh.listed_fact())


def preview_load_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What stored days would lose if the next delivery were loaded; nothing is changed.

    Keys of the stored fact are read only from days that may hold an order of the delivery."""
    wh = built_warehouse(spark, folder)
    stored = sinks.stored_days(spark, wh.path("fact_sale"))
    new = facts.checkout_time(select_increment(spark, folder))
    new = new.select(
        "order_id", "checkout_date",
        keys.order_item_sk(*map(F.col, ("order_id", "product_id", "option_id", "value_id"))).alias("order_item_sk"),
    )
    days = wh.fact_days.days_of(new, stored)
    return reports.load_impact(wh.table("fact_sale").where(sinks.on_days(days)), new.select("order_item_sk"))


# ---------------------------------------------------------------- analytics

def distinct_buyers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store one sketch of buyers per day, then estimate every period from the stored ones."""
    target = new_work_dir(spark, "daily_buyers")
    daily = buyer_sketches.daily_buyer_sketches(fact_sale(spark, folder))
    return buyer_sketches.buyers_by_period(sinks.write_table(daily, target, f"{target}_staging"))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue by the traffic source that first or last brought the buyer."""
    events = sources(spark, folder).events()
    return buyer_journeys.channel_attribution(events, _priced_lines(spark, folder), CONFIG.brand)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in carts, over both deliveries, with an e-mail for a reminder."""
    return buyer_journeys.abandoned_carts(sources(spark, folder, *BOTH_DELIVERIES).events())


def product_cart_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices that put a product in their cart went on to buy it."""
    events = sources(spark, folder, *BOTH_DELIVERIES).events()
    return buyer_journeys.product_cart_conversion(events, dim_products(spark, folder))


def sales_by_profile_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of both deliveries per dated customer profile, as it was at checkout."""
    history = customer_history_snapshots(spark, folder)
    return dims.sales_by_profile(_priced_lines(spark, folder, *BOTH_DELIVERIES), history)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten catalog products for each customer that they haven't bought yet."""
    src = sources(spark, folder)
    catalog = src.products().where(F.col("product_id").isNotNull())
    return recommendations.recommend_products(recommendations.interests(src.events()), catalog)


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_distinct_customers(fact_sale(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(fact_rows_with_store(built_warehouse(spark, folder)))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_products_share(built_warehouse(spark, folder).listed_fact(), 0.01)


def sample_lines_by_country(spark: SparkSession, folder: str) -> DataFrame:
    fact = built_warehouse(spark, folder).listed_fact()
    return analytics.sample_by_stratum(fact, "ip_country_code", 0.1, seed=20210701)


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    feats = analytics.rfm_features(customer_rfm_segments(spark, folder))
    return analytics.kmeans_segments(feats, k=5)


def repeat_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    wh = built_warehouse(spark, folder)
    return analytics.repeat_purchase_propensity(wh.listed_fact(), wh.table("dim_customers"))


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue_forecast(listed_rows_with_store(built_warehouse(spark, folder)))


def checkout_funnel_by_session(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.checkout_funnel_by_session(sources(spark, folder).events())


def store_session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_session_conversion(sources(spark, folder).events())


def customer_history_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dated customer dimension of both deliveries and read it back."""
    history = dims.customer_history(sources(spark, folder, *BOTH_DELIVERIES).events())
    target = new_work_dir(spark, "customer_history")
    return sinks.write_table(history, target, f"{target}_staging")


def customer_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_identity_components(sources(spark, folder, *BOTH_DELIVERIES).events())


# ---------------------------------------------------------------- streaming

def _event_files(folder: str, *names: str) -> str:
    """A glob naming event tables of a delivery."""
    return f"{folder.rstrip('/')}/{{{','.join(names)}}}.parquet"


def _deliver(folder: str, stream) -> None:
    """Run a stream over the main delivery, stopping and restarting it after its first
    micro-batch, and then over the next delivery once that has arrived."""
    main = _event_files(folder, "raw_events")
    stream(main, once=True)
    stream(main)
    stream(_event_files(folder, "raw_events", "raw_events_next"))


def stream_checkout_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Located checkout lines of both deliveries, appended as their files arrive."""
    src = sources(spark, folder)
    work = new_work_dir(spark, "stream-lines")
    _deliver(
        folder,
        lambda files, once=False: streams.stream_checkout_lines(
            spark, files, src.ip_locations(), f"{work}/sink", f"{work}/checkpoint", once=once
        ),
    )
    return streams.read_checkout_lines(spark, f"{work}/sink")


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue per currency over both deliveries, kept current as files arrive."""
    src = sources(spark, folder)
    work = new_work_dir(spark, "stream-hourly")
    _deliver(
        folder,
        lambda files, once=False: streams.stream_hourly_revenue(
            spark, files, src.ip_locations(), src.exchange_rates(), f"{work}/sink", f"{work}/checkpoint", once=once
        ),
    )
    return streams.read_hourly_revenue(spark, f"{work}/sink")


def stream_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Browsing sessions over both deliveries, whatever the order in which events arrive."""
    configure(spark)
    work = new_work_dir(spark, "stream-sessions")
    _deliver(
        folder,
        lambda files, once=False: streams.stream_session_windows(
            spark, files, f"{work}/sink", f"{work}/checkpoint", once=once
        ),
    )
    return streams.read_sessions(spark, f"{work}/sink")


def stream_order_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The first arriving checkout row of every order in both deliveries."""
    configure(spark)
    work = new_work_dir(spark, "stream-orders")
    _deliver(
        folder,
        lambda files, once=False: streams.stream_order_dedupe(
            spark, files, f"{work}/sink", f"{work}/checkpoint", once=once
        ),
    )
    return streams.read_emitted_orders(spark, f"{work}/sink")


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Start from the first-load fact, rebuild the dimensions from both deliveries,
    then merge the next delivery as a stream."""
    wh = _first_load(spark, folder)
    both = sources(spark, folder, *BOTH_DELIVERIES)
    rebuilt = build_staging(spark, both, CONFIG)
    lines = materialize(rebuilt.stg_checkout, f"{wh.work}/stg_checkout")
    build_dimensions(wh, lines, rebuilt.stg_products)
    streams.stream_fact_upsert(
        spark, _event_files(folder, "raw_events_next"), both.ip_locations(), wh.table("exchange_rate"),
        wh.table("dim_products"), wh.table("dim_store"), wh.path("fact_sale"), f"{wh.root}/_loads/stream",
        f"{wh.root}/_checkpoints/fact_upsert", CONFIG, index=wh.fact_days,
    )
    return wh.table("fact_sale")
