"""Reports and audits over checkout lines and the stored star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions import codes, dates, keys, parsing
from facetwise.operators import facts, staging
from facetwise.operators.joins import broadcast_if_small
from facetwise.operators.store_lists import key_lists, row_count, row_sum


def _orders() -> F.Column:
    return F.count_distinct("order_id").alias("orders")


def revenue_by_month_country(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """USD revenue, lines and orders per UTC checkout month and buyer country,
    from checkout lines before any store matching."""
    priced = facts.attach_exchange_rate(lines, rates)
    day = dates.utc_date(F.col("time_stamp"))
    return priced.groupBy(
        F.year(day).cast("bigint").alias("year"),
        F.month(day).cast("bigint").alias("month"),
        F.col("ip_country_name").alias("country"),
    ).agg(
        F.sum(F.col("price") * F.col("exchange_rate")).alias("revenue_usd"),
        F.count(F.lit(1)).alias("lines"),
        _orders(),
    )


def sales_report(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame, dim_products: DataFrame,
                 by: tuple[str, ...] = ("year", "month", "country", "price_tier")) -> DataFrame:
    """USD revenue, quantity and distinct orders over the star schema.

    Locations are reduced to one row per key before the join, since one city
    name in two regions shares a key.  All three dimensions are broadcast only
    after a size check."""
    d = broadcast_if_small(dim_date.select(F.col("date_sk").alias("order_date_sk"), "year", "month"))
    loc = broadcast_if_small(dim_location.select("location_sk", "country").distinct())
    p = broadcast_if_small(dim_products.select("product_sk", "price_tier"))
    joined = fact.join(d, "order_date_sk", "left").join(loc, "location_sk", "left").join(p, "product_sk", "left")
    return joined.groupBy(*by).agg(
        F.sum("revenue_usd").alias("revenue_usd"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _orders(),
    )


def revenue_by_day_store(fact_with_store: DataFrame) -> DataFrame:
    """Daily USD revenue, lines and orders per store; sales may come with lists of store keys."""
    return fact_with_store.groupBy("checkout_date", "store_id").agg(
        row_sum(fact_with_store, "revenue_usd").alias("revenue_usd"), row_count(fact_with_store).alias("lines"), _orders()
    )


def quality_status_counts(fact: DataFrame, by_day: bool = False) -> DataFrame:
    """Fact rows per status; sales may come with lists of store keys."""
    keys_ = (["checkout_date"] if by_day else []) + ["data_quality_status"]
    return fact.groupBy(*keys_).agg(row_count(fact).alias("rows"))


def channel_device_mix(fact: DataFrame) -> DataFrame:
    """Lines, orders and USD revenue per traffic source, device and browser, with
    each group's share of all revenue (divided by the grand total, one scalar).  Sales may come
    with lists of store keys."""
    groups = fact.groupBy("traffic_source", "device_type", "browser").agg(
        row_count(fact).alias("lines"), _orders(), row_sum(fact, "revenue_usd").alias("revenue_usd")
    )
    total = fact.agg(row_sum(fact, "revenue_usd")).first()[0]
    share = F.try_divide(F.col("revenue_usd"), F.lit(total).cast("double"))
    return groups.withColumn("share_of_revenue", share)


def top_products_by_country(fact: DataFrame, top: int = 10) -> DataFrame:
    per = (
        fact.where(F.col("ip_country_code").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("ip_country_code", "product_id")
        .agg(F.sum("revenue_usd").alias("revenue_usd"), _orders())
    )
    w = Window.partitionBy("ip_country_code").orderBy(F.col("revenue_usd").desc_nulls_last(), F.col("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("ip_country_code", "rank", "product_id", "revenue_usd", "orders")


def option_value_popularity(lines: DataFrame) -> DataFrame:
    return lines.groupBy("option_label", "value_label").agg(
        F.count(F.lit(1)).alias("lines"), _orders(), F.count_distinct("product_id").alias("products")
    )


def unlocated_checkout_ips(lines: DataFrame, ips: DataFrame) -> DataFrame:
    """Why checkout lines got no location: no address, the address is absent from
    the lookup, or the lookup holds only invalid rows for it."""
    unlocated = (
        lines.where(F.col("ip_country_code").isNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("lines"), _orders())
    )
    listed = ips.where(F.col("ip").isNotNull()).select(F.col("ip").alias("_listed_ip")).distinct()
    joined = unlocated.join(listed, unlocated["ip"] == listed["_listed_ip"], "left")
    reason = (
        F.when(F.col("ip").isNull(), "no address")
        .when(F.col("_listed_ip").isNotNull(), "invalid in lookup")
        .otherwise("not in lookup")
    )
    return joined.select("ip", reason.alias("reason"), "lines", "orders")


def unconverted_currency_audit(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Checkout lines whose symbol found no rate row (converted at 1.0)."""
    r = broadcast_if_small(
        rates.select(F.col("currency_raw").alias("_s"), F.col("country_short_code").alias("_c")),
        facts.RATE_ROW_LIMIT,
    )
    cond = (lines["currency"] == r["_s"]) & ((r["_c"] == "GLOBAL") | (r["_c"] == lines["ip_country_code"]))
    missing = lines.join(r, cond, "left_anti")
    return missing.groupBy(F.col("currency").alias("currency_symbol"), "ip_country_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("local_total")
    ).select(
        "currency_symbol", "ip_country_code",
        codes.resolve_currency_code(F.col("currency_symbol"), F.col("ip_country_code")).alias("resolved_code"),
        "lines", "local_total",
    )


def catalog_price_anomalies(dim_products: DataFrame) -> DataFrame:
    p, lo, hi = F.col("current_price"), F.col("min_price"), F.col("max_price")
    issue = (
        F.when(p.isNull(), "missing_price")
        .when(lo > hi, "min_above_max")
        .when(p < lo, "below_min")
        .when(p > hi, "above_max")
    )
    return dim_products.select("product_id", "current_price", "min_price", "max_price", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def product_recrawl_changes(stg_products: DataFrame) -> DataFrame:
    return (
        stg_products.groupBy("product_id")
        .agg(
            F.count_distinct("crawled_url").alias("crawls"),
            F.count_distinct("price").alias("distinct_prices"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            F.count_distinct("store_code").alias("store_codes"),
        )
        .where(F.col("crawls") >= 2)
    )


def duplicate_and_late_event_audit(deliveries: dict[str, DataFrame], main_name: str) -> DataFrame:
    """Repeats, re-sent orders, late and undated rows per delivery.  Late rows are
    dated on or before the latest day of the main delivery."""
    ref_day = deliveries[main_name].agg(F.max(dates.utc_date(F.col("time_stamp")))).first()[0]
    out = None
    for name, events in deliveries.items():
        distinct_rows = events.distinct().count()
        stats = events.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("time_stamp").isNull()).alias("null_times"),
            F.count_if(
                F.col("time_stamp").isNotNull() & (dates.utc_date(F.col("time_stamp")) <= F.lit(ref_day))
            ).alias("late"),
        ).first()
        resent = (
            events.where((F.col("collection") == staging.CHECKOUT) & F.col("order_id").isNotNull())
            .distinct()
            .groupBy("order_id")
            .count()
            .where(F.col("count") >= 2)
            .count()
        )
        late = 0 if name == main_name else stats["late"]
        row = events.sparkSession.createDataFrame(
            [(name, stats["rows"], stats["rows"] - distinct_rows, resent, late, stats["null_times"])],
            "table_name string, rows bigint, exact_repeats bigint, resent_orders bigint, late_rows bigint, null_times bigint",
        )
        out = row if out is None else out.unionByName(row)
    return out


def customer_rfm(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Recency (days before the day after the latest sale), frequency (orders) and
    monetary value (USD) per customer, with 1-5 scores.  Sales may come with lists of store keys."""
    known = fact.where(F.col("customer_sk").isNotNull())
    ref_day = known.agg(F.max("checkout_date")).first()[0]
    per = known.groupBy("customer_sk").agg(
        F.max("checkout_date").alias("last_day"), _orders().alias("frequency"), row_sum(known, "revenue_usd").alias("monetary")
    )
    cust = dim_customers.select("customer_sk", "customer_key").where(F.col("customer_sk").isNotNull()).distinct()
    joined = per.join(cust, "customer_sk", "left")
    rec = F.datediff(F.date_add(F.lit(ref_day), 1), F.col("last_day")).cast("bigint")
    r = F.when(rec <= 30, 5).when(rec <= 90, 4).when(rec <= 180, 3).when(rec <= 365, 2).otherwise(1)
    f = F.col("frequency")
    fs = F.when(f >= 10, 5).when(f >= 5, 4).when(f >= 3, 3).when(f >= 2, 2).otherwise(1)
    m = F.col("monetary")
    ms = F.when(m.isNull() | (m < 100), 1).when(m < 500, 2).when(m < 2000, 3).when(m < 10000, 4).otherwise(5)
    out = joined.select(
        "customer_key", rec.alias("recency_days"), "frequency", "monetary",
        r.cast("bigint").alias("r_score"), fs.cast("bigint").alias("f_score"), ms.cast("bigint").alias("m_score"),
    )
    return out.withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def cohort_retention_monthly(lines: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort ordering in each
    later month.  Works on distinct (customer, month) pairs, so a heavy buyer adds
    one row per active month."""
    active = (
        lines.where(F.col("time_stamp").isNotNull())
        .select(
            keys.customer_key(F.col("user_id_db"), F.col("device_id")).alias("customer_key"),
            F.trunc(dates.utc_date(F.col("time_stamp")), "month").alias("month"),
        )
        .where(F.col("customer_key").isNotNull())
        .distinct()
    )
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sized = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (
        active.join(first, "customer_key")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return act.join(sized, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NULL and repeated key values per stored table (one aggregation each).  Sales may come with
    lists of store keys."""
    out = None
    for name, (df, key) in tables.items():
        per_value = df.groupBy(key).agg(row_count(df).alias("n"))
        stats = per_value.agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col(key).isNull(), F.col("n"))).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") >= 2)).alias("repeated_values"),
            F.sum(F.when(F.col(key).isNotNull(), F.col("n") - 1)).alias("extra_rows"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_keys", "repeated_values", "extra_rows")],
        )
        out = stats if out is None else out.unionByName(stats)
    return out


def check_foreign_keys(fact: DataFrame, dims: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Per fact foreign key: rows with a NULL key and rows whose key finds no row in
    its dimension.  One scan counts the fact's rows per key value, so a key that many
    rows share is reduced before the one join with all dimensions' keys.  Sales may come with
    lists of store keys, which are counted as lists and then resolved."""
    pairs = []
    for fk in dims:
        listed, rows = key_lists(fact, fk)
        pairs.append(F.struct(F.lit(fk).alias("fk_column"), listed.alias("keys"), rows.alias("rows")))
    used = (
        fact.select(F.explode(F.array(*pairs)).alias("k"))
        .groupBy("k.fk_column", "k.keys")
        .agg(F.sum("k.rows").alias("n"))
        .select("fk_column", F.explode_outer("keys").alias("key"), "n")
    )
    known = [dim.select(F.lit(fk).alias("fk_column"), F.col(pk).alias("key")) for fk, (_, dim, pk) in dims.items()]
    present = reduce(DataFrame.union, known).distinct().withColumn("found", F.lit(True))
    counts = used.join(present, ["fk_column", "key"], "left").groupBy("fk_column").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("found").isNull(), F.col("n"))).alias("unmatched_rows"),
    )
    names = fact.sparkSession.createDataFrame(
        [(fk, name) for fk, (name, _, _) in dims.items()], "fk_column string, dimension string"
    )
    return names.join(counts, "fk_column", "left").select(
        "fk_column", "dimension", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("null_rows", "unmatched_rows")]
    )


def daily_sales_kpis(fact: DataFrame) -> DataFrame:
    """Per checkout day: orders, lines, distinct buyers, USD revenue, average USD
    value per order and the share of lines that earn revenue.  One aggregation
    with partial pre-aggregation; distinct counts use Spark's two-level plan."""
    daily = fact.groupBy("checkout_date").agg(
        _orders(),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_sk").alias("customers"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.count_if(F.col("is_revenue_generating")).alias("revenue_lines"),
    )
    return daily.select(
        "checkout_date", "orders", "lines", "customers", "revenue_usd",
        F.try_divide(F.col("revenue_usd"), F.col("orders").cast("double")).alias("avg_order_value_usd"),
        (F.col("revenue_lines") / F.col("lines")).alias("revenue_line_share"),
    )


# ---------------------------------------------------------------- reconciliation

def revenue_reconciliation(events: DataFrame, lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Local revenue per month and currency symbol, counted in five ways, to explain why the fact
    holds more than buyers ordered.

    order_value counts every item of an order's cart once, event_value again for each repeated or
    re-sent checkout, option_value once per option, located_value again for each location of a
    doubly listed address and fact_value again for each store code.  Two checkouts of one order
    are the same when their whole carts are; checkouts without an order id only when whole rows
    are.  Prices have two decimals and are added exactly, so equal sums compare equal.  Sales may
    come with lists of store keys."""
    checkouts = staging.filter_checkouts(events)

    def exact(price: F.Column) -> F.Column:
        return price.cast("decimal(28,2)")

    def text(column: F.Column) -> F.Column:
        return F.sha2(F.to_json(F.struct(column), {"ignoreNullFields": "false"}), 256)

    def by_month(df: DataFrame, symbol: str, **values: F.Column) -> DataFrame:
        day = dates.utc_date(F.col("time_stamp"))
        keys_ = F.year(day).cast("bigint").alias("year"), F.month(day).cast("bigint").alias("month")
        return df.groupBy(*keys_, F.col(symbol).alias("currency_symbol")).agg(
            *[F.sum(v).alias(name) for name, v in values.items()]
        )

    price, options = exact(parsing.shop_price(F.col("item.price"))), F.size(F.coalesce("item.option", F.array()))
    items = checkouts.select("time_stamp", F.explode("cart_products").alias("item"))
    ordered = (
        checkouts.withColumn("row", F.when(F.col("order_id").isNull(), text(F.struct(*checkouts.columns))))
        .groupBy("order_id", text(F.col("cart_products")).alias("cart"), "row")
        .agg(F.min("time_stamp").alias("time_stamp"), F.any_value("cart_products").alias("cart_products"))
        .select("time_stamp", F.explode("cart_products").alias("item"))
    )
    in_fact = fact.groupBy(
        F.col("checkout_year").alias("year"), F.col("checkout_month").alias("month"), "currency_symbol"
    ).agg(row_sum(fact, exact(F.col("revenue_local"))).alias("fact_value"))
    parts = [
        by_month(ordered, "item.currency", order_value=price),
        by_month(items, "item.currency", event_value=price, option_value=price * options),
        by_month(lines, "currency", located_value=exact(F.col("price"))),
        in_fact,
    ]
    values = ["order_value", "event_value", "option_value", "located_value", "fact_value"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("year", "month", "currency_symbol").agg(
        *[F.coalesce(F.sum(v).cast("double"), F.lit(0.0)).alias(v) for v in values]
    )


def load_impact(fact: DataFrame, new_keys: DataFrame) -> DataFrame:
    """What each day of ``fact`` would lose to a load of lines with ``new_keys`` (order_item_sk)."""
    known = new_keys.where(F.col("order_item_sk").isNotNull()).distinct().withColumn("replaced", F.lit(True))
    marked = fact.select("checkout_date", "order_item_sk", "order_id", "revenue_usd").join(
        broadcast_if_small(known), "order_item_sk", "left"
    )
    lost = F.col("replaced")
    return marked.groupBy("checkout_date").agg(
        F.count("replaced").alias("replaced_lines"),
        F.count_distinct(F.when(lost, F.col("order_id"))).alias("replaced_orders"),
        F.sum(F.when(lost, F.col("revenue_usd"))).alias("replaced_revenue_usd"),
        F.count_if(lost.isNull()).alias("remaining_lines"),
    ).where("replaced_lines > 0")
