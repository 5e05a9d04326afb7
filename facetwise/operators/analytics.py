"""Behaviour analytics over the sales fact and the raw events: approximate
distinct counts, quantiles and heavy hitters, stratified samples, customer
segments, repeat-purchase scoring, a revenue forecast, sessionized funnels and
buyer identities.

All of them are aggregations, joins and windows whose groups are bounded (a
device-day, a store, a customer), so no single key's rows end up in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.operators import staging
from facetwise.operators.joins import broadcast_if_small
from facetwise.operators.store_lists import row_count, row_per_store_key, row_sum

SESSION_GAP_SECONDS = 1800


# ---------------------------------------------------------------- approximate aggregates

def approx_daily_distinct_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per day (relative error ``rsd``)."""
    return (
        fact.where(F.col("checkout_date").isNotNull() & F.col("customer_sk").isNotNull())
        .groupBy("checkout_date")
        .agg(F.approx_count_distinct("customer_sk", rsd).cast("double").alias("customers_est"))
    )


def approx_order_value_quantiles(fact_with_store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per store.  Order values are
    summed first (partial aggregation), then a quantile sketch per store with rank
    error 1/accuracy."""
    orders = (
        fact_with_store.where(F.col("store_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("store_id", "order_id")
        .agg(row_sum(fact_with_store, "revenue_usd").alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "store_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def top_products_share(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all sales lines.  Counts come from
    a partially aggregated group-by (exact, so within any error bound).  Sales may come with lists
    of store keys."""
    lines = fact.where(F.col("product_id").isNotNull())
    total = lines.agg(row_count(lines)).first()[0]
    counts = lines.groupBy("product_id").agg(row_count(lines).cast("double").alias("lines_est"))
    return counts.where(F.col("lines_est") >= F.lit(min_share * total))


def sample_by_stratum(df: DataFrame, stratum: str, fractions: float | dict, seed: int) -> DataFrame:
    """Keep each row independently with its stratum's probability (a NULL stratum
    uses the default).  The same seed and stored input give the same sample.  Sales rows may come
    with lists of store keys; each row that they stand for is drawn by itself."""
    if isinstance(fractions, dict):
        from facetwise.functions.codes import literal_map

        default = fractions.get(None, 0.0)
        named = {k: v for k, v in fractions.items() if k is not None}
        frac = F.coalesce(F.try_element_at(literal_map(named), F.col(stratum)), F.lit(default)) if named else F.lit(default)
    else:
        frac = F.lit(float(fractions))
    # The draw depends on the row itself and, among equal rows, on its number, so it does
    # not change with the layout of the files or the number of tasks.
    drawn = row_per_store_key(_numbered_copies(df)).withColumn(
        "_row", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    )
    draw = F.pmod(F.xxhash64("_row", "_copy"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return drawn.where(draw < frac).drop("_row", "_copy")


def _numbered_copies(df: DataFrame) -> DataFrame:
    """Add ``_copy``, which numbers equal rows from 1.  Only rows that have equals are shuffled."""
    hashed = df.withColumn("_same", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    repeated = hashed.groupBy("_same").count().where("count > 1").select("_same", F.lit(True).alias("_repeated"))
    marked = hashed.join(broadcast_if_small(repeated), "_same", "left")
    equals = Window.partitionBy("_same").orderBy("_same")
    single = marked.where(F.col("_repeated").isNull()).withColumn("_copy", F.lit(1))
    several = marked.where("_repeated").withColumn("_copy", F.row_number().over(equals))
    return single.unionByName(several).drop("_same", "_repeated")


# ---------------------------------------------------------------- customer segments

def rfm_features(rfm: DataFrame) -> DataFrame:
    """Log-scaled recency, frequency and spend, standardized over all customers.
    A customer without any dated sale counts as the least recent one."""
    oldest = rfm.agg(F.max("recency_days")).first()[0] or 0
    raw = rfm.select(
        "customer_key",
        F.log1p(F.coalesce(F.col("recency_days"), F.lit(oldest)).cast("double")).alias("x_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("x_frequency"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary"), F.lit(0.0)), F.lit(0.0))).alias("x_monetary"),
    )
    cols = ["x_recency", "x_frequency", "x_monetary"]
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = raw
    for c in cols:
        sd = stats[f"s_{c}"] or 1.0
        out = out.withColumn(c, (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd))
    return out


def _nearest(centers: list[list[float]], cols: list[str]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the smaller index."""
    dists = [sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, ctr)) for ctr in centers]
    best = F.lit(len(centers) - 1)
    for i in range(len(centers) - 2, -1, -1):
        cond = F.lit(True)
        for j in range(len(centers)):
            if j < i:
                cond = cond & (dists[i] < dists[j])
            elif j > i:
                cond = cond & (dists[i] <= dists[j])
        best = F.when(cond, F.lit(i)).otherwise(best)
    return best


def kmeans_segments(features: DataFrame, k: int = 5, seed: int = 7, max_rounds: int = 200) -> DataFrame:
    """k-means to an exact fixed point: every centre is its members' mean and every
    member is nearest its own centre.

    MLlib's k-means|| gives the starting centres; Lloyd rounds then run as plain
    aggregations (the centres are a k x 3 table on the driver) until no customer
    changes segment."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cols = ["x_recency", "x_frequency", "x_monetary"]
    base = features.select("customer_key", *cols).checkpoint()
    n = base.count()
    k = max(1, min(k, n))
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(base)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-9, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = base.withColumn("segment", _nearest(centers, cols)).checkpoint()
    for _ in range(max_rounds):
        means = {r["segment"]: [r[c] for c in cols] for r in assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
        if len(means) < len(centers):
            far = assigned.orderBy(
                sum((F.col(c) - F.lit(0.0)) ** 2 for c in cols).desc(), "customer_key"
            ).first()
            for i in range(len(centers)):
                if i not in means:
                    means[i] = [far[c] for c in cols]
                    break
        centers = [means[i] for i in range(len(centers))]
        nxt = assigned.withColumn("next", _nearest(centers, cols)).checkpoint()
        changed = nxt.where(F.col("next") != F.col("segment")).count()
        assigned = nxt.drop("segment").withColumnRenamed("next", "segment")
        if changed == 0 and len(means) == len(centers):
            break
    else:
        raise RuntimeError(f"segments still change after {max_rounds} rounds")
    return assigned.select("customer_key", F.col("segment").cast("bigint").alias("segment"), *cols)


# ---------------------------------------------------------------- repeat purchase

def first_orders(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer: first order time and id, and the first later order's time.
    Aggregations only, so a customer with very many orders stays spread out.  Sales may come with
    lists of store keys."""
    orders = (
        fact.where(F.col("customer_sk").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("customer_sk", "order_id")
        .agg(
            F.min("checkout_timestamp").alias("ts"),
            row_sum(fact, "revenue_usd").alias("value_usd"),
            row_count(fact).alias("lines"),
            F.max(F.col("device_type") == "Mobile").alias("mobile"),
            F.max(F.col("traffic_source") == "Direct").alias("direct"),
            F.max("is_registered_user").alias("registered"),
            F.max("has_email").alias("email"),
        )
    )
    first = orders.groupBy("customer_sk").agg(F.min(F.struct(F.col("ts").isNull().alias("undated"), "ts", "order_id")).alias("f"))
    later = (
        orders.join(first, "customer_sk")
        .where((F.col("order_id") != F.col("f.order_id")) & (F.col("ts") >= F.col("f.ts")))
        .groupBy("customer_sk")
        .agg(F.min("ts").alias("second_ts"))
    )
    first_rows = orders.join(first, "customer_sk").where(F.col("order_id") == F.col("f.order_id")).drop("f")
    cust = dim_customers.select("customer_sk", "customer_key").where(F.col("customer_sk").isNotNull()).distinct()
    return first_rows.join(later, "customer_sk", "left").join(cust, "customer_sk", "left")


def repeat_purchase_propensity(fact: DataFrame, dim_customers: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Probability of a second order within ``horizon_days`` of the first, from a
    logistic regression trained on customers whose horizon has fully passed."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    fo = first_orders(fact, dim_customers)
    end = fact.agg(F.max("checkout_timestamp")).first()[0]
    horizon = F.expr(f"INTERVAL {horizon_days} DAYS")
    known = F.col("ts") + horizon <= F.lit(end)
    label = F.when(known, (F.col("second_ts").isNotNull() & (F.col("second_ts") <= F.col("ts") + horizon)).cast("double"))
    feats = fo.select(
        "customer_key",
        F.to_date("ts").alias("first_order_date"),
        label.alias("label"),
        F.log1p(F.greatest(F.coalesce("value_usd", F.lit(0.0)), F.lit(0.0))).alias("f_value"),
        F.log1p(F.col("lines").cast("double")).alias("f_lines"),
        F.col("mobile").cast("double").alias("f_mobile"),
        F.col("direct").cast("double").alias("f_direct"),
        F.col("registered").cast("double").alias("f_registered"),
        F.col("email").cast("double").alias("f_email"),
        F.month("ts").cast("double").alias("f_month"),
    )
    cols = ["f_value", "f_lines", "f_mobile", "f_direct", "f_registered", "f_email", "f_month"]
    feats = feats.na.fill(0.0, subset=cols)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(feats).checkpoint()
    train = vec.where(F.col("label").isNotNull())
    if train.select("label").distinct().count() < 2:
        rate = train.agg(F.avg("label")).first()[0] or 0.0
        return vec.select("customer_key", "first_order_date", "label", F.lit(float(rate)).alias("probability"))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(vec)
    return scored.select(
        "customer_key", "first_order_date", "label", vector_to_array("probability")[1].alias("probability")
    )


# ---------------------------------------------------------------- forecast

def daily_revenue_forecast(fact_with_store: DataFrame, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Per store, the next ``horizon_days`` of USD revenue, each day forecast as the
    mean revenue of the same weekday over the last ``weeks`` weeks (days without
    sales count as zero).  Sales may come with lists of store keys."""
    daily = (
        fact_with_store.where(F.col("store_id").isNotNull() & F.col("checkout_date").isNotNull())
        .groupBy("store_id", "checkout_date")
        .agg(row_sum(fact_with_store, "revenue_usd").alias("revenue"))
    )
    last_day = daily.agg(F.max("checkout_date")).first()[0]
    if last_day is None:
        return daily.sparkSession.createDataFrame([], "store_id string, forecast_date date, weekday bigint, forecast_revenue_usd double, history_days bigint")
    start = F.date_sub(F.lit(last_day), weeks * 7 - 1)
    recent = daily.where(F.col("checkout_date") >= start)
    by_weekday = recent.groupBy("store_id", F.dayofweek("checkout_date").alias("weekday")).agg(
        (F.sum("revenue") / F.lit(weeks)).alias("forecast_revenue_usd"), F.count(F.lit(1)).alias("history_days")
    )
    stores = daily.select("store_id").distinct()  # a store that stopped selling is forecast at 0
    future = stores.select(
        "store_id", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("ahead")
    ).select("store_id", F.date_add(F.lit(last_day), F.col("ahead")).alias("forecast_date"))
    fut = future.withColumn("weekday", F.dayofweek("forecast_date"))
    return fut.join(by_weekday, ["store_id", "weekday"], "left").select(
        "store_id", "forecast_date", F.col("weekday").cast("bigint").alias("weekday"),
        F.coalesce("forecast_revenue_usd", F.lit(0.0)).alias("forecast_revenue_usd"),
        F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
    )


# ---------------------------------------------------------------- sessions

def sessionize(
    events: DataFrame,
    gap: int = SESSION_GAP_SECONDS,
    measures: dict[str, Column] | None = None,
    lowest: dict[str, Column] | None = None,
) -> DataFrame:
    """Gap-based sessions per device without holding a device's whole history in
    one task: sessions are first cut inside each (device, UTC day), then a window
    over the per-day summaries (one row per active device-day) stitches sessions
    that cross midnight.  Returns one row per session with ``measures`` summed and
    the smallest non-NULL value of each of ``lowest``.

    ``events`` needs device_id and time_stamp (epoch seconds, non-NULL)."""
    measures, lowest = measures or {}, lowest or {}
    ev = events.select(
        "device_id", "time_stamp", *[m.alias(n) for n, m in (measures | lowest).items()]
    ).withColumn(
        "_day", F.floor(F.col("time_stamp") / 86400)
    )
    w_local = Window.partitionBy("device_id", "_day").orderBy("time_stamp")
    gapped = ev.withColumn("_prev", F.lag("time_stamp").over(w_local)).withColumn(
        "_new", (F.col("_prev").isNull() | (F.col("time_stamp") - F.col("_prev") > gap)).cast("int")
    )
    local = gapped.withColumn("_local", F.sum("_new").over(w_local.rowsBetween(Window.unboundedPreceding, 0)))
    per_local = local.groupBy("device_id", "_day", "_local").agg(
        F.min("time_stamp").alias("ls_start"),
        F.max("time_stamp").alias("ls_end"),
        F.count(F.lit(1)).alias("events"),
        *[F.sum(n).alias(n) for n in measures],
        *[F.min(n).alias(n) for n in lowest],
    )
    per_day = per_local.groupBy("device_id", "_day").agg(
        F.min("ls_start").alias("first_ts"),
        F.max("ls_end").alias("last_ts"),
        F.max("_local").alias("n_local"),
        F.max_by("ls_start", "_local").alias("last_start"),
    )
    w_days = Window.partitionBy("device_id").orderBy("_day")
    cont = F.lag("last_ts").over(w_days)
    stitched = per_day.withColumn("_cont", cont.isNotNull() & (F.col("first_ts") - cont <= gap))
    stitched = stitched.withColumn(
        "_anchor", F.when(F.col("_cont") & (F.col("n_local") == 1), F.lit(None)).otherwise(F.col("last_start"))
    ).withColumn(
        "_carried", F.last("_anchor", ignorenulls=True).over(w_days.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("first_start", F.when(F.col("_cont"), F.col("_carried")).otherwise(F.col("first_ts")))
    joined = per_local.join(stitched.select("device_id", "_day", "first_start"), ["device_id", "_day"])
    start = F.when(F.col("_local") == 1, F.col("first_start")).otherwise(F.col("ls_start"))
    return joined.groupBy("device_id", start.alias("start_ts")).agg(
        F.max("ls_end").alias("end_ts"),
        F.sum("events").alias("events"),
        *[F.sum(n).alias(n) for n in measures],
        *[F.min(n).alias(n) for n in lowest],
    )


def store_session_conversion(events: DataFrame) -> DataFrame:
    """Browsing sessions per UTC day and store, and how many of them add to a cart, check
    out, and end with the checkout.

    A session belongs to the day of its first event and to the store of its earliest event
    that names one; sessions without any store form the NULL group.  Exact repeats of an
    event count once."""
    ev = events.select("device_id", "time_stamp", "store_id", "collection").where(
        F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull()
    ).distinct()
    checkout = F.col("collection") == staging.CHECKOUT
    sessions = sessionize(
        ev,
        measures={"cart_adds": (F.col("collection") == "add_to_cart_action").cast("bigint")},
        lowest={
            "store": F.when(F.col("store_id").isNotNull(), F.struct("time_stamp", "store_id")),
            "checkout_before": F.when(checkout, -F.col("time_stamp")),
        },
    )
    counted = sessions.groupBy(
        F.to_date(F.timestamp_seconds("start_ts")).alias("day"), F.col("store.store_id").alias("store_id")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("cart_adds") > 0).alias("cart_sessions"),
        F.count("checkout_before").alias("checkout_sessions"),
        F.count_if(-F.col("checkout_before") == F.col("end_ts")).alias("ended_in_checkout"),
    )
    return counted.withColumn("conversion_rate", F.col("checkout_sessions") / F.col("sessions"))


def checkout_funnel_by_session(events: DataFrame) -> DataFrame:
    """Views, cart adds and checkouts per browsing session of each device, over
    distinct events (exact repeats once)."""
    ev = events.distinct().where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
    c = F.col("collection")
    s = sessionize(
        ev,
        measures={
            "product_views": (c == "view_product_detail").cast("bigint"),
            "add_to_carts": (c == "add_to_cart_action").cast("bigint"),
            "checkouts": (c == staging.CHECKOUT).cast("bigint"),
        },
    )
    return s.select(
        "device_id",
        F.timestamp_seconds("start_ts").alias("session_start"),
        F.timestamp_seconds("end_ts").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("product_views").cast("bigint").alias("product_views"),
        F.col("add_to_carts").cast("bigint").alias("add_to_carts"),
        F.col("checkouts").cast("bigint").alias("checkouts"),
        (F.col("checkouts") > 0).alias("converted"),
    )


# ---------------------------------------------------------------- identities

def identity_nodes(events: DataFrame) -> DataFrame:
    """Per event row, its account, cookie and e-mail nodes (e-mail trimmed and
    lower-cased; empty ids give no node)."""
    def node(prefix: str, value: Column) -> Column:
        v = F.trim(value)
        return F.when(value.isNotNull() & (v != ""), F.concat(F.lit(prefix), value))

    email = F.lower(F.trim(F.col("email_address")))
    return events.select(
        node("user:", F.col("user_id_db")).alias("u"),
        node("device:", F.col("device_id")).alias("d"),
        F.when(email.isNotNull() & (email != ""), F.concat(F.lit("email:"), email)).alias("e"),
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node text of each node's component, by min-label propagation with
    pointer jumping.  Every round is a join and a partially aggregated group-by;
    the lineage is cut with checkpoint() each round."""
    e = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:  # labels only ever decrease, so this ends
        proposals = e.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        merged = labels.unionByName(proposals).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels


def customer_identity_components(events: DataFrame) -> DataFrame:
    """Accounts, cookies and e-mails seen on the same event row, linked into buyer
    identities.  Each row links its (at most three) nodes, so edges stay linear in
    the rows."""
    n = identity_nodes(events).distinct()
    first = F.coalesce("u", "d", "e")
    edges = n.select(first.alias("src"), F.col("d").alias("dst")).union(n.select(first.alias("src"), F.col("e").alias("dst")))
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    nodes = n.select(F.explode(F.array("u", "d", "e")).alias("node")).where(F.col("node").isNotNull()).distinct()
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node",
        F.split_part(F.col("node"), F.lit(":"), F.lit(1)).alias("node_type"),
        F.col("label").alias("component"),
        "component_size",
    )
