"""What a device did before and after a checkout: the channel that brought its buyer, carts that
it never checked out, and products that were put in a cart and bought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.functions import classify
from facetwise.operators.asof import latest_before
from facetwise.operators.joins import broadcast_if_small
from facetwise.operators.staging import filter_checkouts

CART_EVENTS = ["add_to_cart_action", "view_shopping_cart"]
NO_CHANNEL = "Direct"


def _dated(events: DataFrame) -> DataFrame:
    return events.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())


def channel_touches(events: DataFrame, brand: str) -> DataFrame:
    """Seconds in which a device arrived from outside the shop, with the traffic source; the
    alphabetically first of several."""
    channel = classify.traffic_source(F.col("referrer_url"), brand)
    touches = _dated(events).select("device_id", "time_stamp", channel.alias("channel"))
    return touches.where(~F.col("channel").isin(NO_CHANNEL, "Internal")).groupBy("device_id", "time_stamp").agg(
        F.min("channel").alias("channel")
    )


def channel_attribution(events: DataFrame, priced_lines: DataFrame, brand: str) -> DataFrame:
    """Orders and USD revenue per traffic source, credited to the first ('first') or to the last
    ('last') touch of the order's device up to its checkout; 'Direct' without any.

    An order counts once, at its earliest checkout event with device and time, and all of its
    ``priced_lines`` count as its revenue."""
    touches = channel_touches(events, brand)
    placed = F.when(
        F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull(), F.struct("time_stamp", "device_id")
    )
    orders = (
        filter_checkouts(events)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(placed).alias("placed"))
        .select("order_id", "placed.device_id", "placed.time_stamp")
    )
    revenue = priced_lines.groupBy("order_id").agg(F.sum("revenue_usd").alias("revenue_usd"))
    # A device's earliest touch is the first one before an order, or none is.
    first = touches.groupBy("device_id").agg(F.min(F.struct("time_stamp", "channel")).alias("first"))
    last = latest_before(_dated(orders), touches, "device_id", "channel").withColumnRenamed("channel", "last")
    before = F.when(F.col("first.time_stamp") <= F.col("time_stamp"), F.col("first.channel"))
    credited = (
        orders.join(first, "device_id", "left")
        .join(last, ["device_id", "time_stamp"], "left")
        .join(revenue, "order_id", "left")
        .select(
            "revenue_usd",
            F.explode(
                F.create_map(
                    F.lit("first"), F.coalesce(before, F.lit(NO_CHANNEL)), F.lit("last"), F.coalesce("last", F.lit(NO_CHANNEL))
                )
            ).alias("model", "channel"),
        )
    )
    return credited.groupBy("model", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue_usd").alias("revenue_usd")
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products in carts of devices that checked nothing out at that time or later, with the
    e-mail of the device's latest checkout that gives one.

    A checkout closes all earlier carts of its device, whatever they hold.  Cart events are
    reduced to distinct (device, product, time) before they meet their device's last checkout."""
    dated = _dated(events)
    email = F.col("email_address")
    given = F.when(F.trim(email) != "", F.struct((-F.col("time_stamp")).alias("newest"), email.alias("email")))
    closed = filter_checkouts(dated).groupBy("device_id").agg(
        F.max("time_stamp").alias("closed_at"), F.min(given).alias("contact")
    )
    carts = (
        dated.where(F.col("collection").isin(CART_EVENTS))
        .select("device_id", "time_stamp", F.explode("cart_products.product_id").alias("product_id"))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )
    still_open = carts.join(closed, "device_id", "left").where(
        F.col("closed_at").isNull() | (F.col("time_stamp") > F.col("closed_at"))
    )
    return still_open.groupBy("device_id", "product_id").agg(
        F.timestamp_seconds(F.min("time_stamp")).alias("first_seen_at"),
        F.timestamp_seconds(F.max("time_stamp")).alias("last_seen_at"),
        F.min("contact.email").alias("email_address"),
    )


def product_cart_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, devices that put it in a cart and those that bought it then or later.

    A device bought the product after carting it exactly when its last purchase of it isn't
    before its first cart event, so one aggregation per device and product is enough."""
    kinds = {"carted_at": F.col("collection").isin(CART_EVENTS), "bought_at": F.col("collection") == "checkout_success"}
    seen = (
        _dated(events)
        .where(reduce(lambda a, b: a | b, kinds.values()))
        .select("device_id", *[F.when(c, F.col("time_stamp")).alias(n) for n, c in kinds.items()], F.explode("cart_products.product_id").alias("product_id"))
        .where(F.col("product_id").isNotNull())
    )
    devices = seen.groupBy("product_id", "device_id").agg(
        F.min("carted_at").alias("carted_at"), F.max("bought_at").alias("bought_at")
    )
    counts = (
        devices.where(F.col("carted_at").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("cart_devices"),
            F.count_if(F.col("bought_at") >= F.col("carted_at")).alias("buying_devices"),
        )
    )
    catalog = broadcast_if_small(products.select("product_id", "name", "price_tier"))
    return counts.join(catalog, "product_id", "left").select(
        "product_id", "name", "price_tier", "cart_devices", "buying_devices",
        (F.col("buying_devices") / F.col("cart_devices")).alias("purchase_rate"),
    )
