"""A tiny hand-worked delivery: three IP rows, three catalog rows and four events.

All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from facetwise import schemas

YEN = "￥"

IPS = [
    ("192.0.2.1", "Berlin", "Berlin", "DE"),
    ("192.0.2.2", "Toronto", "Ontario", "CA"),
    ("192.0.2.3", "-", "-", "-"),
]

RATES = [
    ("€", "GLOBAL", 1.18), ("£", "GLOBAL", 1.37), ("USD $", "GLOBAL", 1.1), ("$", "HK", 0.13),
    ("$", "USD", 1.0), ("kr", "NO", 0.1), ("kr", "DK", 0.16), ("kr", "SE", 0.11), ("CHF", "CH", 1.29),
    ("Lei", "MD", 0.23), ("د.ك.‏", "KW", 3.25), (YEN, "JP", 0.0063),
]


def _product(pid, name, category, price, lo, hi, url, code):
    row = {c: None for c in schemas.PRODUCT_TEXT_COLUMNS}
    row.update(product_id=pid, name=name, category_name=category, price=price, min_price=lo,
               max_price=hi, crawled_url=url, store_code=code)
    return tuple(row[f.name] for f in schemas.PRODUCTS)


PRODUCTS = [
    _product(1, "ACME Ring Alba", "Rings", "4000", "3000", "4500", "/a", "glde"),
    _product(1, "ACME Ring Alba", "Rings", "5000", "3000", "4500", "/b", "glde"),
    _product(2, "ACME Bracelet Nova 18.5 cm", " ", None, "0", "10", "/c", None),
]


def opt(option_id, value_id):
    return (option_id, None if option_id is None else f"opt-{option_id}", value_id,
            None if value_id is None else f"val-{value_id}")


def event(collection, order, ts, user, device, store, ip, cart):
    row = {f.name: None for f in schemas.EVENTS}
    row.update(collection=collection, order_id=str(order), time_stamp=ts, user_id_db=user,
               device_id=device, store_id=str(store), ip=ip, cart_products=cart,
               user_agent="(Windows NT 10.0) Chrome/81 Safari/537", referrer_url=None)
    return tuple(row[f.name] for f in schemas.EVENTS)


EVENTS = [
    event("checkout_success", 100, 1586000000, "u1", "d1", 6, "192.0.2.1",
          [(1, "1.200,50", "€", [opt("10", "1"), opt("11", "2")])]),
    event("checkout_success", 101, 1586100000, "u1", "d2", 7, "192.0.2.2",
          [(2, "100.00", "$", [opt(None, None)]), (1, "50.00", "$", [])]),
    event("checkout_success", 102, 1586100600, None, "d3", 8, "192.0.2.3",
          [(9, "12,000", YEN, [opt("10", "1")])]),
    event("page_view", 103, 1586100900, "u2", "d4", 6, "192.0.2.1",
          [(1, "9.99", "€", [opt("10", "1")])]),
]


def write_delivery(spark: SparkSession, folder: str, events=EVENTS, next_events=()) -> str:
    spark.createDataFrame(list(events), schemas.EVENTS).write.mode("overwrite").parquet(f"{folder}/raw_events.parquet")
    spark.createDataFrame(list(next_events), schemas.EVENTS).write.mode("overwrite").parquet(
        f"{folder}/raw_events_next.parquet"
    )
    spark.createDataFrame(IPS, schemas.IP_LOCATIONS).write.mode("overwrite").parquet(f"{folder}/ip_locations.parquet")
    spark.createDataFrame(PRODUCTS, schemas.PRODUCTS).write.mode("overwrite").parquet(f"{folder}/products.parquet")
    spark.createDataFrame(RATES, schemas.EXCHANGE_RATES).write.mode("overwrite").parquet(f"{folder}/exchange_rate.parquet")
    return folder
