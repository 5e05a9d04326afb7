"""Surrogate keys: a stable 64-bit integer hashed from a natural-key text.

The key is the first 60 bits of the text's MD5 digest, so it is a pure function of
the text, equal in every table and every run, and NULL exactly when the text is
NULL.  Loads merge on the key alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(text: Column) -> Column:
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _text(c: Column) -> Column:
    return c.cast("string")


def customer_key(user_id: Column, device_id: Column) -> Column:
    """The buyer key: the account id, else the browser cookie id.  An empty account
    id is a key of its own."""
    return F.coalesce(user_id, device_id)


def customer_sk(key: Column) -> Column:
    return surrogate_key(key)


def product_sk(product_id: Column) -> Column:
    return surrogate_key(_text(product_id))


def date_sk(day: Column) -> Column:
    return surrogate_key(F.date_format(day, "yyyy-MM-dd"))


def store_sk(store_id: Column, store_code: Column) -> Column:
    return surrogate_key(F.concat(store_id, store_code))


def location_text(country_code: Column, city: Column) -> Column:
    return F.concat(F.coalesce(country_code, F.lit("")), F.lit("|"), F.coalesce(city, F.lit("")))


def location_sk(country_code: Column, city: Column) -> Column:
    return surrogate_key(location_text(country_code, city))


def order_item_text(order_id: Column, product_id: Column, option_id: Column, value_id: Column) -> Column:
    return F.concat(
        _text(order_id), F.lit("|"), _text(product_id), F.lit("|"),
        F.coalesce(_text(option_id), F.lit("")), F.lit("|"),
        F.coalesce(_text(value_id), F.lit("")),
    )


def order_item_sk(order_id: Column, product_id: Column, option_id: Column, value_id: Column) -> Column:
    return surrogate_key(order_item_text(order_id, product_id, option_id, value_id))
