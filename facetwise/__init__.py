"""facetwise: a Spark-native sales warehouse for a jewelry web shop.

It turns a click-stream export with nested carts, an IP-location lookup, a crawled
product catalog and a small exchange-rate list into a star schema: customer,
product, store, location and date dimensions around a day-partitioned sales fact
that loads incrementally.  Every job is a DataFrame transformation, so Catalyst
plans it and the cluster runs it.
"""

from facetwise.config import WarehouseConfig

__all__ = ["WarehouseConfig"]
