"""Rule lists that label a sale by device, browser, system and traffic source.

Each rule list is ordered and the first match wins.  Matching is case-blind
substring search, so the user agent or referrer is lower-cased once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def device_type(ua_lower: Column) -> Column:
    return (
        F.when(ua_lower.contains("mobile"), "Mobile")
        .when(ua_lower.contains("tablet") | ua_lower.contains("ipad"), "Tablet")
        .otherwise("Desktop")
    )


def browser(ua_lower: Column) -> Column:
    return (
        F.when(ua_lower.contains("chrome") & ~ua_lower.contains("edg"), "Chrome")
        .when(ua_lower.contains("firefox"), "Firefox")
        .when(ua_lower.contains("safari") & ~ua_lower.contains("chrome"), "Safari")
        .when(ua_lower.contains("edg"), "Edge")
        .when(ua_lower.contains("trident") | ua_lower.contains("msie"), "IE")
        .otherwise("Other")
    )


def operating_system(ua_lower: Column) -> Column:
    return (
        F.when(ua_lower.contains("windows"), "Windows")
        .when(ua_lower.contains("mac"), "Mac")
        .when(ua_lower.contains("android"), "Android")
        .when(ua_lower.contains("ios") | ua_lower.contains("iphone"), "iOS")
        .when(ua_lower.contains("linux"), "Linux")
        .otherwise("Other")
    )


# Referrer substrings and the source they name, in rule order.
TRAFFIC_RULES = [
    ("google", "Google"),
    ("facebook", "Facebook"),
    ("instagram", "Instagram"),
    ("youtube", "YouTube"),
    ("bing", "Bing"),
    ("yahoo", "Yahoo"),
]


def traffic_source(referrer: Column, brand: str, referrer_lower: Column | None = None) -> Column:
    low = F.lower(referrer) if referrer_lower is None else referrer_lower
    expr = F.when(referrer.isNull() | (referrer == ""), "Direct")
    for needle, label in TRAFFIC_RULES:
        expr = expr.when(low.contains(needle), label)
    return expr.when(low.contains(brand.lower()), "Internal").otherwise("Other")
