"""Buyer journeys, sketches, recommendations and reconciliation on small made-up rows."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from facetwise import schemas
from facetwise.operators import buyer_journeys, buyer_sketches, recommendations, reports
from facetwise.operators.asof import latest_before
from tests import golden


def event(kind, device, time, products=(), order=None, **more):
    row = {f.name: None for f in schemas.EVENTS} | {"collection": kind, "device_id": device, "time_stamp": time, "order_id": order}
    row["cart_products"] = [(p, "1,00", "€", []) for p in products]
    return tuple((row | more)[f.name] for f in schemas.EVENTS)


def test_latest_before_equals_brute_force(spark):
    rng = random.Random(1)
    marks = {(rng.choice("ab"), rng.randrange(0, 5 * 86400, 997)): i for i in range(80)}
    asked = [(rng.choice("abc"), rng.randrange(0, 6 * 86400, 997)) for _ in range(300)]
    got = latest_before(
        spark.createDataFrame(asked, "k string, time_stamp long"),
        spark.createDataFrame([(*k, v) for k, v in marks.items()], "k string, time_stamp long, v long"),
        "k", "v",
    )
    want = {}
    for k, t in asked:
        earlier = [(s, v) for (m, s), v in marks.items() if m == k and s <= t]
        if earlier:
            want[k, t] = max(earlier)[1]
    rows = got.collect()
    assert len(rows) == len(want) and {(r["k"], r["time_stamp"]): r["v"] for r in rows} == want


def test_products_carted_and_bought(spark):
    day = 86400 * 18000
    rows = [
        event("view_shopping_cart", "a", day, [1, 2]),
        event("checkout_success", "a", day + 5, [1]),
        event("checkout_success", "b", day, [1]),  # bought before it was put in the cart
        event("add_to_cart_action", "b", day + 1, [1]),
        event("add_to_cart_action", "c", day + 1, [1, None]),
        event("checkout_success", "c", day + 1, [1]),  # in the same second
        event("checkout_success", "d", day, [3]),
        event("add_to_cart_action", None, day, [2]),
    ]
    products = spark.createDataFrame([(1, "Ring", "Luxury")], "product_id long, name string, price_tier string")
    got = buyer_journeys.product_cart_conversion(spark.createDataFrame([*rows, rows[0]], schemas.EVENTS), products)
    assert sorted(map(tuple, got.collect())) == [(1, "Ring", "Luxury", 3, 2, 2 / 3), (2, None, None, 1, 0, 0.0)]


def test_buyers_of_any_period_from_daily_sketches(spark):
    rng = random.Random(5)
    start = date(2020, 12, 20)
    sales = [(start + timedelta(days=d), rng.randrange(4000)) for d in range(40) if d != 12 for _ in range(600)]
    sales += [(start + timedelta(days=75), b) for b in (1, 1, 2)] + [(None, 5), (start, None)]
    sketches = buyer_sketches.daily_buyer_sketches(spark.createDataFrame(sales, "checkout_date date, customer_sk long"))
    rows = buyer_sketches.buyers_by_period(sketches).collect()
    known = [(d, b) for d, b in sales if d and b is not None]

    def exact(first, last):
        return len({b for d, b in known if first <= d <= last})

    for r in rows:
        want = exact(r["first_day"], r["last_day"])
        assert want and abs(r["buyers_est"] - want) <= (2 if want < 100 else 0.05 * want)
    kinds = Counter(r["period"] for r in rows)
    trailing = [start + timedelta(days=d) for d in range(76)]
    assert kinds == {
        "day": 40, "month": 3, "year": 2, "28 days": sum(exact(d - timedelta(days=27), d) > 0 for d in trailing)
    }
    assert abs(buyer_sketches.buyers_between(sketches, start, start + timedelta(days=9)) / exact(start, start + timedelta(days=9)) - 1) < 0.05
    assert buyer_sketches.buyers_by_period(sketches.limit(0)).count() == 0


def test_recommendations_beat_best_sellers(spark):
    """Customers of ten tastes buy mostly within their taste; some purchases are held out."""
    rng = random.Random(8)
    rows, held_out, owned = [], {}, defaultdict(set)
    for c in range(300):
        taste = [p for p in range(200) if p % 10 == c % 10]
        liked = rng.sample(taste, 9) + rng.sample(range(5), 2)  # and some best sellers
        held_out[f"u{c}"] = set(liked[:2])
        for p in liked[2:]:
            kind = rng.choice(["checkout_success", "add_to_cart_action"])
            rows.append(event(kind, "d", 1000 + p, [p], user_id_db=f"u{c}"))
            if kind == "checkout_success":
                owned[f"u{c}"].add(p)
    interest = recommendations.interests(spark.createDataFrame(rows, schemas.EVENTS))
    catalog = spark.createDataFrame([(p,) for p in range(199)], "product_id long")
    got = defaultdict(list)
    for r in recommendations.recommend_products(interest, catalog).collect():
        got[r["customer_key"]].append((r["rank"], r["product_id"]))
    sold = Counter(p for products in owned.values() for p in products)
    hits = best_sellers = 0
    for customer, wanted in held_out.items():
        ranks, products = zip(*sorted(got[customer]))
        assert ranks == tuple(range(1, 11)) and not owned[customer] & set(products) and 199 not in products
        hits += len(wanted & set(products))
        best_sellers += len(wanted & set([p for p, _ in sold.most_common() if p not in owned[customer]][:10]))
    assert hits > 3 * best_sellers


def test_catalogs_of_several_blocks(spark, monkeypatch):
    rows = [event("checkout_success", f"d{i}", i, [i % 7, (i * 3) % 7]) for i in range(40)]
    interest = recommendations.interests(spark.createDataFrame(rows, schemas.EVENTS))
    catalog = spark.range(7).withColumnRenamed("id", "product_id")
    whole = Counter((r["customer_key"], r["product_id"]) for r in recommendations.recommend_products(interest, catalog, 3).collect())
    monkeypatch.setattr(recommendations, "PRODUCT_BLOCK", 2)
    cut = recommendations.recommend_products(interest, catalog, 3).collect()
    assert Counter((r["customer_key"], r["product_id"]) for r in cut) == whole
    assert recommendations.recommend_products(interest.limit(0), catalog).count() == 0


def test_reconciliation_counts_every_repeat(spark):
    two = [golden.opt("1", "1"), golden.opt("2", "2")]
    cart = [(1, "10,00", "€", two), (2, "5,00", "€", []), (3, None, "$", two)]
    april, may = 1586000000, 1588400000

    def order(number, time, cart=cart):
        return event("checkout_success", "d", time, order=number, cart_products=cart)

    events = [order("1", may), order("1", april), order("1", april), order("1", april, cart[:1]), order(None, may), order(None, may)]
    frame = spark.createDataFrame([*events, order(None, may + 1), event("checkout", "d", may, [9])], schemas.EVENTS)
    lines = spark.createDataFrame([(april, 10.0, "€")] * 9, "time_stamp long, price double, currency string")
    fact = spark.createDataFrame([(2020, 4, "€", 10.0)] * 20, "checkout_year long, checkout_month long, currency_symbol string, revenue_local double")
    got = sorted(map(tuple, reports.revenue_reconciliation(frame, lines, fact).collect()))
    assert got == [
        (2020, 4, "$", 0.0, 0.0, 0.0, 0.0, 0.0),
        (2020, 4, "€", 25.0, 40.0, 60.0, 90.0, 200.0),
        (2020, 5, "$", 0.0, 0.0, 0.0, 0.0, 0.0),
        (2020, 5, "€", 30.0, 60.0, 80.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reconciliation_laws(spark, request, which):
    from facetwise.plans import jobs

    rows = jobs.fact_revenue_reconciliation(spark, request.getfixturevalue(which)).collect()
    assert all(r["option_value"] <= r["located_value"] <= r["fact_value"] for r in rows)
    assert 0 < sum(r["order_value"] for r in rows) <= sum(r["event_value"] for r in rows)


def test_best_products_are_those_of_scoring_all():
    rng = np.random.default_rng(4)
    ids = rng.permutation(5000) * 2
    factors = np.round(rng.normal(size=(5000, 4)) * rng.gamma(1, 2, (5000, 1))).astype(np.float32)
    customers = np.round(rng.normal(size=(60, 4)) * 2).astype(np.float32)
    owned = [rng.choice(10_000, int(n), replace=False).tolist() for n in rng.integers(0, 3000, 60)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(map(str, range(60))), pa.array(customers.tolist()), pa.array(owned, pa.list_(pa.int64()))],
        names=["customer_key", "features", "bought"],
    )
    found = {}
    for part in recommendations._score(ids, factors, 7)([batch]):
        for row in part.to_pylist():
            found.setdefault(int(row["customer_key"]), []).append((-row["score"], row["product_id"]))
    for n, bought in enumerate(owned):
        scores = zip((-(factors @ customers[n])).tolist(), ids.tolist())
        assert sorted(found[n]) == sorted(s for s in scores if s[1] not in set(bought))[:7]
