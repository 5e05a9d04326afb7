"""Analytics jobs checked against brute-force versions computed in plain Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from facetwise.operators import analytics
from facetwise.plans import jobs
from tests.compare import duckdb_over

GAP = 1800


def brute_sessions(rows):
    """rows: (device, ts, collection) with multiplicity; returns session tuples."""
    by_dev = defaultdict(list)
    for d, ts, c in rows:
        by_dev[d].append((ts, c))
    out = []
    for d, evs in by_dev.items():
        evs.sort()
        cur = None
        for ts, c in evs:
            if cur is None or ts - cur[2] > GAP:
                if cur:
                    out.append(tuple(cur))
                cur = [d, ts, ts, 0, 0, 0, 0]
            cur[2] = ts
            cur[3] += 1
            cur[4] += c == "view_product_detail"
            cur[5] += c == "add_to_cart_action"
            cur[6] += c == "checkout_success"
        out.append(tuple(cur))
    return sorted(out)


def test_sessions_match_brute_force(spark, odd):
    got = sorted(
        (r["device_id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["events"],
         r["product_views"], r["add_to_carts"], r["checkouts"])
        for r in jobs.checkout_funnel_by_session(spark, odd).collect()
    )
    con = duckdb_over(odd)
    rows = con.sql(
        "SELECT device_id, time_stamp, collection FROM (SELECT DISTINCT * FROM raw_events) "
        "WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL"
    ).fetchall()
    assert got == brute_sessions(rows)


def test_sessions_cross_midnight(spark):
    # Made-up events: one device active every 20 minutes across two midnights,
    # another with a 31-minute break.
    day = 86400 * 18000
    rows = [("a", day - 3600 + i * 1200) for i in range(9)] + [("a", day + 86400 - 600), ("a", day + 86400 + 500)]
    rows += [("b", 100), ("b", 100 + 1860), ("b", 100 + 1860), ("b", 100 + 1860 + 1800)]
    df = spark.createDataFrame(rows, "device_id string, time_stamp bigint")
    got = sorted(tuple(r) for r in analytics.sessionize(df).select("device_id", "start_ts", "end_ts", "events").collect())
    want = [(d, s, e, n) for d, s, e, n, *_ in brute_sessions([(d, t, "x") for d, t in rows])]
    assert got == sorted(want)


def test_identity_components_match_union_find(spark, odd):
    out = {r["node"]: (r["component"], r["component_size"], r["node_type"]) for r in jobs.customer_identity_components(spark, odd).collect()}
    con = duckdb_over(odd)
    rows = con.sql(
        "SELECT user_id_db, device_id, email_address FROM raw_events UNION ALL "
        "SELECT user_id_db, device_id, email_address FROM raw_events_next"
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, d, e in rows:
        nodes = []
        if u is not None and u.strip() != "":
            nodes.append("user:" + u)
        if d is not None and d.strip() != "":
            nodes.append("device:" + d)
        if e is not None and e.strip().lower() != "":
            nodes.append("email:" + e.strip().lower())
        for n in nodes:
            parent.setdefault(n, n)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {}
    for members in groups.values():
        smallest = min(members)
        for n in members:
            want[n] = (smallest, len(members), n.split(":", 1)[0])
    assert out == want


def test_kmeans_is_a_fixed_point(spark, small):
    seg = jobs.customer_kmeans_segments(spark, small).collect()
    cols = ["x_recency", "x_frequency", "x_monetary"]
    k = 5
    assert {r["segment"] for r in seg} == set(range(k))
    centers = []
    for s in range(k):
        members = [r for r in seg if r["segment"] == s]
        centers.append([sum(m[c] for m in members) / len(members) for c in cols])
    for r in seg:
        d = [sum((r[c] - ctr[i]) ** 2 for i, c in enumerate(cols)) for ctr in centers]
        best = min(d)
        assert d[r["segment"]] <= best + 1e-6
        assert r["segment"] == min(i for i, v in enumerate(d) if v <= best + 1e-9) or d[r["segment"]] - best <= 1e-6


def test_order_value_quantiles_within_rank_error(spark, small):
    got = {r["store_id"]: r for r in jobs.approx_order_value_quantiles(spark, small).collect()}
    from facetwise.plans.warehouse import fact_rows_with_store

    f = fact_rows_with_store(jobs.built_warehouse(spark, small))
    vals = defaultdict(list)
    for r in (
        f.where(F.col("store_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("store_id", "order_id").agg(F.sum("revenue_usd").alias("v")).where(F.col("v").isNotNull()).collect()
    ):
        vals[r["store_id"]].append(r["v"])
    assert set(got) == set(vals)
    for store, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[store]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vs[max(0, min(n - 1, int((q - 0.01) * n) - 1))]
            hi = vs[min(n - 1, int((q + 0.01) * n + 1))]
            assert lo - 1e-9 <= got[store][col] <= hi + 1e-9


def test_heavy_hitters_and_sample(spark, small):
    fact = jobs.fact_sale(spark, small)
    counts = {r["product_id"]: r["count"] for r in fact.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    n = sum(counts.values())
    got = {r["product_id"]: r["lines_est"] for r in jobs.approx_top_products(spark, small).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert p not in got

    s1 = jobs.sample_lines_by_country(spark, small)
    s2 = jobs.sample_lines_by_country(spark, small)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    kept = {r[0]: r[1] for r in s1.groupBy("ip_country_code").count().collect()}
    for r in fact.groupBy("ip_country_code").count().collect():
        m = r["count"]
        assert abs(kept.get(r["ip_country_code"], 0) - 0.1 * m) <= 4 * (0.09 * m) ** 0.5 + 1


def test_daily_distinct_customers_within_error(spark, small):
    fact = jobs.fact_sale(spark, small)
    exact = {r[0]: r[1] for r in fact.where(F.col("checkout_date").isNotNull() & F.col("customer_sk").isNotNull())
             .groupBy("checkout_date").agg(F.count_distinct("customer_sk")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_daily_distinct_customers(spark, small).collect()}
    assert set(exact) == set(est)
    for d, c in exact.items():
        assert abs(est[d] - c) <= (2 if c < 100 else 0.05 * c)


def test_daily_sales_kpis_match_brute_force(spark, small):
    fact = jobs.fact_sale(spark, small)
    got = {r["checkout_date"]: r for r in jobs.daily_sales_kpis(spark, small).collect()}
    per = defaultdict(lambda: {"orders": set(), "lines": 0, "cust": set(), "rev": None, "earn": 0})
    for r in fact.select("checkout_date", "order_id", "customer_sk", "revenue_usd", "is_revenue_generating").collect():
        d = per[r[0]]
        if r[1] is not None:
            d["orders"].add(r[1])
        d["lines"] += 1
        if r[2] is not None:
            d["cust"].add(r[2])
        if r[3] is not None:
            d["rev"] = (d["rev"] or 0.0) + r[3]
        d["earn"] += bool(r[4])
    assert set(got) == set(per)
    for day, d in per.items():
        g = got[day]
        assert (g["orders"], g["lines"], g["customers"]) == (len(d["orders"]), d["lines"], len(d["cust"]))
        if d["rev"] is None:
            assert g["revenue_usd"] is None
        else:
            assert abs(g["revenue_usd"] - d["rev"]) <= 1e-6 * max(1.0, abs(d["rev"]))
            if d["orders"]:
                assert abs(g["avg_order_value_usd"] - d["rev"] / len(d["orders"])) <= 1e-6 * max(1.0, abs(d["rev"]))
        assert abs(g["revenue_line_share"] - d["earn"] / d["lines"]) <= 1e-12
