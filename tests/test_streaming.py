"""Streaming jobs, stopped after one micro-batch and restarted, must end with the
same content as the batch computation over both deliveries."""

from collections import defaultdict

from pyspark.sql import functions as F

from facetwise.operators import facts, staging
from facetwise.plans import jobs
from facetwise.sources.readers import Sources
from tests.compare import bag, duckdb_over, spark_bag
from tests.test_analytics import brute_sessions

BOTH = ("raw_events", "raw_events_next")


def test_stream_checkout_lines_equals_batch(spark, odd):
    got = jobs.stream_checkout_lines(spark, odd)
    src = Sources(spark, odd, BOTH)
    want = staging.stg_checkout(spark, src.events(), src.ip_locations())
    assert spark_bag(got) == spark_bag(want)


def test_stream_hourly_revenue_equals_batch(spark, odd):
    got = jobs.stream_hourly_revenue(spark, odd)
    src = Sources(spark, odd, BOTH)
    lines = staging.stg_checkout(spark, src.events(), src.ip_locations()).where(F.col("time_stamp").isNotNull())
    priced = facts.attach_exchange_rate(facts.resolve_currency(lines), src.exchange_rates())
    want = priced.groupBy(
        F.window(F.timestamp_seconds("time_stamp"), "1 hour").start.alias("window_start"), "currency_code"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("revenue_local"),
        F.sum(F.col("price") * F.col("exchange_rate")).alias("revenue_usd"),
    )
    assert spark_bag(got.select(*want.columns)) == spark_bag(want)


def test_stream_sessions_equal_brute_force(spark, small):
    got = sorted(
        (r["device_id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()), r["events"], r["converted"])
        for r in jobs.stream_session_windows(spark, small).collect()
    )
    con = duckdb_over(small)
    rows = con.sql(
        "SELECT device_id, time_stamp, collection FROM raw_events WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL "
        "UNION ALL SELECT device_id, time_stamp, collection FROM raw_events_next "
        "WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL"
    ).fetchall()
    want = sorted((d, s, e, n, c > 0) for d, s, e, n, _, _, c in brute_sessions(rows))
    assert got == want


def test_stream_order_dedupe_keeps_first_arrival(spark, small):
    got = jobs.stream_order_dedupe(spark, small)
    rows = got.collect()
    ids = [r["order_id"] for r in rows]
    assert len(ids) == len(set(ids))
    con = duckdb_over(small)
    first = {}
    for name in BOTH:
        for r in con.sql(
            f"SELECT order_id, time_stamp, ip, store_id FROM {name} "
            "WHERE collection = 'checkout_success' AND order_id IS NOT NULL"
        ).fetchall():
            first.setdefault(r[0], r)
    assert set(ids) == set(first)
    for r in rows:
        assert (r["order_id"], r["time_stamp"], r["ip"], r["store_id"]) == first[r["order_id"]]


def test_stream_fact_upsert_semantics(spark, small):
    got = jobs.stream_fact_upsert(spark, small)
    start = jobs._first_load(spark, small).table("fact_sale")
    next_keys = defaultdict(int)
    from facetwise.plans.warehouse import build_staging

    nxt = build_staging(spark, Sources(spark, small, ("raw_events_next",))).stg_checkout
    from facetwise.functions import keys as K

    key_rows = nxt.select(K.order_item_sk(F.col("order_id"), F.col("product_id"), F.col("option_id"), F.col("value_id")).alias("k"))
    for r in key_rows.collect():
        next_keys[r[0]] += 1
    kept_start = start.where(~F.col("order_item_sk").isin([k for k in next_keys if k is not None]) | F.col("order_item_sk").isNull())
    got_keys = {r[0] for r in got.select("order_item_sk").collect()}
    assert {k for k in next_keys if k is not None} <= got_keys
    # Every start row whose key is not in the next delivery survives unchanged.
    cols = [c for c in start.columns if c not in ("created_at", "updated_at")]
    assert not (bag(map(tuple, kept_start.select(*cols).collect())) - bag(map(tuple, got.select(*cols).collect())))
