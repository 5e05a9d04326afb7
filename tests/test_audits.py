"""Key checks, session conversion and customer history on small hand-worked rows."""

from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from facetwise import schemas
from facetwise.operators import analytics, dimensions, reports
from facetwise.plans import jobs
from tests.compare import duckdb_over

DAY = 86400 * 18000  # 2019-04-14
PROFILE = "user_id_db, device_id, email_address, user_agent, resolution, ip"


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_foreign_keys_counted_per_dimension(spark):
    fact = spark.createDataFrame([(1, 10), (1, None), (2, 11), (3, 99), (None, 99)], "a_sk long, b_sk long")
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "sk long")
    b = spark.createDataFrame([(10,), (11,)], "sk long")
    dims = {"a_sk": ("dim_a", a, "sk"), "b_sk": ("dim_b", b, "sk")}
    columns = "fk_column", "dimension", "null_rows", "unmatched_rows"
    assert rows_of(reports.check_foreign_keys(fact, dims), *columns) == [("a_sk", "dim_a", 1, 1), ("b_sk", "dim_b", 1, 2)]
    assert rows_of(reports.check_foreign_keys(fact.limit(0), dims), *columns) == [("a_sk", "dim_a", 0, 0), ("b_sk", "dim_b", 0, 0)]


def test_foreign_keys_of_the_warehouse_agree_with_joins(spark, small):
    warehouse = jobs.built_warehouse(spark, small)
    fact = warehouse.table("fact_sale")
    got = {r["fk_column"]: (r["null_rows"], r["unmatched_rows"]) for r in jobs.check_foreign_keys(spark, small).collect()}
    assert len(got) == 5
    for fk, table, pk in (("location_sk", "dim_location", "location_sk"), ("order_date_sk", "dim_date", "date_sk")):
        known = warehouse.table(table).select(F.col(pk).alias(fk))
        missing = fact.where(F.col(fk).isNotNull()).join(known, fk, "left_anti").count()
        assert got[fk] == (fact.where(F.col(fk).isNull()).count(), missing)


def test_primary_keys_report_nulls_and_repeats(spark):
    table = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,), (None,), (None,)], "sk long")
    got = reports.check_primary_keys({"t": (table, "sk"), "empty": (table.limit(0), "sk")})
    columns = "table_name", "key_column", "rows", "null_keys", "repeated_values", "extra_rows"
    assert rows_of(got, *columns) == [("empty", "sk", 0, 0, 0, 0), ("t", "sk", 8, 2, 2, 3)]


def test_session_conversion_by_store(spark):
    # Made-up events of four devices.
    events = [
        ("a", DAY + 10, None, "view_product_detail"),
        ("a", DAY + 20, "7", "add_to_cart_action"),
        ("a", DAY + 20, "12", "checkout_success"),  # same second: "12" comes before "7"
        ("a", DAY + 20, "12", "checkout_success"),
        ("a", DAY + 5000, "12", "checkout_success"),  # a new session that continues
        ("a", DAY + 5100, "7", "Checkout_Success"),
        ("b", DAY + 86390, "12", "view_product_detail"),  # crosses midnight
        ("b", DAY + 86500, "12", "checkout_success"),
        ("c", DAY + 1, None, "view_product_detail"),
        ("d", None, "7", "checkout_success"),
        (None, DAY, "7", "checkout_success"),
    ]
    df = spark.createDataFrame(events, "device_id string, time_stamp long, store_id string, collection string")
    got = {r["store_id"]: tuple(r)[2:] + (r["day"],) for r in analytics.store_session_conversion(df).collect()}
    day = date(2019, 4, 14)
    assert got == {"12": (3, 1, 3, 2, 1.0, day), None: (1, 0, 0, 0, 0.0, day)}


def test_session_conversion_adds_up_to_the_sessions(spark, odd):
    total = jobs.store_session_conversion(spark, odd).agg(F.sum("sessions"), F.sum("checkout_sessions")).first()
    funnel = jobs.checkout_funnel_by_session(spark, odd)
    assert tuple(total) == (funnel.count(), funnel.where("converted").count())


def test_customer_history_starts_a_row_at_each_change(spark):
    option = [(None, None, None, None)]
    cart = [(1, "10", "$", option)]

    def event(at, mail, cart=cart, collection="checkout_success"):
        values = {"collection": collection, "time_stamp": at, "device_id": "d", "email_address": mail, "cart_products": cart}
        return tuple(values.get(name) for name in schemas.EVENTS.names)

    # Made-up checkouts of one buyer, in no order.
    events = [
        event(DAY + 90000, "x"), event(DAY + 5, "x"), event(DAY + 9, "x"), event(DAY + 9, "x"),
        event(DAY + 100, None), event(DAY + 100, "y"),  # one second: "y" comes before NULL
        event(DAY + 300000, "x"), event(DAY + 400000, None),
        event(DAY + 50, "no options", [(1, "10", "$", [])]), event(DAY + 60, "no sale", collection="checkout"),
        event(None, "undated"),
    ]
    history = dimensions.customer_history(spark.createDataFrame(events, schemas.EVENTS))
    got = sorted(
        (int(r["valid_from"].timestamp()) - DAY, r["valid_to"] and int(r["valid_to"].timestamp()) - DAY, r["email_address"], r["is_current"])
        for r in history.collect()
    )
    assert got == [(5, 100, "x", False), (100, 90000, "y", False), (90000, 400000, "x", False), (400000, None, None, True)]


def test_customer_history_matches_a_walk_through_the_checkouts(spark, odd):
    union = " UNION ALL ".join(f"SELECT * FROM {name}" for name in jobs.BOTH_DELIVERIES)
    sales = duckdb_over(odd).sql(
        f"SELECT coalesce(user_id_db, device_id), time_stamp, {PROFILE} FROM ({union}) WHERE collection = 'checkout_success' "
        "AND time_stamp IS NOT NULL AND len(list_filter(cart_products, lambda i: len(i.option) > 0)) > 0"
    ).fetchall()
    by_second = defaultdict(list)
    for key, at, *profile in sales:
        if key is not None:
            by_second[key, at].append([(v is None, v or "") for v in profile])
    want, last = [], {}
    for (key, at), profiles in sorted(by_second.items()):
        profile = min(profiles)
        if last.get(key) != profile:
            want.append((key, at, *[None if missing else v for missing, v in profile]))
        last[key] = profile
    got = jobs.customer_history_snapshots(spark, odd).withColumn("at", F.unix_timestamp("valid_from"))
    columns = ["customer_key", "at", "customer_id", "device_id", "email_address", "user_agent", "resolution", "ip"]
    assert rows_of(got, *columns) == sorted(want, key=repr)
    assert got.where("is_current").count() == len(last)
