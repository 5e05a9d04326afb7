"""Physical-plan checks: pushdown, pruning, broadcast choices and no slow paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from facetwise.operators import dimensions, facts, staging
from facetwise.plans import jobs
from facetwise.plans.warehouse import checkout_lines, fact_rows
from facetwise.sources import readers
from facetwise.sources.readers import Sources
from tests.compare import spark_bag


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkout_filter_is_pushed_to_the_scan(spark, small):
    p = plan(staging.filter_checkouts(Sources(spark, small).events()))
    assert "PushedFilters: [IsNotNull(collection), EqualTo(collection,checkout_success)]" in p


def test_increment_bound_reaches_the_scan(spark, small):
    src = Sources(spark, small)
    lines = staging.stg_checkout(spark, src.events(), src.ip_locations())
    p = plan(facts.select_increment(lines, dt.date(2021, 6, 1), 0))
    # 2021-06-02 00:00 UTC in epoch seconds: the bound is stated on the raw column
    # and handed to the Parquet reader (whose plan text is shortened).
    assert ">= 1622592000)" in p
    scan = [line for line in p.splitlines() if "PushedFilters" in line and "collection" in line][0]
    assert "GreaterThanO" in scan.split("PushedFilters")[1]


def test_fact_plan_has_no_slow_paths(spark, small):
    wh = jobs.built_warehouse(spark, small)
    p = plan(fact_rows(wh, checkout_lines(wh)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p
    # rates, products and stores are small here, so all three joins broadcast
    assert p.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in p


def scanned_columns(df) -> dict[str, set]:
    """Columns each file scan of the plan reads, keyed by its folder."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = {}
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan parquet"):
            folder = leaf.relation().location().rootPaths().apply(0).toString()
            out[folder] = set(leaf.requiredSchema().fieldNames())
    return out


def test_report_scans_only_needed_fact_columns(spark, small):
    jobs.built_warehouse(spark, small)
    scans = scanned_columns(jobs.sales_report(spark, small))
    fact = [cols for folder, cols in scans.items() if folder.endswith("fact_sale")][0]
    assert fact == {"order_date_sk", "location_sk", "product_sk", "revenue_usd", "quantity", "order_id"}


def test_top_row_per_product_is_limited_before_the_shuffle(spark, small):
    stg = staging.stg_products(Sources(spark, small).products())
    p = plan(dimensions.dedupe_products(stg))
    assert "WindowGroupLimit" in p


def test_reader_rejects_conflicting_column_type(spark, tmp_path):
    # Made-up file whose time_stamp column is text instead of a number.
    path = str(tmp_path / "raw_events.parquet")
    spark.createDataFrame([("checkout_success", "1586000000")], "collection string, time_stamp string").write.parquet(path)
    with pytest.raises(ValueError, match="time_stamp"):
        readers.scan_events(spark, path)


def test_rate_list_validation(spark):
    from facetwise.schemas import EXCHANGE_RATES

    # Made-up rate lists: one repeats a symbol and scope, one has a zero rate.
    repeated = spark.createDataFrame([("€", "GLOBAL", 1.1), ("€", "GLOBAL", 1.2)], EXCHANGE_RATES)
    with pytest.raises(ValueError, match="twice"):
        readers.validate_exchange_rates(repeated)
    zero = spark.createDataFrame([("€", "GLOBAL", 0.0)], EXCHANGE_RATES)
    with pytest.raises(ValueError, match="positive"):
        readers.validate_exchange_rates(zero)


def test_results_do_not_depend_on_partitioning(spark, odd):
    src = Sources(spark, odd)
    lines = staging.stg_checkout(spark, src.events(), src.ip_locations())
    a = dimensions.dim_customers(lines).drop("created_at", "updated_at")
    b = dimensions.dim_customers(lines.repartition(3, "order_id")).drop("created_at", "updated_at")
    assert spark_bag(a) == spark_bag(b)
    s1 = dimensions.dim_store(lines, staging.stg_products(src.products())).drop("created_at", "updated_at")
    s2 = dimensions.dim_store(lines.repartition(5), staging.stg_products(src.products()).repartition(2)).drop("created_at", "updated_at")
    assert spark_bag(s1) == spark_bag(s2)


def test_line_level_rules(spark):
    from facetwise.functions import classify, parsing

    # Made-up user agents, referrers, resolutions and prices covering each rule.
    agents = [
        ("(Windows NT 10.0) Chrome/81 Safari/537", "Desktop", "Chrome", "Windows"),
        ("(Windows NT 10.0) Chrome/81 Safari/537 Edg/81", "Desktop", "Edge", "Windows"),
        ("(Windows NT 6.1; Trident/7.0)", "Desktop", "IE", "Windows"),
        ("(Macintosh; Intel Mac OS X) Safari/605", "Desktop", "Safari", "Mac"),
        ("(X11; Linux x86_64) Firefox/75", "Desktop", "Firefox", "Linux"),
        ("(Android 9; Tablet) Firefox/68", "Tablet", "Firefox", "Android"),
        ("(iPhone; like Mac OS X) CriOS/81 Mobile Safari/604", "Mobile", "Safari", "Mac"),
        ("ShopApp/2 (iPhone; iOS 13)", "Desktop", "Other", "iOS"),
        (None, "Desktop", "Other", "Other"),
    ]
    df = spark.createDataFrame([a[:1] for a in agents], "ua string")
    ua = F.lower("ua")
    got = [tuple(r) for r in df.select("ua", classify.device_type(ua), classify.browser(ua), classify.operating_system(ua)).collect()]
    assert got == agents

    refs = [(None, "Direct"), ("", "Direct"), ("https://www.Google.com/", "Google"), ("https://plumbing.example/", "Bing"),
            ("https://acme.example/cart", "Internal"), ("https://acme.example/?utm_source=google", "Google"), (" ", "Other")]
    df = spark.createDataFrame([r[:1] for r in refs], "r string")
    assert [tuple(r) for r in df.select("r", classify.traffic_source(F.col("r"), "acme")).collect()] == refs

    res = [("1920x1080", 1920, 1080), ("375x667x2", 375, 667), ("1920x", 1920, None), ("1920X1080", None, None), ("", None, None), (None, None, None)]
    df = spark.createDataFrame([r[:1] for r in res], "r string")
    assert [tuple(r) for r in df.select("r", parsing.screen_part(F.col("r"), 0), parsing.screen_part(F.col("r"), 1)).collect()] == res

    prices = [("1.200,50", 1200.5), ("1,200.50", 1200.5), ("1'200.50", 1200.5), ("12,000", 120.0), ("9.9", 0.99), ("-5.00", 5.0), (None, None), ("", None), ("N/A", None)]
    df = spark.createDataFrame([p[:1] for p in prices], "p string")
    assert [tuple(r) for r in df.select("p", parsing.shop_price(F.col("p"))).collect()] == prices
