"""Sales rows that are kept together with the list of their store keys."""

from collections import Counter

from pyspark.sql import functions as F

from facetwise.operators import analytics, facts, reports, staging
from facetwise.operators.store_lists import count_rows, row_per_store_key
from facetwise.plans import jobs
from facetwise.sources import sinks
from facetwise.sources.readers import Sources

COLUMNS = ["order_item_sk", "order_id", "customer_sk", "store_sk", "quantity", "checkout_date"]


def _sales(spark):
    """Made-up sales: store a has three codes, b one, and c none."""
    stores = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 4)], "store_id string, store_sk long")
    rows = [(n, str(n // 2), n % 7, "aabc"[n % 4], 1 + n % 3) for n in range(400)] + [(0, "0", 0, "a", 1)] * 5
    lines = spark.createDataFrame(rows, "order_item_sk long, order_id string, customer_sk long, store_id string, d int")
    dated = lines.withColumn("checkout_date", F.date_add(F.lit("2021-01-01").cast("date"), F.col("d")))
    return count_rows(facts.store_keys(dated, stores)).select(*COLUMNS)


def _priced(spark):
    """The same sales with made-up prices in eighths, whose sums are exact in any order."""
    n = F.col("order_item_sk")
    return _sales(spark).select(
        "*",
        F.when(n % 11 > 0, n / 8).alias("revenue_usd"),
        F.concat(F.lit("source "), n % 3).alias("traffic_source"),
        F.element_at(F.array(F.lit("Mobile"), F.lit("Desktop")), (n % 2 + 1).cast("int")).alias("device_type"),
        F.lit("Firefox").alias("browser"),
    )


def _reads_lists(spark, job, folder):
    """Whether the job aggregates the stored sales without a row per store key."""
    plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    return "Generate" not in plan


def _same_result(report, listed):
    """The report over lists, after a check that their rows give the same."""
    of_lists, of_rows = (Counter(map(tuple, report(fact).collect())) for fact in (listed, row_per_store_key(listed)))
    assert of_lists == of_rows
    return of_lists


def _bag(df):
    return Counter(tuple(r) for r in df.select(*COLUMNS).collect())


def test_stored_rows_grow_with_sales_not_with_store_codes(spark, tmp_path):
    listed = _sales(spark)
    plain = row_per_store_key(listed)
    assert plain.count() == 205 * 3 + 200
    assert {r["quantity"] for r in plain.collect()} == {1}
    path, work = str(tmp_path / "fact"), str(tmp_path / "loads")
    sinks.write_partitioned(listed, path)
    assert spark.read.parquet(path).count() == 405
    assert _bag(sinks.read_partitioned(spark, path, COLUMNS)) == _bag(plain)

    # Plain rows can be merged into a table of lists.
    delta = plain.where("order_item_sk < 8").withColumn("customer_sk", F.lit(99).cast("long"))
    want = _bag(plain.where("order_item_sk >= 8")) + _bag(delta)
    sinks.upsert_by_key(spark, path, delta, work, COLUMNS)
    assert _bag(sinks.read_partitioned(spark, path, COLUMNS)) == want


def test_sample_of_lists_is_the_sample_of_their_rows(spark):
    listed = _sales(spark)
    of_lists = analytics.sample_by_stratum(listed, "customer_sk", 0.3, seed=5)
    of_rows = analytics.sample_by_stratum(row_per_store_key(listed), "customer_sk", 0.3, seed=5)
    assert _bag(of_lists) == _bag(of_rows)
    assert 150 < of_rows.count() < 350


def test_counts_of_lists_are_those_of_their_rows(spark):
    listed = _sales(spark).withColumn("product_id", F.col("customer_sk")).withColumn("data_quality_status", F.col("order_id") % 3)
    rows = row_per_store_key(listed)

    def results(fact):
        return [
            sorted(map(tuple, df.collect()))
            for df in (
                reports.quality_status_counts(fact),
                reports.quality_status_counts(fact, by_day=True),
                reports.check_primary_keys({"fact_sale": (fact, "order_item_sk")}),
                analytics.top_products_share(fact, 0.14),
            )
        ]

    assert results(listed) == results(rows)
    assert sum(n for _, n in results(listed)[0]) == 205 * 3 + 200
    assert 0 < len(results(listed)[3]) < 7


def test_channel_mix_of_lists_is_that_of_their_rows(spark, small):
    mix = _same_result(reports.channel_device_mix, _priced(spark))
    assert sum(row[3] for row in mix) == 205 * 3 + 200
    assert _reads_lists(spark, jobs.channel_device_mix, small)


def test_customer_scores_of_lists_are_those_of_their_rows(spark, small):
    customers = spark.range(7).selectExpr("id AS customer_sk", "string(id) AS customer_key")
    scores = _same_result(lambda fact: reports.customer_rfm(fact, customers), _priced(spark))
    assert len(scores) == 7
    assert _reads_lists(spark, jobs.customer_rfm_segments, small)


def test_reconciled_value_of_lists_is_that_of_their_rows(spark, small):
    src = Sources(spark, small)
    lines = staging.stg_checkout(spark, src.events(), src.ip_locations())
    fact = _priced(spark).select(
        "*", F.lit(2021).alias("checkout_year"), F.lit(1).alias("checkout_month"), F.lit("$").alias("currency_symbol"),
        (F.col("revenue_usd") * 8).alias("revenue_local"),
    )
    values = _same_result(lambda sales: reports.revenue_reconciliation(src.events(), lines, sales), fact)
    assert sum(row[-1] for row in values) == row_per_store_key(fact).agg(F.sum("revenue_local")).first()[0]


def test_first_orders_of_lists_are_those_of_their_rows(spark):
    customers = spark.range(7).selectExpr("id AS customer_sk", "string(id) AS customer_key")
    sales = _priced(spark).select(
        "*", F.col("checkout_date").cast("timestamp").alias("checkout_timestamp"),
        F.lit(True).alias("is_registered_user"), F.lit(False).alias("has_email"),
    )
    first = analytics.first_orders(sales, customers)
    assert "Generate" not in first._jdf.queryExecution().optimizedPlan().toString()
    assert len(_same_result(lambda fact: analytics.first_orders(fact, customers), sales)) == 7


def test_store_revenue_of_lists_is_that_of_their_rows(spark, small):
    sales = _priced(spark).withColumn("store_id", F.concat(F.lit("store "), F.col("customer_sk") % 2))
    assert len(_same_result(analytics.daily_revenue_forecast, sales)) == 2 * 28
    assert len(_same_result(reports.revenue_by_day_store, sales)) == 6
    assert len(_same_result(analytics.approx_order_value_quantiles, sales)) == 2
    plan = jobs.daily_revenue_forecast(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_repeat" not in plan


def test_foreign_keys_of_lists_are_those_of_their_rows(spark):
    dims = {
        "store_sk": ("stores", spark.createDataFrame([(1,), (4,)], "sk long"), "sk"),
        "customer_sk": ("customers", spark.range(1, 7), "id"),
    }
    listed = _sales(spark)
    plain = row_per_store_key(listed)
    found = _same_result(lambda fact: reports.check_foreign_keys(fact, dims), listed)
    missing = plain.where("customer_sk = 0").count()
    assert found == Counter([("store_sk", "stores", 100, 205 * 2), ("customer_sk", "customers", 0, missing)])
