"""Storage laws: day folders, sorted files, full replacement, column order."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from facetwise import storage
from facetwise.operators import staging
from facetwise.plans import jobs
from facetwise.schemas import FACT_COLUMNS
from facetwise.session import configure
from facetwise.sources import sinks
from facetwise.sources.readers import Sources
from tests.compare import spark_bag


def test_partitioned_fact_round_trip(spark, small, tmp_path):
    fact = jobs.fact_sale(spark, small)
    path = str(tmp_path / "fact")
    sinks.write_partitioned(fact, path)
    back = sinks.read_partitioned(spark, path, FACT_COLUMNS)
    assert back.columns == FACT_COLUMNS and back.columns[11] == "checkout_date"
    assert spark_bag(back) == spark_bag(fact)
    for folder in glob.glob(f"{path}/checkout_date=*"):
        value = folder.rsplit("=", 1)[1]
        days = {str(r[0]) for r in spark.read.parquet(folder).select(F.lit(value)).distinct().collect()}
        assert days == {value}


def test_clustered_files_are_sorted(spark, small, tmp_path):
    fact = jobs.fact_sale(spark, small)
    path = str(tmp_path / "clustered")
    sinks.write_clustered(fact, path)
    for f in glob.glob(f"{path}/*/*.parquet"):
        t = pq.read_table(f, columns=["store_sk", "customer_sk"]).to_pylist()
        keys = [((r["store_sk"] is not None, r["store_sk"] or 0), (r["customer_sk"] is not None, r["customer_sk"] or 0)) for r in t]
        assert keys == sorted(keys)
    assert spark_bag(sinks.read_partitioned(spark, path, FACT_COLUMNS)) == spark_bag(fact)


def test_write_table_replaces_in_full(spark, small, tmp_path):
    dims = jobs.dim_products(spark, small)
    path = str(tmp_path / "dim_products")
    old = dims.withColumn("name", F.lit("older crawl"))
    sinks.write_table(old, path, str(tmp_path / "staging"))
    back = sinks.write_table(dims, path, str(tmp_path / "staging"))
    assert back.columns == dims.columns and back.schema == dims.schema
    assert spark_bag(back) == spark_bag(dims)


def test_optionless_items_keep_their_price_once(spark, odd):
    src = Sources(spark, odd)
    lines = staging.checkout_items_keep_optionless(spark, src.events(), src.ip_locations())
    got = {r[0]: r[1] for r in lines.groupBy("order_id", "time_stamp", "ip").agg(F.sum("price")).select(
        F.concat_ws("|", "order_id", F.col("time_stamp").cast("string"), "ip"), "sum(price)").collect()}
    # Brute force: per checkout event, item prices times the number of valid lookup rows.
    from tests.compare import duckdb_over

    con = duckdb_over(odd)
    rows = con.sql("""
        WITH geo AS (SELECT ip, count(*) AS n FROM ip_locations WHERE ip IS NOT NULL
                     AND country_short NOT IN ('-', 'INVALID IP ADDRESS', 'IPV6 ADDRESS MISSING IN IPV4 BIN') GROUP BY ip),
        items AS (SELECT order_id, time_stamp, ip, unnest(cart_products) AS item FROM raw_events
                  WHERE collection = 'checkout_success')
        SELECT concat_ws('|', i.order_id, CAST(i.time_stamp AS VARCHAR), i.ip),
               sum(TRY_CAST(NULLIF(regexp_replace(item.price, '[^0-9]', '', 'g'), '') AS DOUBLE) / 100 * coalesce(g.n, 1))
        FROM items i LEFT JOIN geo g ON i.ip = g.ip
        GROUP BY 1
    """).fetchall()
    want = dict(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        if v is None:
            assert got[k] is None
        else:
            assert abs(got[k] - v) <= 1e-6 * max(1.0, abs(v))


def test_publishing_lists_days_instead_of_looking_each_up(spark, tmp_path, monkeypatch):
    def sales(price: float):
        return spark.range(30).select(
            F.col("id").alias("order_item_sk"),
            F.array("id").alias("store_sk"),
            F.lit(1).cast("bigint").alias("quantity"),
            F.lit(price).alias("price"),
            F.date_add(F.lit("2021-01-01").cast("date"), F.col("id").cast("int")).alias("checkout_date"),
        )

    columns, path, work = sales(1.0).columns, str(tmp_path / "fact"), str(tmp_path / "loads")
    sinks.write_partitioned(sales(1.0), path)
    manifest = sinks.stage_merge(spark, path, sales(2.0), work, columns, "order_item_sk")
    looked_up = []
    exists = storage.exists
    monkeypatch.setattr(storage, "exists", lambda s, p: looked_up.append(p) or exists(s, p))
    sinks.publish_merge(spark, path, manifest, work, columns, only_days=manifest.days[::2])
    sinks.publish_merge(spark, path, manifest, work, columns)
    assert len(looked_up) < 10
    assert spark_bag(sinks.read_partitioned(spark, path, columns)) == spark_bag(sinks.row_per_store_key(sales(2.0)))


def test_tasks_take_a_bounded_part_of_the_stored_lines(spark, tmp_path):
    path = str(tmp_path / "lines")
    texts = spark.range(0, 600_000, 1, 6).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    texts.write.parquet(path)  # six files of several MB
    configure(spark)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the files were many times the cores
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
