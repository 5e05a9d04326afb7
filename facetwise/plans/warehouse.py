"""The warehouse build: rates, staging views, five dimensions, then the fact.

Stored layout under one root folder:

    exchange_rate/  dim_customers/  dim_products/  dim_date/  dim_store/
    dim_location/   fact_sale/checkout_date=YYYY-MM-DD/
    _work/  (staged copies and the materialized checkout lines)
    _loads/fact_sale/  (manifest and staged result of fact merges)
    _days/fact_sale/  (which days of the fact may hold an order)

Folders starting with an underscore are invisible to readers of the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.config import WarehouseConfig
from facetwise.functions import dates
from facetwise.operators import dimensions as dims
from facetwise.operators import facts, staging
from facetwise.operators.joins import BROADCAST_ROW_LIMIT
from facetwise.operators.store_lists import row_per_store_key
from facetwise.schemas import FACT_COLUMNS
from facetwise.session import configure
from facetwise.sources import sinks
from facetwise.sources.day_index import DayIndex
from facetwise.sources.readers import Sources, validate_exchange_rates

DIMENSIONS = ["dim_customers", "dim_products", "dim_date", "dim_store", "dim_location"]
STORED_TABLES = ["exchange_rate"] + DIMENSIONS + ["fact_sale"]
SORTED_DIMENSIONS = {
    "dim_date": ["date_key"],
    "dim_store": ["store_id"],
    "dim_location": ["country", "city"],
}


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    config: WarehouseConfig = WarehouseConfig()

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def work(self) -> str:
        return self.path("_work")

    @property
    def fact_loads(self) -> str:
        return self.path("_loads/fact_sale")

    @property
    def fact_days(self) -> DayIndex:
        return DayIndex(self.path("_days/fact_sale"))

    def table(self, name: str) -> DataFrame:
        if name == "fact_sale":
            return sinks.read_partitioned(self.spark, self.path(name), FACT_COLUMNS)
        return sinks.read_table(self.spark, self.path(name))

    def listed_fact(self) -> DataFrame:
        """The sales fact as it is stored, with a list of store keys per sale."""
        return sinks.read_listed(self.spark, self.path("fact_sale"), FACT_COLUMNS)

    def row_counts(self) -> DataFrame:
        rows = [(name, self.table(name).count()) for name in STORED_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------- staging

@dataclass
class Staging:
    stg_ip: DataFrame
    stg_checkout: DataFrame
    stg_products: DataFrame

    def views(self) -> dict[str, DataFrame]:
        return {"stg_ip": self.stg_ip, "stg_checkout": self.stg_checkout, "stg_products": self.stg_products}


def build_staging(spark: SparkSession, sources: Sources, config: WarehouseConfig = WarehouseConfig()) -> Staging:
    ips = sources.ip_locations()
    return Staging(
        stg_ip=staging.stg_ip(spark, ips),
        stg_checkout=staging.stg_checkout(spark, sources.events(), ips),
        stg_products=staging.stg_products(sources.products(), config),
    )


def load_exchange_rates(spark: SparkSession, rates: DataFrame, path: str, staging_root: str) -> DataFrame:
    """Validate the rate list and store it; nothing is written if it is invalid."""
    validate_exchange_rates(rates)
    return sinks.write_table(rates, path, staging_root)


def materialize(df: DataFrame, path: str, cluster_by_day: bool = True) -> DataFrame:
    """Write checkout lines once and read them back: later jobs reuse them and
    the lineage is cut, so a lost executor recomputes from the files.

    Lines are rebalanced by their UTC checkout day (adaptive execution splits a
    very busy day), so the fact derived from them with broadcast joins can be
    written one folder per day without shuffling the wider fact rows."""
    if cluster_by_day:
        df = (
            df.withColumn("_day", dates.utc_date(F.col("time_stamp")))
            .hint("rebalance", "_day")
            .drop("_day")
        )
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- dimensions and fact

def build_dimensions(wh: Warehouse, lines: DataFrame, stg_products: DataFrame) -> dict[str, DataFrame]:
    spark, config = wh.spark, wh.config
    frames = {
        "dim_customers": dims.dim_customers(lines, config),
        "dim_products": dims.dim_products(stg_products, config),
        "dim_date": dims.dim_date(spark, config),
        "dim_store": dims.dim_store(lines, stg_products, config),
        "dim_location": dims.dim_location(lines, config),
    }
    return {
        name: sinks.write_table(df, wh.path(name), f"{wh.work}/staged", SORTED_DIMENSIONS.get(name))
        for name, df in frames.items()
    }


def fact_rows(wh: Warehouse, lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows for ``lines`` against the stored rates and dimensions."""
    return row_per_store_key(listed_fact_rows(wh, lines, keep))


def listed_fact_rows(wh: Warehouse, lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``fact_rows`` with one row per line and the list of its store's keys."""
    return facts.listed_fact_sale(
        lines,
        wh.table("exchange_rate"),
        wh.table("dim_products"),
        wh.table("dim_store"),
        wh.config,
        keep=keep,
    )


def load_fact(wh: Warehouse, lines: DataFrame, lookback_days: int | None = None) -> sinks.MergeManifest | None:
    """First load when the fact is absent or empty, else an incremental merge of
    the lines dated after the stored latest day (minus ``lookback_days``).

    Re-read days are replaced whole, so that lines without a key aren't doubled.  A merge left
    staged by an interrupted run is finished before anything else."""
    spark = wh.spark
    fact_path = wh.path("fact_sale")
    sinks.resume_pending(spark, fact_path, wh.fact_loads, FACT_COLUMNS)
    high_water = sinks.latest_day(spark, fact_path)
    if high_water is None:
        wh.fact_days.record(lines.select("order_id", dates.utc_date(F.col("time_stamp")).alias("checkout_date")))
        # Lines are clustered by day; joins that shuffle scatter them, so cluster again.
        scattered = any(wh.table(t).count() > BROADCAST_ROW_LIMIT for t in ("dim_products", "dim_store"))
        sinks.create_partitioned(listed_fact_rows(wh, lines), fact_path, f"{wh.work}/staged", rebalance=scattered)
        return None
    manifest = stage_increment(wh, lines, wh.config.lookback_days if lookback_days is None else lookback_days)
    return sinks.publish_merge(spark, fact_path, manifest, wh.fact_loads, FACT_COLUMNS)


def build_warehouse(
    spark: SparkSession,
    sources: Sources,
    root: str,
    config: WarehouseConfig = WarehouseConfig(),
    lookback_days: int | None = None,
) -> Warehouse:
    """Seed rates, publish staging views, replace the five dimensions in full, then
    load the fact (first load or incremental merge)."""
    configure(spark)
    wh = Warehouse(spark, root, config)
    load_exchange_rates(spark, sources.exchange_rates(), wh.path("exchange_rate"), f"{wh.work}/staged")
    stg = build_staging(spark, sources, config)
    lines = materialize(stg.stg_checkout, f"{wh.work}/stg_checkout")
    staging.publish_views(spark, {"stg_ip": stg.stg_ip, "stg_checkout": lines, "stg_products": stg.stg_products})
    build_dimensions(wh, lines, stg.stg_products)
    load_fact(wh, lines, lookback_days)
    return wh


def stage_increment(wh: Warehouse, lines: DataFrame, lookback_days: int = 0) -> sinks.MergeManifest:
    """First half of an incremental load: stage the merged days, publish nothing."""
    fact_path = wh.path("fact_sale")
    high_water = sinks.latest_day(wh.spark, fact_path)
    return sinks.stage_merge(
        wh.spark,
        fact_path,
        listed_fact_rows(wh, facts.select_increment(lines, high_water, lookback_days)),
        wh.fact_loads,
        FACT_COLUMNS,
        "order_item_sk",
        index=wh.fact_days,
        replace_from=facts.increment_start(high_water, lookback_days),
    )


def checkout_lines(wh: Warehouse) -> DataFrame:
    """The checkout lines the last build materialized."""
    return wh.spark.read.parquet(f"{wh.work}/stg_checkout")


def fact_rows_with_store(wh: Warehouse) -> DataFrame:
    """Fact rows of all materialized lines with each line's store_id kept, for
    reports by store (the stored fact carries only the store key)."""
    return row_per_store_key(listed_rows_with_store(wh))


def listed_rows_with_store(wh: Warehouse) -> DataFrame:
    """``fact_rows_with_store`` with one row per line and the list of its store's keys."""
    return listed_fact_rows(wh, checkout_lines(wh), keep=("store_id",))
