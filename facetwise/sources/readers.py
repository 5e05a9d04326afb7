"""Readers for the raw inputs, each with a declared schema.

Tables are stored as ``<folder>/<name>.parquet``; every reader takes that folder
or a full path.  A reader compares the stored file schema with the declared one
and fails on a conflicting column type instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetwise import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    return dt


def check_file_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise if a stored column has another type than the declared one.

    The footers of all part files are read, in a distributed job, and must agree.  Columns missing from the file read as NULL, as
    Spark does for any declared column the file lacks.
    """
    stored = {f.name: f.dataType for f in spark.read.option("mergeSchema", "true").parquet(path).schema}
    for field in declared:
        if field.name in stored:
            have = _strip_nullability(stored[field.name])
            want = _strip_nullability(field.dataType)
            if have != want:
                raise ValueError(
                    f"{path}: column {field.name} is stored as {have.simpleString()}, "
                    f"declared {want.simpleString()}"
                )


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    check_file_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw tracker events with the nested cart, every stored row as is."""
    return _read(spark, path, schemas.EVENTS)


def scan_ip_locations(spark: SparkSession, path: str) -> DataFrame:
    """IP-location lookup rows as exported; 'NA' (Namibia) stays text."""
    return _read(spark, path, schemas.IP_LOCATIONS)


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    """Crawled catalog rows; numbers stay text so later casts see them as scraped."""
    return _read(spark, path, schemas.PRODUCTS)


def scan_exchange_rates(spark: SparkSession, path: str) -> DataFrame:
    """The rate list: symbol byte for byte, scope, USD per unit."""
    if path.endswith(".csv"):
        return spark.read.csv(path, schema=schemas.EXCHANGE_RATES, header=True, encoding="UTF-8")
    return _read(spark, path, schemas.EXCHANGE_RATES)


def validate_exchange_rates(rates: DataFrame) -> dict:
    """Check the rate list; raise on a NULL field, a non-positive rate or a repeated
    symbol and scope.  One aggregation pass; returns the counts it found."""
    stats = rates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(
            F.col("currency_raw").isNull()
            | F.col("country_short_code").isNull()
            | F.col("exchange_rate_to_usd_amount").isNull()
        ).alias("null_rows"),
        F.count_if(
            ~(F.col("exchange_rate_to_usd_amount") > 0)
            | F.isnan("exchange_rate_to_usd_amount")
        ).alias("bad_rates"),
        F.count_distinct("currency_raw", "country_short_code").alias("distinct_keys"),
    ).first()
    problems = []
    if stats["null_rows"]:
        problems.append(f"{stats['null_rows']} rows with a NULL field")
    if stats["bad_rates"]:
        problems.append(f"{stats['bad_rates']} rates that are not positive numbers")
    if stats["distinct_keys"] != stats["rows"] - stats["null_rows"]:
        problems.append("a symbol and scope occur twice")
    if problems:
        raise ValueError("invalid exchange rates: " + "; ".join(problems))
    return stats.asDict()


class Sources:
    """The four raw inputs of one delivery folder."""

    def __init__(self, spark: SparkSession, folder: str, events: tuple[str, ...] = ("raw_events",)):
        self.spark = spark
        self.folder = folder
        self.event_tables = events

    def events(self) -> DataFrame:
        frames = [scan_events(self.spark, table_path(self.folder, n)) for n in self.event_tables]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def ip_locations(self) -> DataFrame:
        return scan_ip_locations(self.spark, table_path(self.folder, "ip_locations"))

    def products(self) -> DataFrame:
        return scan_products(self.spark, table_path(self.folder, "products"))

    def exchange_rates(self) -> DataFrame:
        return scan_exchange_rates(self.spark, table_path(self.folder, "exchange_rate"))

    def exchange_rate_history(self) -> DataFrame:
        """Every change of a rate, with the day from which it held."""
        return _read(self.spark, table_path(self.folder, "exchange_rate_history"), schemas.RATE_HISTORY)

    def with_events(self, *names: str) -> "Sources":
        return Sources(self.spark, self.folder, tuple(names))
