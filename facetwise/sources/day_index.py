"""Record of which days of a day-partitioned table may hold an order.

A merge has to find stored rows that a delivery replaces, and a key says nothing about its day.
The record has one small row per order and day, so a merge looks there first and then reads keys
only from the days that it names, not from the whole table.

Rows are only ever added, before the table changes: the record may name a day that an order has
left, which costs a look at that day, but never misses one that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise import storage
from facetwise.operators.joins import broadcast_if_small

DAY = "checkout_date"


@dataclass(frozen=True)
class DayIndex:
    """``path`` is the record's folder.  ``by`` is the column that it follows: rows with the same
    key must agree in it."""

    path: str
    by: str = "order_id"

    def _entries(self, rows: DataFrame) -> DataFrame:
        known = rows.where(F.col(self.by).isNotNull())
        return known.select(F.xxhash64(self.by).alias("order_hash"), F.col(DAY).alias("day")).distinct()

    def record(self, rows: DataFrame) -> None:
        """Add the days of ``rows``; call this before they are stored."""
        self._entries(rows).write.mode("append").parquet(self.path)

    def days_of(self, rows: DataFrame, stored: list[date | None]) -> set[date | None]:
        """Those of the ``stored`` days that may hold orders of ``rows``.

        A stored day on which nothing was ever recorded has to be searched too."""
        spark: SparkSession = rows.sparkSession
        if not storage.has_data_files(spark, self.path):
            return set(stored)
        wanted = broadcast_if_small(self._entries(rows).select("order_hash").distinct().withColumn("wanted", F.lit(True)))
        entries = spark.read.schema("order_hash long, day date").parquet(self.path)
        days = entries.join(wanted, "order_hash", "left").groupBy("day").agg(F.max("wanted").alias("wanted")).collect()
        passed_over = {r["day"] for r in days if not r["wanted"]}
        return {day for day in stored if day not in passed_over}
