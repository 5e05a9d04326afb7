"""Stored intermediate tables and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise import storage
from facetwise.session import configure, new_work_dir, ship_package

# Rows and bytes handed to a Python worker at once: long texts must not pile up there.
ARROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Settings, shared folder and package shipping that the operators rely on."""
    configure(spark)
    for key, value in ARROW_SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


# Removes the shuffle files of a query when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stage:
    """Tables written once to the cluster's shared folder and read back, so that a lost
    executor costs a re-read and not the work before it.  Shuffle files go as soon as the
    table is written, so that a job of many tables holds those of one at a time."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_work_dir(spark, purpose)
        self.count = 0
        self.paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        back = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(back)] = path
        return back

    def drop(self, df: DataFrame) -> None:
        """Delete a table that this stage wrote and nothing reads any more."""
        storage.remove_own(self.spark, self.paths.pop(id(df)))


def components(stage: Stage, links: DataFrame) -> DataFrame:
    """Connected components of links (a, b) between 64-bit node numbers.

    Returns (node, root), one row per linked node; nodes share a root exactly when links
    join them.  Each pass merges every node into the neighbour that comes first in a
    freshly shuffled order and then links the merged nodes, until no link is left, so
    long chains shrink by a constant share per pass.  A node with very many links is
    reduced by partial aggregation and never gathered.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stage.write(both.filter("a <> b").distinct())
    nodes = None
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def place(column: str):
            return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("h"), F.col(column).alias("v"))

        parents = stage.write(
            edges.groupBy("a")
            .agg(F.min(place("b")).alias("best"))
            .select("a", F.least(F.col("best"), place("a"))["v"].alias("p"))
        )
        if nodes is None:
            nodes = parents.select(F.col("a").alias("node"), F.col("p").alias("root"))
        else:
            nodes = nodes.join(parents, nodes["root"] == parents["a"], "left").select(
                "node", F.coalesce("p", "root").alias("root")
            )
        other = parents.select(F.col("a").alias("b"), F.col("p").alias("q"))
        edges = stage.write(
            edges.join(parents, "a")
            .join(other, "b")
            .filter("p <> q")
            .select(F.col("p").alias("a"), F.col("q").alias("b"))
            .distinct()
        )
    if nodes is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stage.write(nodes)
