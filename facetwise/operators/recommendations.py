"""Products to recommend to each customer, learned from all customers' carts and purchases.

Alternating least squares describes customers and products by a few factors each, so that their
product is high where a customer showed interest.  Buying counts more than adding to a cart, and
a product never seen by a customer is weak evidence against it, not a rating."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.functions import keys
from facetwise.operators.staging import CHECKOUT
from facetwise.session import ship_package

INTEREST = {"add_to_cart_action": 1.0, CHECKOUT: 3.0}
SLOTS = 4096  # hash groups in which customers and products are numbered
PRODUCT_BLOCK = 100_000  # products handed to a task
SCORED = 2048  # products scored at once
CUSTOMERS = 1024  # customers scored at once


def interests(events: DataFrame) -> DataFrame:
    """(customer_key, product_id, interest, bought): how much each customer showed interest in a
    product.  A repeated row counts once, as does a product that is twice in one cart."""
    seen = (
        events.where(F.col("collection").isin(*INTEREST))
        .select(
            keys.customer_key(F.col("user_id_db"), F.col("device_id")).alias("customer_key"),
            "collection",
            "time_stamp",
            F.explode("cart_products.product_id").alias("product_id"),
        )
        .where(F.col("customer_key").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
    )
    bought = F.col("collection") == CHECKOUT
    weight = F.when(bought, INTEREST[CHECKOUT]).otherwise(INTEREST["add_to_cart_action"])
    return seen.groupBy("customer_key", "product_id").agg(
        F.sum(weight).alias("interest"), F.max(bought).alias("bought")
    )


def _numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """Distinct values of ``column`` with small distinct numbers, without one task seeing them all."""
    slot: Column = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    place = F.row_number().over(Window.partitionBy("slot").orderBy(column)) - 1
    return df.select(column).distinct().withColumn("slot", slot).select(
        column, (place * SLOTS + F.col("slot")).cast("int").alias(number)
    )


def _score(products: np.ndarray, factors: np.ndarray, top: int):
    """The best of ``products`` for customers (customer_key, features, bought product ids).

    Products are scored in groups, those with the longest factors first.  No score exceeds the
    product of both lengths, so a customer is done when no further group can reach their best."""
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    products, factors, lengths = products[order], factors[order], lengths[order]
    by_id = np.argsort(products)

    def best(customers: np.ndarray, owned: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of the customer, product id, score), the best ones of each row first."""
        buyer = np.repeat(np.arange(len(owned)), [len(ids) for ids in owned])
        ids = np.array([i for row in owned for i in row], dtype=np.int64)
        place = by_id[np.minimum(np.searchsorted(products, ids, sorter=by_id), len(products) - 1)]
        buyer, place = buyer[products[place] == ids], place[products[place] == ids]

        reach = np.linalg.norm(customers, axis=1) * 1.0001  # leaves room for rounding
        least = np.full(len(customers), -np.inf, dtype=np.float32)  # score to reach, once there are ``top``
        row, product, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
        for start in range(0, len(products), SCORED):
            active = np.flatnonzero(reach * lengths[start] >= least)
            if not len(active):
                break
            scores = customers[active] @ factors[start : start + SCORED].T
            here = (place >= start) & (place < start + SCORED) & np.isin(buyer, active)
            scores[np.searchsorted(active, buyer[here]), place[here] - start] = -np.inf
            bound = least[active]
            if start == 0 and scores.shape[1] > top:
                bound = np.partition(scores, -top, axis=1)[:, -top]
            r, c = np.nonzero((scores >= bound[:, None]) & (scores > -np.inf))
            row = np.concatenate([row, active[r]])
            product = np.concatenate([product, products[start + c]])
            score = np.concatenate([score, scores[r, c]])
            ranked = np.lexsort((product, -score, row))
            row, product, score = row[ranked], product[ranked], score[ranked]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            least[row[rank == top - 1]] = score[rank == top - 1]
            row, product, score = row[rank < top], product[rank < top], score[rank < top]
        return row, product, score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, CUSTOMERS):
                batch = whole.slice(start, CUSTOMERS)
                features = np.array(batch.column(1).to_pylist(), dtype=np.float32)
                row, product, score = best(features, batch.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(product), pa.array(score.astype(float))],
                    names=["customer_key", "product_id", "score"],
                )

    return run


def recommend_products(
    interest: DataFrame, products: DataFrame, top: int = 10, rank: int = 16, rounds: int = 10, seed: int = 7
) -> DataFrame:
    """The ``top`` products of the catalog for each customer that they haven't bought yet.

    ``interest`` has the columns of ``interests``; ``products`` (product_id) is what may be
    recommended.  Returns (customer_key, rank, product_id, score), best first.  A customer who has
    bought nearly everything gets fewer."""
    spark = interest.sparkSession
    ship_package(spark)
    customers = _numbered(interest, "customer_key", "customer")
    numbers = _numbered(interest, "product_id", "product")
    ratings = interest.join(customers, "customer_key").join(numbers, "product_id").checkpoint()
    if ratings.isEmpty():
        return spark.createDataFrame([], "customer_key string, rank int, product_id long, score double")
    model = ALS(
        rank=rank, maxIter=rounds, regParam=0.05, alpha=2.0, implicitPrefs=True, seed=seed,
        userCol="customer", itemCol="product", ratingCol="interest",
    ).fit(ratings.select("customer", "product", "interest"))

    names = ratings.select("product", "product_id").distinct().join(products.select("product_id").distinct(), "product_id")
    known = names.join(model.itemFactors.withColumnRenamed("id", "product"), "product").select("product_id", "features")
    bought = ratings.groupBy("customer", "customer_key").agg(
        F.collect_set(F.when(F.col("bought"), F.col("product_id"))).alias("bought")
    )
    asked = (
        bought.join(model.userFactors.withColumnRenamed("id", "customer"), "customer")
        .select("customer_key", "features", "bought")
        .checkpoint()
    )
    found = None
    for ids, factors in _blocks(known):
        part = asked.mapInArrow(_score(ids, factors, top), "customer_key string, product_id long, score double")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "customer_key string, rank int, product_id long, score double")
    best = Window.partitionBy("customer_key").orderBy(F.desc("score"), "product_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "customer_key", "rank", "product_id", "score"
    )


def _blocks(known: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Product ids and factors in blocks of bounded size, for any size of catalog."""
    ids, factors = [], []
    for row in known.orderBy("product_id").toLocalIterator():
        ids.append(row["product_id"])
        factors.append(row["features"])
        if len(ids) == PRODUCT_BLOCK:
            yield np.array(ids), np.array(factors, dtype=np.float32)
            ids, factors = [], []
    if ids:
        yield np.array(ids), np.array(factors, dtype=np.float32)
