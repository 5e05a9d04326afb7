"""Sales rows with the list of their store keys.

The fact has one row per sale and code of its store, and these rows differ in ``store_sk`` only.
Loads and files keep them together as one row: its ``store_sk`` is the list of keys and its
``quantity`` the number of rows that it stands for, each with a quantity of 1.  So what is
sorted, shuffled and stored grows with the sales, not with the codes, and a report that doesn't
ask for the store reads no list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

STORE_KEY = "store_sk"
ROWS = "quantity"


def _listed(fact: DataFrame) -> bool:
    return STORE_KEY in fact.columns and isinstance(fact.schema[STORE_KEY].dataType, ArrayType)


def count_rows(listed: DataFrame) -> DataFrame:
    """Set ``quantity`` by the length of the list; a sale without a store key has one row."""
    keys = F.coalesce(F.array_size(STORE_KEY), F.lit(1))
    return listed.withColumn(ROWS, F.greatest(keys, F.lit(1)).cast("bigint"))


def row_count(fact: DataFrame) -> Column:
    """Aggregate that counts the fact's rows, also where they are kept as lists."""
    return F.coalesce(F.sum(ROWS), F.lit(0)) if _listed(fact) else F.count(F.lit(1))


def row_sum(fact: DataFrame, value: Column | str) -> Column:
    """Aggregate that adds ``value`` over the fact's rows, also where they are kept as lists."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value * F.col(ROWS)) if _listed(fact) else F.sum(value)


def key_lists(fact: DataFrame, column: str) -> tuple[Column, Column]:
    """The values of ``column`` in a row of the fact as a list, and how many of the fact's rows have
    each of them."""
    one = F.lit(1).cast("bigint")
    if not _listed(fact):
        return F.array(column), one
    return (F.col(column), one) if column == STORE_KEY else (F.array(column), F.col(ROWS))


def with_store_lists(fact: DataFrame) -> DataFrame:
    """``fact`` with ``store_sk`` as a list; plain rows get lists of one key."""
    return fact if _listed(fact) else fact.withColumn(STORE_KEY, F.array(STORE_KEY))


def row_per_store_key(fact: DataFrame) -> DataFrame:
    """The fact's rows: one per key of each list, or one for a sale without a store key."""
    if not _listed(fact):
        return fact
    ones = F.array_repeat(F.lit(1).cast("bigint"), F.col(ROWS).cast("int"))
    apart = fact.select(*[c for c in fact.columns if c != ROWS], F.posexplode(ones).alias("_place", ROWS))
    key = F.get(F.col(STORE_KEY), F.col("_place")).alias(STORE_KEY)
    return apart.select(*[key if c == STORE_KEY else c for c in fact.columns])
