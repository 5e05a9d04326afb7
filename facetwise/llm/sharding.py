"""Sharding of documents by a k-d tree over their metadata.

The tree cuts the documents at weighted medians along the widest of three dimensions (text
size, source, language) until every leaf holds one shard's bytes.  A median is found by a
few distributed histograms, each refining one bin of the one before, so only one bin number
per tree node reaches the driver.  Everything runs on built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.llm.tables import Stage, prepare

# A position along a dimension: its value, then the text's hash, then the row's hash, so that
# equal values can be cut and equal texts stay together unless the cut must divide them.
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 30, 12
BIN_BITS = (12, 12, 12, 14, 12)  # refinement steps; the last one divides equal texts
DIMENSIONS = ("by_size", "by_source", "by_lang")
ROWS_PER_NUMBERING = 200_000  # rows numbered by one task
COPY_SALTS = 16


@dataclass
class Node:
    """Documents of ``count`` shards from ``first`` on."""

    first: int
    count: int
    dimension: str | None = None
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def leaves(self) -> list[Node]:
        return [self] if self.dimension is None else self.left.leaves() + self.right.leaves()

    def shard(self) -> Column:
        """The tree as one expression giving the first shard of a row's leaf."""
        if self.dimension is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.left.shard()).otherwise(self.right.shard())


def _position(value: Column) -> Column:
    text = F.shiftleft(F.pmod("text_key", F.lit(1 << TEXT_BITS)), ROW_BITS)
    row = F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS))
    return F.shiftleft(value.cast("long"), TEXT_BITS + ROW_BITS) + text + row


def _describe(stage: Stage, documents: DataFrame) -> DataFrame:
    """Size, checksum and positions of every row; equal texts get one source and language."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stage.write(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            F.xxhash64("source").alias("source"),
            F.xxhash64("lang").alias("lang"),
            F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SALTS)).alias("salt"),
        )
    )
    mixed = (
        rows.groupBy("text_key")
        .agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("source", "lang") for f in (F.min, F.max)])
        .filter("min_source <> max_source OR min_lang <> max_lang")
        .select("text_key", "min_source", "min_lang", F.explode(F.sequence(F.lit(0), F.lit(COPY_SALTS - 1))).alias("salt"))
    )
    limit = F.lit(1 << VALUE_BITS)
    octaves = F.least(F.log2(F.col("size").cast("double")) * (1 << (VALUE_BITS - 6)), limit - 1)
    return stage.write(
        rows.join(mixed.withColumn("salt", F.col("salt").cast("long")), ["text_key", "salt"], "left")
        .withColumn("by_size", _position(octaves))
        .withColumn("by_source", _position(F.pmod(F.coalesce("min_source", "source"), limit)))
        .withColumn("by_lang", _position(F.pmod(F.coalesce("min_lang", "lang"), limit)))
        .select("doc_id", "size", "text_crc32", *DIMENSIONS)
    )


def _split(rows: DataFrame, root: Node, tolerance: float) -> bool:
    """Cut every leaf that holds several shards; False when there is none."""
    open_nodes = {n.first: n for n in root.leaves() if n.count > 1}
    if not open_nodes:
        return False
    placed = rows.withColumn("node", root.shard()).filter(F.col("node").isin(list(open_nodes)))
    spread = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
    target, slack = {}, {}
    for row in placed.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect():
        node = open_nodes[row["node"]]
        node.dimension = max(DIMENSIONS, key=lambda d: row[d])
        target[node.first] = row["bytes"] * (node.count // 2) / node.count
        slack[node.first] = tolerance * row["bytes"] / node.count
    for node in open_nodes.values():  # a leaf without documents
        node.dimension = node.dimension or DIMENSIONS[0]
        half = node.count // 2
        node.left, node.right = Node(node.first, half), Node(node.first + half, node.count - half)

    def per_node(values: dict[int, object], kind: str) -> Column:
        pairs = [F.lit(x) for item in values.items() for x in item]
        return F.create_map(*pairs)[F.col("node")].cast(kind)

    # ``start`` is the lowest position of the bin that the median lies in, ``before`` the
    # bytes of the node below it.
    pending = {n: (0, 0) for n in target}
    shift = VALUE_BITS + TEXT_BITS + ROW_BITS
    position = F.lit(None).cast("long")
    for name in DIMENSIONS:
        chosen = [n for n in target if open_nodes[n].dimension == name]
        position = F.when(F.col("node").isin(chosen), F.col(name)).otherwise(position) if chosen else position
    for bits in BIN_BITS:
        if not pending:
            break
        width = 1 << shift
        shift -= bits
        inside = (
            placed.filter(F.col("node").isin(list(pending)))
            .withColumn("start", per_node({n: p[0] for n, p in pending.items()}, "long"))
            .withColumn("at", position)
            .filter((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + width))
            .groupBy("node", F.shiftright("at", shift).alias("bin"))
            .agg(F.sum("size").alias("bytes"))
        )
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        crossing = (
            inside.withColumn("upto", upto + per_node({n: p[1] for n, p in pending.items()}, "long"))
            .filter(F.col("upto") >= per_node({n: float(t) for n, t in target.items()}, "double"))
            .groupBy("node")
            .agg(F.min(F.struct("bin", "bytes", "upto")).alias("hit"))
        )
        for row in crossing.collect():
            n, (bin_, size, upto_) = row["node"], row["hit"]
            over = upto_ - target[n]
            nearer_end = over <= size - over
            open_nodes[n].cut = (bin_ + 1 if nearer_end else bin_) << shift
            if min(over, size - over) <= slack[n]:
                del pending[n]
            else:
                pending[n] = (bin_ << shift, upto_ - size)
    return True


def shard_documents(documents: DataFrame, shards: int = 40, tolerance: float = 0.002) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot (the
    row's number in its shard, gapless from 0).  Equal texts share a shard unless together
    they are too large for the balance.  A NULL text counts as empty, NULL source and lang
    are values of their own, and repeated rows are placed once per row.
    """
    spark = prepare(documents.sparkSession)
    stage = Stage(spark, "sharding")
    rows = _describe(stage, documents)
    root = Node(0, shards)
    while _split(rows, root, tolerance):
        pass
    parts = 1 + rows.count() // (shards * ROWS_PER_NUMBERING)
    placed = stage.write(
        rows.select(
            "doc_id",
            "size",
            "text_crc32",
            root.shard().cast("int").alias("shard"),
            F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"),
        )
    )
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    return (
        placed.withColumn("number", F.row_number().over(in_part))
        .join(starts, ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).cast("long").alias("slot")
        )
    )
