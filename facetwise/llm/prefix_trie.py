"""Prefix trie of conversations, built by cutting its height in halves.

Every distinct run of opening turns is a node, and conversations that open alike share it.
A trie of height 2h is an upper trie of height h with a forest of lower tries hanging from its
leaves.  All turn sequences are cut at half depth and the cut prefixes named, which makes the
two halves independent; both are cut again in the same jobs, so a conversation of n turns takes
about log2(n) passes and not n.  Totals return the same way: each lower trie, once summed, is
grafted onto the upper nodes above it.

No conversation is held as one row or gathered in one task: its turns are separate rows, joined
by (conversation, place).  Names are 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetwise.llm.tables import Stage, prepare

NAME = ["name_a", "name_b"]
MEMBERS_PER_TEXT = 10_000  # member numbers joined to one text before a node's texts are hashed


def _name(*parts: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in enumerate(NAME)]


def number_turns(conversations: DataFrame, stage: Stage) -> DataFrame:
    """The turns (conv_id, position, role, text) of ``conversations`` (conv_id, turn, role, text),
    numbered from 1 in each conversation.

    They are ordered by turn, NULL first, then by role and text; a NULL role or text is empty.
    Rows without conv_id go.  Sorted ranges are numbered apart and then moved on by the rows
    before them, so that one very long conversation is spread over tasks.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    ranges = stage.write(
        turns.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id())
    )
    sizes = ranges.groupBy("conv_id", "range").count()
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("conv_id", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order))
    return (
        ranges.withColumn("place", place)
        .join(offsets, ["conv_id", "range"])
        .select("conv_id", (F.col("offset") + F.col("place")).alias("position"), "role", "text")
    )


def _name_prefixes(turns: DataFrame, members: DataFrame, levels: int, stage: Stage) -> DataFrame:
    """(conv_id, depth, name) of the opening turns of every conversation, of every length."""
    blocks = [turns.select("conv_id", (F.col("position") - 1).alias("block"), *NAME)]
    for _ in range(1, levels):  # runs of 2, 4, 8, ... turns, each named by its two halves
        halves = [
            F.max(F.when(F.col("block") % 2 == half, F.col(name))).alias(f"{name}_{half}")
            for half in (0, 1)
            for name in NAME
        ]
        pairs = blocks[-1].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block")).agg(*halves)
        parts = [f"{name}_{half}" for half in (0, 1) for name in NAME]
        blocks.append(stage.write(pairs.dropna(subset=parts).select("conv_id", "block", *_name(*map(F.col, parts)))))

    named = members.select("conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(n) for n in NAME])
    pieces = [named]
    for level in range(levels - 1, -1, -1):  # cut every remaining part in half and name the cuts
        size = 1 << level
        upper = blocks[level].filter("block % 2 = 0").select(
            "conv_id", (F.col("block") * size).alias("depth"), *[F.col(n).alias(f"half_{n}") for n in NAME]
        )
        cuts = reduce(DataFrame.union, pieces).join(upper, ["conv_id", "depth"])
        parts = [F.col(n) for n in NAME] + [F.col(f"half_{n}") for n in NAME]
        pieces.append(stage.write(cuts.select("conv_id", (F.col("depth") + size).alias("depth"), *_name(*parts))))
    return reduce(DataFrame.union, pieces)


def _graft_totals(nodes: DataFrame, prefixes: DataFrame, levels: int, stage: Stage) -> DataFrame:
    """n_leaves and saved_tokens of every node, summed over its subtree.

    Before each pass a node's totals cover the part of its subtree in its own layer of ``size``
    depths.  The pass adds the totals of every trie that starts right below an upper layer to
    all nodes above its root in that layer, which the root's smallest member leads to."""
    totals = nodes.select(*NAME, "depth", "conv_id", "n_leaves", "saved_tokens")
    for level in range(levels):
        size = 1 << level
        lower = totals.filter(F.col("depth") % (2 * size) == size).select(
            "conv_id", (F.col("depth") / size - 1).cast("long").alias("layer"), "n_leaves", "saved_tokens"
        )
        upper = prefixes.withColumn("layer", F.floor(F.col("depth") / size)).filter("layer % 2 = 0")
        grafts = upper.join(lower, ["conv_id", "layer"]).select(
            *NAME, "depth", F.lit(None).cast(nodes.schema["conv_id"].dataType).alias("conv_id"), "n_leaves", "saved_tokens"
        )
        totals = stage.write(
            totals.union(grafts)
            .groupBy(*NAME, "depth")
            .agg(*[F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]])
        )
    return totals.select(*NAME, "depth", "n_leaves", "saved_tokens")


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's member texts, which arrive in order and node by node."""
    types = [pa.int64()] * 3 + [pa.string()]
    node, digest, done = None, None, []

    def results() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*NAME, "depth", "digest"])

    for batch in batches:
        for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        yield results()
        done = []
    if node is not None:
        done.append((*node, digest.hexdigest()))
        yield results()


def _ends(turns: DataFrame, members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node.

    A node at which very many end is one sequential hash by definition, so its member numbers
    are sorted and joined to long texts first and only those pass through its task, as a stream."""
    lengths = turns.groupBy("conv_id").agg(F.count("position").alias("depth"))
    last = members.join(lengths, "conv_id", "left").select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth"))
    texts = (
        last.join(prefixes, ["conv_id", "depth"])
        .groupBy(*NAME, "depth", F.floor(F.col("conv_id") / MEMBERS_PER_TEXT).alias("part"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
    )
    ordered = texts.repartition(*NAME).sortWithinPartitions(*NAME, "depth", "part").drop("part")
    return ordered.mapInArrow(_digest_members, "name_a long, name_b long, depth long, digest string")


def build_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of conversations.

    ``turns`` (conv_id, position, role, text) holds each conversation's turns numbered from 1
    without a gap; ``members`` (conv_id, an integer) names all conversations, those without
    turns too, once each.  Two turns are alike when role and text are; NULL counts as empty.

    A node is known by its smallest member ``conv_id`` and its ``depth``, the number of that
    conversation's opening turns which it stands for; the root has depth 0.  Columns:
    parent_conv_id (the smallest member of the node above; NULL for the root), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree, itself included), saved_tokens (over the
    subtree: characters of a node's last text for every member but one) and ends_sha256 (digest
    of the conversations that end here, in ascending order, joined by commas).  Without members
    there is no node.
    """
    stage = Stage(prepare(turns.sparkSession), "trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = stage.write(
        turns.select("conv_id", F.col("position").cast("long").alias("position"), *_name(role, text), F.length(text).alias("chars"))
    )
    members = stage.write(members.select("conv_id"))
    deepest = turns.agg(F.max("position")).first()[0] or 0
    levels = deepest.bit_length()

    prefixes = stage.write(_name_prefixes(turns, members, levels, stage))
    found = prefixes.groupBy(*NAME, "depth").agg(F.count("conv_id").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), *[F.col(n).alias(f"parent_{n}") for n in NAME])
    step = turns.select("conv_id", F.col("position").alias("depth"), "chars").join(above, ["conv_id", "depth"])
    placed = stage.write(found.join(step, ["conv_id", "depth"], "left"))

    parents = [F.col(f"parent_{n}").alias(n) for n in NAME]
    children = (
        placed.filter("depth > 0")
        .groupBy(*parents, (F.col("depth") - 1).alias("depth"))
        .agg(F.count("conv_id").alias("n_children"))
    )
    saved = (F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))
    nodes = stage.write(
        placed.join(children, [*NAME, "depth"], "left")
        .withColumn("n_leaves", F.col("n_children").isNull().cast("long"))
        .withColumn("saved_tokens", saved.cast("long"))
    )
    totals = _graft_totals(nodes, prefixes, levels, stage)
    ends = _ends(turns, members, prefixes)
    parent = nodes.select(
        *[F.col(n).alias(f"parent_{n}") for n in NAME],
        (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(totals, [*NAME, "depth"])
        .join(ends, [*NAME, "depth"], "left")
        .join(parent, [*[f"parent_{n}" for n in NAME], "depth"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
