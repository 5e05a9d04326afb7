"""Similarity join of documents on their word n-grams with partition-enumeration signatures.

Two sets whose Jaccard similarity reaches the threshold have similar sizes and differ in
at most ``k`` members, where ``k`` follows from the sizes.  The domain of n-grams is cut into
so many parts that a linked pair differs at most ``d`` times in one of them, and every part again
into sub-parts; leaving out every choice of ``d`` sub-parts in turn enumerates the subsets, one of
which the pair must share exactly.  The hash of each subset is a signature, so linked documents
always meet in a signature bucket and no similar pair is missed.

Sets of few members get few parts, more sub-parts and a larger ``d``: otherwise many of their
subsets would be empty, and unrelated short texts would all meet in the buckets of those.

Larger sets have some empty subsets too, so they get spare parts.  A linked pair then shares a subset
in more parts than there are spare ones, and a set with empty subsets in no more parts than that
leaves these out: one that isn't empty remains for every partner.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.llm.tables import Stage, components, prepare
from facetwise.llm.text import mix, shingle_hashes, word_hashes
from facetwise.operators.joins import broadcast_if_small

SKETCH_WORDS = 8  # 64-bit words of a parity sketch
WIDE_WORDS = 64  # those of the second sketch that larger sets have
WIDE_FROM = 400  # members from which a set has one
PIVOT_SALTS = 16  # tasks over which the comparisons with one pivot are spread


@dataclass(frozen=True)
class Similarity:
    """Link two sets when ``den * intersection >= num * union``, over ``words``-word n-grams."""

    words: int = 5
    num: int = 80
    den: int = 100
    subparts: int = 3  # of a part, in sets that can differ in more than eight members

    def differences(self, total: int) -> int:
        """Most members that two linked sets of ``total`` members together don't share."""
        return total * (self.den - self.num) // (self.den + self.num)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        if not len(a) or not len(b):
            return False
        if self.differences(len(a) + len(b)) < abs(len(a) - len(b)):
            return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return self.den * shared >= self.num * (len(a) + len(b) - shared)


def ngram_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a text shorter than an n-gram is one n-gram."""
    return np.unique(shingle_hashes(word_hashes(text or b""), words))


@lru_cache(maxsize=256)
def size_band(size: int, rule: Similarity) -> tuple[int, int, int]:
    """(number, smallest size, largest size) of the band of similar sizes holding ``size``."""
    number, low = 0, 1
    while True:
        high = low * rule.den // rule.num
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


@lru_cache(maxsize=256)
def enumeration(k: int, subparts: int) -> tuple[int, int, np.ndarray]:
    """Number of parts for sets that differ in at most ``k`` members, how many of them are spare, and
    which sub-parts of a part each of its subsets keeps (subsets x sub-parts, 0 or 1)."""
    spare = 0
    if k <= 3:
        parts, left_out, subparts = 1, k, k + 3
    elif k <= 8:
        parts, left_out, subparts = k // 3 + 1, 2, 5
    else:
        parts, left_out = k // 2 + 1, 1
        spare = 2 + parts // 6
    kept = np.ones((math.comb(subparts, left_out), subparts), dtype=np.uint64)
    for row, gone in zip(kept, combinations(range(subparts), left_out)):
        row[list(gone)] = 0
    return parts + spare, spare, kept


def signatures(members: np.ndarray, rule: Similarity) -> np.ndarray:
    """Signatures of one set, for partners in its own size band and in the next larger and
    smaller one."""
    if not len(members):
        return members
    number, _, high = size_band(len(members), rule)
    out = []
    bands = [(number, high)]
    if (high + 1) * rule.num <= len(members) * rule.den:  # the next band has partners for this size
        bands.append((number + 1, (high + 1) * rule.den // rule.num))
    for tag, top in bands:
        parts, spare, kept = enumeration(rule.differences(2 * top), rule.subparts)
        subsets, subparts = kept.shape
        scattered = mix(members + np.uint64(tag + 1))
        cell = (scattered % np.uint64(parts * subparts)).astype(np.int64)
        sums = np.zeros(parts * subparts, dtype=np.uint64)
        np.add.at(sums, cell, mix(scattered))
        rest = sums.reshape(parts, subparts) @ kept.T
        label = np.arange(parts * subsets, dtype=np.uint64).reshape(parts, subsets)
        signed = mix(mix(rest) + mix(label + np.uint64(tag << 32)))
        empty = rest == 0
        few = np.count_nonzero(empty.any(axis=1)) <= spare
        out.append(signed[~empty] if few else signed.ravel())
    return np.concatenate(out)


def parity_sketch(members: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Bit vector of which each member flips one bit: two sketches never differ in more
    bits than their sets differ in members."""
    bits = np.bincount((members % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def describe_sets(rule: Similarity):
    """Set size and sketches of each text, for rows (doc_id, key, text)."""
    names = ["doc_id", "key", "n_shingles", *[f"s{i}" for i in range(SKETCH_WORDS)], "wide"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sketches, wide = [], [], []
            for text in batch.column(2):
                members = ngram_set(text.as_py(), rule.words)
                sizes.append(len(members))
                sketches.append(parity_sketch(members))
                wide.append(parity_sketch(members, WIDE_WORDS).tobytes() if len(members) >= WIDE_FROM else None)
            table = np.array(sketches, dtype=np.int64).reshape(-1, SKETCH_WORDS)
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64())]
            columns += [pa.array(np.ascontiguousarray(table[:, i])) for i in range(SKETCH_WORDS)]
            columns.append(pa.array(wide, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _close(rule: Similarity):
    """Pairs (a, b, sizes, wide sketches) whose wide sketches leave a link possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(c.to_pylist() for c in batch.columns[2:])):
                apart = 0
                if x and y:
                    apart = int(np.bitwise_count(np.frombuffer(x, np.uint64) ^ np.frombuffer(y, np.uint64)).sum())
                keep.append(apart <= rule.differences(n + m))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sign(rule: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies met in this task need no second set of signatures
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key in seen:
                    continue
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(key)
                found.append(signatures(ngram_set(text.as_py(), rule.words), rule))
                keys.append(np.full(len(found[-1]), key, dtype=np.int64))
            if found:
                columns = [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(keys))]
                yield pa.RecordBatch.from_arrays(columns, names=["signature", "key"])

    return run


def _compare(rule: Similarity):
    """Rows arrive sorted by pivot, the pivot's own text before those to compare with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, members = None, None
        for batch in batches:
            a, b = [], []
            for of, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                own = ngram_set(text.as_py(), rule.words)
                if key is None:
                    pivot, members = of, own
                elif of == pivot and rule.linked(members, own):
                    a.append(of)
                    b.append(key)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _possible(rule: Similarity) -> str:
    """Condition under which the sizes and sketches of x and y leave a link possible."""
    apart = " + ".join(f"bit_count(x.s{i} ^ y.s{i})" for i in range(SKETCH_WORDS))
    bound = f"(x.n + y.n) * {rule.den - rule.num} div {rule.den + rule.num}"
    return f"abs(x.n - y.n) <= {bound} AND {apart} <= {bound}"


def texts_of(stage: Stage, keys: DataFrame, rows: DataFrame, classes: DataFrame) -> DataFrame:
    """(key, text) of the distinct texts named by ``keys``, read from one of their rows each."""
    wanted = stage.write(classes.select("key", "doc_id").join(broadcast_if_small(keys), "key", "left_semi"))
    return stage.write(
        rows.alias("r")
        .join(broadcast_if_small(wanted).alias("w"), F.expr("r.key = w.key AND r.doc_id <=> w.doc_id"))
        .select("r.key", "r.text")
        .dropDuplicates(["key"])
    )


def _verified(stage: Stage, pairs: DataFrame, rows: DataFrame, classes: DataFrame, rule: Similarity) -> DataFrame:
    """Those of the pairs (a, b) that link.  Every text travels once per pair as ``b`` and
    once per group of pairs as ``a``; one pair is held in memory at a time."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    texts = texts_of(stage, keys, rows, classes)
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(PIVOT_SALTS)))
    own = salted.select("a", "salt").distinct().join(texts, F.col("a") == F.col("key"))
    others = salted.join(texts, F.col("b") == F.col("key"))
    together = own.select("a", "salt", F.lit(None).cast("long").alias("b"), "text").union(
        others.select("a", "salt", "b", "text")
    )
    return (
        together.repartition("a", "salt")
        .sortWithinPartitions("a", "salt", F.col("b").asc_nulls_first())
        .select("a", "b", "text")
        .mapInArrow(_compare(rule), "a long, b long")
    )


def group_similar(
    stage: Stage,
    signed: DataFrame,
    rows: DataFrame,
    classes: DataFrame,
    rule: Similarity,
    describe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Groups (node, root) of texts that link, from their signatures.

    ``signed`` holds (signature, key); texts sharing a signature are compared.  ``rows`` holds
    (doc_id, key, text) and ``classes`` one (key, doc_id) per distinct text, so that copies
    are compared once.  ``describe`` gives the set size and sketches (key, n, s0, ..., wide) of the
    keys that it is handed; pairs that these prove too different are never read.
    """
    spread = "min(key) OVER (PARTITION BY signature) <> max(key) OVER (PARTITION BY signature)"
    met = stage.write(
        signed.withColumn("mixed", F.expr(spread)).filter("mixed").select("signature", "key").distinct()
    )
    described = stage.write(describe(met.select("key").distinct()))
    met = stage.write(met.join(described.drop("wide"), "key"))
    possible = _possible(rule)
    about = [c for c in met.columns if c not in ("signature", "key")]

    def closer(pairs: DataFrame) -> DataFrame:
        x, y = (described.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("wide").alias(f"w_{k}")) for k in "ab")
        wide = pairs.join(x, "a").join(y, "b").select("a", "b", "n_a", "n_b", "w_a", "w_b")
        return wide.mapInArrow(_close(rule), "a long, b long")

    # An edited copy misses the buckets that its edits touch, so the member met most often
    # in a bucket's group is the text that the others vary: compare each member with it.
    sizes = met.groupBy("signature").agg(F.count("*").alias("size"))
    central = met.select("signature", "key").join(sizes, "signature").groupBy("key").agg(F.sum("size").alias("weight"))
    pivots = (
        met.join(central, "key")
        .groupBy("signature")
        .agg(F.max(F.struct("weight", "key", *about)).alias("top"))
        .select("signature", "top.*")
    )
    tried = stage.write(
        met.alias("x")
        .join(pivots.alias("y"), F.expr(f"x.signature = y.signature AND x.key <> y.key AND {possible}"))
        .select(F.col("y.key").alias("a"), F.col("x.key").alias("b"))
        .distinct()
    )
    links = stage.write(_verified(stage, stage.write(closer(tried)), rows, classes, rule))
    groups = components(stage, links)

    # Buckets still holding several groups: compare members of different groups.
    tagged = met.join(groups, met["key"] == groups["node"], "left").withColumn("root", F.coalesce("root", "key"))
    split = tagged.groupBy("signature").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo <> hi")
    left = tagged.drop("node").join(split.select("signature"), "signature", "left_semi")
    rest = (
        left.alias("x")
        .join(left.alias("y"), F.expr(f"x.signature = y.signature AND x.key < y.key AND x.root <> y.root AND {possible}"))
        .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        .distinct()
    )
    done = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = stage.write(closer(rest.join(done, ["a", "b"], "left_anti")))
    if rest.isEmpty():
        return groups
    more = _verified(stage, rest, rows, classes, rule)
    return components(stage, links.union(more))


def _rooted(documents: DataFrame, rule: Similarity) -> DataFrame:
    """(doc_id, text_key, n_shingles, root) of every row; the root of an empty set is NULL."""
    spark = prepare(documents.sparkSession)
    stage = Stage(spark, "ngram-join")
    rows = documents.select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text"))

    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
    schema = "doc_id long, key long, n_shingles long, " + ", ".join(f"{s} long" for s in sketch) + ", wide binary"
    info = stage.write(rows.mapInArrow(describe_sets(rule), schema))
    classes = stage.write(
        info.filter("n_shingles > 0")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), *[F.first(s).alias(s) for s in [*sketch, "wide"]])
    )
    signed = rows.select("key", "text").mapInArrow(_sign(rule), "signature long, key long")
    groups = group_similar(stage, signed, rows, classes, rule, lambda keys: classes.drop("doc_id").join(keys, "key", "left_semi"))
    return info.join(groups, info["key"] == groups["node"], "left").select(
        "doc_id",
        F.col("key").alias("text_key"),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "key")).alias("root"),
    )


def link_documents(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Group documents whose n-gram sets link, directly or through others.

    Returns one row per input row: doc_id, n_shingles (size of its set) and component_id,
    the smallest doc_id reachable by links, its own included.  A NULL, empty or blank text
    has an empty set and links with nothing, not even with another empty one.  Repeated
    rows and equal texts link with each other.  A NULL doc_id stays NULL and is never a
    component_id unless the whole component has none.  Other columns are ignored.

    It tells groups, not how many links a document has: texts already joined through another
    one are not compared, and counting links would need all pairs within a group.
    """
    rooted = _rooted(documents, rule)
    smallest = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The documents, in all their columns, with one row of each group of linked ones: that
    with the smallest doc_id (NULL last).  Texts without words stay, each row of them."""
    stage = Stage(prepare(documents.sparkSession), "ngram-keep")
    own = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key").alias("own")
    rows = stage.write(
        _rooted(documents, rule).filter("root IS NOT NULL").groupBy("root", own).agg(F.count("*").alias("copies"))
    )
    first = rows.groupBy("root").agg(F.min("own").alias("first"))
    judged = rows.join(first, "root").select("own.doc_id", "own.text_key", "copies", (F.col("own") == F.col("first")).alias("kept"))
    judged = stage.write(judged.filter("NOT kept OR copies > 1"))
    same = F.expr("d.doc_id <=> j.doc_id AND xxhash64(d.text) = j.text_key")
    gone = judged.filter("NOT kept")
    repeated = broadcast_if_small(judged.filter("kept")).alias("j")
    rest = documents.alias("d").join(broadcast_if_small(gone).alias("j"), same, "left_anti")
    once = rest.alias("d").join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.alias("d").join(repeated, same, "left_anti").unionByName(once)
