"""Approximate nearest neighbours by inner product over a neighbour graph.

The graph is built by NN-descent: neighbours of a row tend to be neighbours of each other, so
each pass joins every row's current neighbours (in both directions) with their vectors,
compares them with each other and keeps each row's best, until hardly any list changes.  A
query walks the graph greedily from its starting rows, and its finds are ranked by exact
double-precision products.

Equal vectors are one node of the graph, so any number of copies costs no more than one row.
While the graph is built, vectors travel as 8-bit codes with one scale each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.llm.tables import Stage, prepare

BLOCK = 128  # rows compared with each other to start the graph
ORDERS = 4  # different orders in which such blocks are cut
PROPOSALS = "node long, ids array<long>, scores array<float>"


def _codes(vectors: np.ndarray) -> list[bytes]:
    scale = np.maximum(np.abs(vectors).max(axis=1), 1e-30).astype(np.float32) / 127
    cells = np.rint(vectors / scale[:, None]).astype(np.int8)
    return [s.tobytes() + c.tobytes() for s, c in zip(scale, cells)]


def _decoded(column: pa.Array) -> np.ndarray:
    raw = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)
    return np.ascontiguousarray(raw[:, 4:]).view(np.int8) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = np.array(batch.column(1).to_pylist(), dtype=np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_codes(vectors))], names=["node", "code"])


def _best(ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, k: int) -> list[tuple]:
    """For each row its best other rows that beat its floor."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    out = []
    if len(ids) > k:
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    else:
        top = np.broadcast_to(np.arange(len(ids)), scores.shape)
    values = np.take_along_axis(scores, top, axis=1)
    keep = values > floors[:, None]
    for i in np.flatnonzero(keep.any(axis=1)):
        out.append((ids[i], ids[top[i][keep[i]]], values[i][keep[i]]))
    return out


def _rows(found: list[tuple]) -> pa.RecordBatch:
    nodes, ids, scores = zip(*found) if found else ((), (), ())
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    flat = np.concatenate(ids) if found else np.empty(0, np.int64)
    values = np.concatenate(scores).astype(np.float32) if found else np.empty(0, np.float32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(nodes, pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int64())),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.float32())),
        ],
        names=["node", "ids", "scores"],
    )


def _start(k: int):
    """Compare each run of BLOCK rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, found = batch.column(0).to_numpy(), _decoded(batch.column(1)) if batch.num_rows else None, []
            for at in range(0, len(ids), BLOCK):
                part = slice(at, at + BLOCK)
                found += _best(ids[part], vectors[part], np.full(len(ids[part]), -np.inf), k)
            yield _rows(found)

    return run


def _join_neighbours(k: int):
    """Rows arrive grouped by ``of``: compare the members of each group with each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group of a batch may go on in the next
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), _decoded(batch.column(2)), batch.column(3).to_numpy()]
            if held is not None:
                new = [np.concatenate(pair) for pair in zip(held, new)]
            cuts = np.flatnonzero(np.diff(new[0])) + 1
            found = []
            for lo, hi in zip([0, *cuts[:-1]], cuts):
                found += _best(new[1][lo:hi], new[2][lo:hi], new[3][lo:hi], k)
            held = [c[cuts[-1] if len(cuts) else 0 :] for c in new]
            yield _rows(found)
        if held is not None:
            yield _rows(_best(held[1], held[2], held[3], k))

    return run


def _merge(k: int):
    """Best k distinct neighbours of each node from all lists proposed for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for node, ids, scores in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                ids, scores = ids.values.to_numpy(), scores.values.to_numpy()
                ids, first = np.unique(ids, return_index=True)
                order = np.argsort(-scores[first], kind="stable")[:k]
                found.append((node, ids[order], scores[first][order]))
            yield _rows(found)

    return run


def _gathered(lists: DataFrame, k: int) -> DataFrame:
    together = lists.groupBy("node").agg(
        F.flatten(F.collect_list("ids")).alias("ids"), F.flatten(F.collect_list("scores")).alias("scores")
    )
    return together.mapInArrow(_merge(k), PROPOSALS)


def build_graph(stage: Stage, codes: DataFrame, k: int, settled: float = 0.02) -> DataFrame:
    """Neighbour lists (node, ids, scores), best first, of all rows of ``codes`` (node, code).

    Passes end when fewer than ``settled`` of all list entries are new."""
    starts = None
    for turn in range(ORDERS):
        planes = np.random.default_rng(turn).normal(size=(8, 4096))

        def project(batches: Iterator[pa.RecordBatch], planes: np.ndarray = planes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = _decoded(batch.column(1))
                    sides = vectors @ np.resize(planes, (8, vectors.shape[1])).T
                    place = (sides[:, :7] > 0) @ (1 << np.arange(7)) + 1 / (1 + np.exp(-sides[:, 7]))
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=["node", "code", "place"])

        ordered = codes.mapInArrow(project, "node long, code binary, place double").repartitionByRange("place", "node")
        lists = ordered.sortWithinPartitions("place", "node").select("node", "code").mapInArrow(_start(k), PROPOSALS)
        starts = lists if starts is None else starts.union(lists)
    graph = stage.write(_gathered(starts, k))
    turn = 0
    while True:
        turn += 1
        ahead = graph.select("node", F.explode("ids").alias("other"))
        # Every pass takes another sample of the rows that point to a much-wanted one.
        order = Window.partitionBy("of").orderBy(F.xxhash64("member", F.lit(turn)))
        back = (
            ahead.select(F.col("other").alias("of"), F.col("node").alias("member"))
            .withColumn("number", F.row_number().over(order))
            .filter(F.col("number") <= k)
            .select("of", "member")
        )
        members = ahead.select(F.col("node").alias("of"), F.col("other").alias("member")).union(back).distinct()
        floors = graph.select("node", F.when(F.size("scores") >= k, F.array_min("scores")).alias("floor"))
        known = codes.join(floors, "node", "left").select(
            F.col("node").alias("member"), "code", F.coalesce("floor", F.lit(float("-inf"))).cast("float").alias("floor")
        )
        proposals = (
            members.join(known, "member")
            .select("of", "member", "code", "floor")
            .repartition("of")
            .sortWithinPartitions("of")
            .mapInArrow(_join_neighbours(k), PROPOSALS)
        )
        better = stage.write(_gathered(graph.union(proposals), k))
        change = (
            better.join(graph.select("node", F.col("ids").alias("old")), "node", "left")
            .agg(F.sum(F.size(F.array_except("ids", F.coalesce("old", F.array().cast("array<long>"))))), F.sum(F.size("ids")))
            .first()
        )
        stage.drop(graph)
        graph = better
        if not change[0] or change[0] < settled * change[1]:
            return graph


def _products(codes: bool) -> Callable:
    """Inner products of two vector columns, of codes or of original vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if codes:
                a, b = _decoded(batch.column(2)), _decoded(batch.column(3))
            else:
                a, b = (np.array(batch.column(i).to_pylist(), dtype=np.float64) for i in (2, 3))
            score = np.einsum("ij,ij->i", a, b).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], names=["query", "node", "score"])

    return run


def search_graph(stage: Stage, graph: DataFrame, codes: DataFrame, queries: DataFrame, beam: int) -> DataFrame:
    """(query, node, score) of the ``beam`` best nodes met from each of ``queries`` (nodes of
    the graph), scored by codes.  Every step looks at the neighbours of all nodes in the beam
    not yet visited; the walk ends when no beam holds one."""
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    start = graph.join(queries, "node").select(F.col("node").alias("query"), F.explode(F.arrays_zip("ids", "scores")).alias("x"))
    met = start.select("query", F.col("x.ids").alias("node"), F.col("x.scores").cast("double").alias("score"), F.lit(False).alias("done"))
    beams = stage.write(met)
    own = codes.select(F.col("node").alias("query"), F.col("code").alias("query_code"))
    while True:
        open_ = beams.filter("NOT done")
        if open_.isEmpty():
            return beams.select("query", "node", "score")
        reached = open_.join(graph.select("node", "ids"), "node").select("query", F.explode("ids").alias("node")).distinct()
        fresh = reached.filter("node <> query").join(beams.select("query", "node"), ["query", "node"], "left_anti")
        scored = (
            fresh.join(codes, "node")
            .join(own, "query")
            .select("query", "node", "code", "query_code")
            .mapInArrow(_products(True), "query long, node long, score double")
        )
        together = beams.withColumn("done", F.lit(True)).union(scored.withColumn("done", F.lit(False)))
        beams = stage.write(together.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= beam).drop("r"))


def nearest_neighbours(
    vectors: DataFrame, is_query, count: int = 20, neighbours: int = 48, beam: int = 80
) -> DataFrame:
    """The ``count`` nearest other rows of every row that satisfies ``is_query``.

    ``vectors`` has vec_id and embedding (arrays of one length).  Returns query_id, rank (from
    1), vec_id and score (the double-precision inner product), ties going to the smaller
    vec_id.  Rows whose vec_id or embedding is NULL, whose embedding is all zero or holds a NULL
    or non-finite component, or whose length is not the commonest one, take no part.  Repeated
    rows with one vec_id and vector count once.
    """
    spark = prepare(vectors.sparkSession)
    stage = Stage(spark, "neighbours")
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select("vec_id", numbers.alias("v")).filter(F.col("vec_id").isNotNull() & usable)
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("v") == (size["size"] if size else 0)).withColumn("node", F.xxhash64("v"))
    ids = stage.write(rows.select("vec_id", "node", is_query.alias("is_query")).distinct())
    # One more than asked for, as a query is no neighbour of itself.
    smallest = Window.partitionBy("node").orderBy("vec_id")
    members = stage.write(ids.withColumn("r", F.row_number().over(smallest)).filter(F.col("r") <= count + 1).select("node", "vec_id"))
    nodes = stage.write(rows.join(members.groupBy("node").agg(F.min("vec_id").alias("vec_id")), ["node", "vec_id"]).select("node", "v").dropDuplicates(["node"]))
    codes = stage.write(nodes.mapInArrow(_encode, "node long, code binary"))

    graph = build_graph(stage, codes, neighbours)
    asked = ids.filter("is_query").select("vec_id", "node")
    starts = asked.select("node").distinct()
    found = search_graph(stage, graph, codes, starts, beam).select("query", "node")
    found = found.union(starts.select(F.col("node").alias("query"), "node"))
    scored = stage.write(
        found.join(nodes, "node")
        .join(nodes.select(F.col("node").alias("query"), F.col("v").alias("w")), "query")
        .select("query", "node", "v", "w")
        .mapInArrow(_products(False), "query long, node long, score double")
    )
    # Rank the rows behind the nodes once per distinct query vector, then hand them to its copies.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = scored.join(members, "node").withColumn("r", F.row_number().over(order)).filter(F.col("r") <= count + 1)
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
        .join(ranked.select("query", "vec_id", "score"), "query")
        .filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(final))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
