"""Product codes of vectors, with codebooks fitted over metric trees.

Vectors are cut into parts, and every part gets the number of its nearest codebook entry.  The
parts of a bounded block of vectors lie in one tree of balls each.  A tree is built middle-out:
about sqrt(n) anchors take over the points nearest to them, pairs of anchors are merged upwards
into larger balls, and the points of each anchor are split further in the same way.  Every ball
caches how many parts it holds and their sum.  A fitting round walks down the trees with a list
of entries that may still be nearest; a ball strikes out those that are farther for all of its
points, and once one entry is left it owns the ball, which adds its cached sum without looking
at any point.

All arithmetic that decides a result is on integers, so codes don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetwise.llm.tables import Stage, prepare

BLOCK = 4096  # vectors whose parts lie in one tree
LEAF = 32  # most distinct points of a ball that isn't split
LARGEST = 1 << 26  # of a component in steps, so that squared distances fit 64 bits


@dataclass
class Tree:
    """Balls over distinct points.  A ball holds the points ``low`` to ``high``; its two halves
    are the balls ``left`` and ``right``, both -1 in a leaf.  ``point_of`` gives each vector's point."""

    points: np.ndarray
    weights: np.ndarray
    point_of: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{f.name: getattr(self, f.name) for f in fields(self)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**{f.name: arrays[f.name] for f in fields(cls)})


# ---------------------------------------------------------------- middle-out balls


def _anchors(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """``members`` dealt to about sqrt(n) anchors, each of which has the points nearest to it."""
    far = np.linalg.norm(points[members] - points[members[0]], axis=1)
    order = np.argsort(-far)
    pivots, owned, distance = [members[0]], [members[order]], [far[order]]
    while len(pivots) < max(2, int(len(members) ** 0.5)):
        widest = max(range(len(pivots)), key=lambda a: distance[a][0])
        pivot = owned[widest][0]
        taken, taken_far = [], []
        for a, other in enumerate(pivots):
            apart = np.linalg.norm(points[pivot] - points[other])
            # Points nearer to their anchor than half way to the new one can't change over.
            reach = int(np.searchsorted(-distance[a], -apart / 2))
            if not reach:
                continue
            new = np.linalg.norm(points[owned[a][:reach]] - points[pivot], axis=1)
            moves = new < distance[a][:reach]
            taken.append(owned[a][:reach][moves])
            taken_far.append(new[moves])
            stays = np.append(~moves, np.ones(len(owned[a]) - reach, bool))
            owned[a], distance[a] = owned[a][stays], distance[a][stays]
        taken, taken_far = np.concatenate(taken), np.concatenate(taken_far)
        order = np.argsort(-taken_far)
        pivots.append(pivot)
        owned.append(taken[order])
        distance.append(taken_far[order])
    return owned


def _grow(points: np.ndarray, members: np.ndarray):
    """Nested pairs whose leaves are arrays of points."""
    if len(members) <= LEAF:
        return members
    groups = _anchors(points, members)
    balls = [_grow(points, group) for group in groups]
    centers = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centers)])
    sizes = np.array([len(g) for g in groups], dtype=float)
    # Merge the two balls that fit into the smallest one until a single ball is left.
    apart = np.linalg.norm(centers[:, None] - centers[None], axis=2)
    cost = (apart + radii[:, None] + radii[None]) / 2
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(np.argmin(cost)), len(groups))
        balls[a], balls[b] = (balls[a], balls[b]), None
        center = (centers[a] * sizes[a] + centers[b] * sizes[b]) / (sizes[a] + sizes[b])
        radii[a] = max(radii[a] + np.linalg.norm(center - centers[a]), radii[b] + np.linalg.norm(center - centers[b]))
        centers[a], sizes[a] = center, sizes[a] + sizes[b]
        cost[b], cost[:, b] = np.inf, np.inf
        alive = np.isfinite(cost[a])
        cost[a, alive] = (np.linalg.norm(centers[alive] - center, axis=1) + radii[alive] + radii[a]) / 2
        cost[alive, a] = cost[a, alive]
        root = a
    return balls[root]


def build_tree(parts: np.ndarray) -> Tree:
    """Tree of balls over the rows of an integer matrix; equal rows are one point."""
    points, point_of, weights = np.unique(parts, axis=0, return_inverse=True, return_counts=True)
    exact = points.astype(float)
    low, high, left, right, order = [], [], [], [], []
    # Depth first, so that the points of a ball lie side by side; a ball closes after its halves.
    todo = [(_grow(exact, np.arange(len(points))), -1, 0)]
    while todo:
        ball, parent, side = todo.pop()
        if ball is None:
            high[parent] = len(order)
            continue
        number = len(low)
        low.append(len(order))
        high.append(-1)
        left.append(-1)
        right.append(-1)
        if parent >= 0:
            (right if side else left)[parent] = number
        todo.append((None, number, 0))
        if isinstance(ball, tuple):
            todo += [(ball[1], number, 1), (ball[0], number, 0)]
        else:
            order.extend(ball.tolist())
    order = np.array(order)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    points, weights, exact = points[order], weights[order], exact[order]
    total = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points * weights[:, None], axis=0)])
    number_before = np.append(0, np.cumsum(weights))
    low, high = np.array(low), np.array(high)
    centers = np.array([exact[a:b].mean(axis=0) for a, b in zip(low, high)])
    radii = np.array([np.linalg.norm(exact[a:b] - c, axis=1).max() for a, b, c in zip(low, high, centers)])
    return Tree(
        points, weights, place[point_of.ravel()], low, high, np.array(left), np.array(right), centers, radii,
        number_before[high] - number_before[low], total[high] - total[low],
    )


# ---------------------------------------------------------------- nearest entries


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices, exactly."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def owned_balls(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Balls with the entry nearest to all of their points, then single points with theirs.

    Yields (ball numbers, entries) for each depth and last (points as -1 - number, entries).
    Together they cover every point once.  Of equally near entries the first counts."""
    _, first = np.unique(entries, axis=0, return_index=True)
    places = entries.astype(float)
    apart = np.linalg.norm(places[:, None] - places[None], axis=2)
    balls = np.zeros(1, dtype=np.int64)
    open_entries = np.zeros((1, len(entries)), dtype=bool)
    open_entries[0, first] = True  # a repeated entry is never nearer than its first copy
    points, answers = [], []
    while len(balls):
        squares = ((tree.centers[balls][:, None] - places[None]) ** 2).sum(axis=2)
        best = np.argmin(np.where(open_entries, squares, np.inf), axis=1)
        lead = squares - squares[np.arange(len(balls)), best][:, None]
        # An entry stays if it may be as near as the best one somewhere in the ball; the margin
        # is wider than any rounding.
        room = 2 * tree.radii[balls][:, None] * apart[best] * (1 + 1e-9) + 1e-9 * (squares + 1)
        open_entries &= lead <= room
        decided = open_entries.sum(axis=1) == 1
        if decided.any():
            yield balls[decided], best[decided]
        balls, open_entries = balls[~decided], open_entries[~decided]
        leaf = tree.left[balls] < 0
        for ball, candidates in zip(balls[leaf], open_entries[leaf]):
            inside = np.arange(tree.low[ball], tree.high[ball])
            choice = np.flatnonzero(candidates)
            points.append(inside)
            answers.append(choice[np.argmin(_squares(tree.points[inside], entries[choice]), axis=1)])
        balls, open_entries = balls[~leaf], open_entries[~leaf]
        balls = np.concatenate([tree.left[balls], tree.right[balls]])
        open_entries = np.concatenate([open_entries, open_entries])
    if points:
        yield -1 - np.concatenate(points), np.concatenate(answers)


def entry_totals(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each entry has and their sum."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    for where, nearest in owned_balls(tree, entries):
        if where[0] < 0:
            weights = tree.weights[-1 - where]
            np.add.at(counts, nearest, weights)
            np.add.at(sums, nearest, tree.points[-1 - where] * weights[:, None])
        else:
            np.add.at(counts, nearest, tree.counts[where])
            np.add.at(sums, nearest, tree.sums[where])
    return counts, sums


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry and squared distance of every vector's part."""
    chosen = np.empty(len(tree.points), dtype=np.int64)
    for where, nearest in owned_balls(tree, entries):
        if where[0] < 0:
            chosen[-1 - where] = nearest
        else:
            for ball, entry in zip(where, nearest):
                chosen[tree.low[ball] : tree.high[ball]] = entry
    errors = ((tree.points - entries[chosen]) ** 2).sum(axis=1)
    return chosen[tree.point_of], errors[tree.point_of]


# ---------------------------------------------------------------- over a table


@dataclass
class Codebooks:
    """The entries of every part, as integers in steps of 1 / ``scale``."""

    entries: list[np.ndarray]
    scale: int

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and place, joined by commas."""
        numbers = (str(x) for part in self.entries for x in part.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _steps(vectors, scale: int) -> np.ndarray:
    steps = np.floor(np.array(vectors, dtype=float) * scale)
    if np.abs(steps).max(initial=0) >= LARGEST:
        raise ValueError(f"a component lies beyond {LARGEST / scale}")
    return steps.astype(np.int64)


def _build_blocks(parts: int, scale: int) -> Callable:
    def block(ids: list[pa.Array], vectors: list[np.ndarray]) -> pa.RecordBatch:
        steps = _steps(np.concatenate(vectors), scale)
        trees = [build_tree(part).to_bytes() for part in np.split(steps, parts, axis=1)]
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)), pa.array([trees], pa.list_(pa.binary()))],
            names=["ids", "trees"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids.append(batch.column(0))
            vectors.append(np.array(batch.column(1).to_pylist(), dtype=float))
            held += batch.num_rows
            if held >= BLOCK:
                yield block(ids, vectors)
                ids, vectors, held = [], [], 0
        if held:
            yield block(ids, vectors)

    return run


def _sum_blocks(books: Codebooks) -> Callable:
    """Counts and sums of all blocks of a task: one row per part and entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(e), np.int64) for e in books.entries]
        sums = [np.zeros(e.shape, np.int64) for e in books.entries]
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(trees):
                    more, total = entry_totals(Tree.from_bytes(tree.as_py()), books.entries[part])
                    counts[part] += more
                    sums[part] += total
        rows = [(p, e, int(n), sums[p][e].tolist()) for p, part in enumerate(counts) for e, n in enumerate(part) if n]
        columns = list(zip(*rows)) or [[]] * 4
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["part", "entry", "n", "total"]
        )

    return run


def _code_blocks(books: Codebooks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, trees in zip(batch.column(0), batch.column(1)):
                found = [nearest_entries(Tree.from_bytes(t.as_py()), e) for t, e in zip(trees, books.entries)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(e for _, e in found))],
                    names=["vec_id", "code", "error"],
                )

    return run


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors`` (vec_id, embedding) and the codebooks behind them.

    Components are rounded down to steps of 1 / ``scale``, and vectors cut into ``parts`` equal
    parts.  The codebook of a part starts from the ``entries`` (256 at most) smallest vec_ids; each
    round replaces every entry by the mean, rounded down, of the parts nearest to it, and an entry
    without any stays.  Returns (vec_id, code, error): a byte per part and the squared distances
    of all parts to their entries.

    Vectors that are NULL or empty or hold NULL or non-finite components take no part, and neither
    do those of another length than the one with the smallest vec_id.  Repeated rows count each
    time.  A table without vectors gives no rows and empty codebooks.  ValueError if the length
    isn't a multiple of ``parts`` or a component is too large for exact distances.
    """
    stage = Stage(prepare(vectors.sparkSession), "codes")
    source = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = source.filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    id_type = source.schema["vec_id"].dataType
    result = T.StructType(
        [T.StructField("vec_id", id_type), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    )
    if not first:
        return vectors.sparkSession.createDataFrame([], result), Codebooks([], scale)
    length = len(first[0]["embedding"])
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    start = _steps([r["embedding"] for r in first if len(r["embedding"]) == length], scale)
    books = Codebooks(np.split(start, parts, axis=1), scale)

    blocks = stage.write(
        kept.filter(F.size("embedding") == length).mapInArrow(
            _build_blocks(parts, scale),
            T.StructType(
                [T.StructField("ids", T.ArrayType(id_type)), T.StructField("trees", T.ArrayType(T.BinaryType()))]
            ),
        )
    )
    for _ in range(rounds):
        sums = blocks.select("trees").mapInArrow(_sum_blocks(books), "part int, entry int, n long, total array<long>")
        width = length // parts
        # At most parts * entries rows, whatever the number of vectors.
        totals = sums.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(width)]
        )
        moved = [part.copy() for part in books.entries]
        for row in totals.collect():
            moved[row["part"]][row["entry"]] = [int(row[f"t{i}"]) // row["n"] for i in range(width)]
        books = Codebooks(moved, scale)
    return stage.write(blocks.mapInArrow(_code_blocks(books), result)), books
