"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Anchors are linked to near ones by spanning trees.  The inner product of a
vector with an anchor differs from that with the anchor's parent in the tree by
at most the length of their edge times the length of the vector.  So scores at
the parent bound those at its children, and only vectors whose bounds reach
into the window that matters are scored.

Anchors are taken in slices of bounded size that every task receives; each
slice passes over all vectors twice, first for positives, then for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.rows import fields, tidy
from tapeline.llm.vectors import matrix, usual_length
from tapeline.session import new_work_dir

#: Anchors in one tree, and trees in one slice.
TREE, SLICE = 512, 64

#: Vectors that are compared with a tree at once.
BLOCK = 2048

#: Share of vectors in reach from which scoring all of them at once is faster.
DENSE = 0.1

#: Greatest entry on the grid, which keeps all scores exact.
GREATEST = 1 << 20

FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Tree:
    """Anchors of one tree: those with an equal number of edges to the root are a level."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    levels: list[np.ndarray]


def span(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> Tree:
    """A spanning tree with the least total length, grown from the first anchor."""
    size = len(points)
    squares = (points * points).sum(1)
    parent, depth, edge = (np.zeros(size, t) for t in (np.int64, np.int64, float))
    gap, free, at = np.full(size, np.inf), np.ones(size, bool), 0
    for _ in range(size - 1):
        free[at] = False
        new = squares + squares[at] - 2 * (points @ points[at])
        closer = free & (new < gap)
        gap[closer], parent[closer] = new[closer], at
        at = int(np.argmin(np.where(free, gap, np.inf)))
        # Rounded up, so that bounds hold in spite of rounding.
        edge[at], depth[at] = np.sqrt(gap[at]) * (1 + 1e-9), depth[parent[at]] + 1
    return Tree(ids, labels, points, parent, edge, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)])


def scores_within(tree: Tree, x: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, vector and exact score of all ``wanted`` pairs whose score lies within the anchor's window."""
    reach = np.sqrt((x * x).sum(1)) * (1 + 1e-9)
    least = np.empty(wanted.shape)
    most = np.empty(wanted.shape)
    for depth, level in enumerate(tree.levels):
        if depth:
            away, parent = tree.edge[level][:, None] * reach, tree.parent[level]
            least[level], most[level] = least[parent] - away, most[parent] + away
            near = wanted[level] & (most[level] >= low[level][:, None]) & (least[level] <= high[level][:, None])
            many = near.mean(1) > DENSE
        else:
            many = np.ones(len(level), bool)
        if many.any():
            least[level[many]] = most[level[many]] = tree.points[level[many]] @ x.T
        if not many.all():
            few = level[~many]
            row, column = np.nonzero(near[~many])
            least[few[row], column] = most[few[row], column] = np.einsum("ij,ij->i", tree.points[few[row]], x[column])
    # What wasn't scored lies outside the window with both of its bounds.
    row, column = np.nonzero(wanted & (least >= low[:, None]) & (least <= high[:, None]))
    return row, column, least[row, column]


class Best:
    """The ``k`` best vectors of each of some searches: greatest score, then smallest id."""

    def __init__(self, searches: int, k: int):
        self.score, self.id = np.full((searches, k), -np.inf), np.full((searches, k), np.iinfo(np.int64).max)

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        last, last_id = self.score[search, -1], self.id[search, -1]
        better = (score > last) | ((score == last) & (ids < last_id))
        search, score, ids = search[better], score[better], ids[better]
        if not len(search):
            return
        old = np.unique(search)
        k = self.score.shape[1]
        search, score, ids = np.concatenate([search, np.repeat(old, k)]), np.concatenate([score, self.score[old].ravel()]), np.concatenate([ids, self.id[old].ravel()])
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept = place < k
        self.score[search[kept], place[kept]], self.id[search[kept], place[kept]] = score[kept], ids[kept]


@dataclass
class Slice:
    """Some trees, and for each anchor (by tree, then place in it) its positives, if known."""

    trees: list[Tree]
    length: int
    scale: int
    positive: np.ndarray | None = None
    positive_score: np.ndarray | None = None


def on_grid(column: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors with their entries rounded down to whole parts of 1 / ``scale``."""
    good, x = matrix(column, length)
    x = np.floor(scale * x.astype(float))
    small = (np.abs(x) <= GREATEST).all(1)
    good[good] = small
    return good, x[small]


def blocks(batches: Iterator[pa.RecordBatch], length: int, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and points of the usable vectors, some at a time, by rising id."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            good, x = on_grid(part.column(2), length, scale)
            ids, labels = (part.column(i).to_numpy(zero_copy_only=False)[good] for i in (0, 1))
            order = np.argsort(ids, kind="stable")
            if len(order):
                yield ids[order], labels[order], x[order]


def search(rows: DataFrame, shared: Broadcast, k: int, least: int, most: int) -> DataFrame:
    """For each search of a slice, the best vectors of each task: ``search``, ``score``, ``id``.

    Without known positives there is one search an anchor: for vectors of its
    label.  With them there is one for each positive: for vectors of other
    labels with ``least`` to ``most`` hundredths of its score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: Slice = shared.value
        negative = part.positive is not None
        width = part.positive.shape[1] if negative else 1
        best = Best(sum(len(t.ids) for t in part.trees) * width, k)
        if negative:
            p = part.positive_score
            known = np.isfinite(p)
            p = np.where(known, p, 0).astype(np.int64)
            lows, highs = np.where(known, -((-least * p) // 100), np.inf), np.where(known, (most * p) // 100, -np.inf)
        for ids, labels, x in blocks(batches, part.length, part.scale):
            first = 0
            for tree in part.trees:
                size = len(tree.ids)
                here = slice(first * width, (first + size) * width)
                worst = best.score[here, -1].reshape(size, width)
                if negative:
                    low, high = np.maximum(lows[first : first + size], worst), highs[first : first + size]
                    open_ = low <= high
                    wanted = tree.labels[:, None] != labels
                    row, column, score = scores_within(tree, x, np.where(open_, low, np.inf).min(1), np.where(open_, high, -np.inf).max(1), wanted)
                    hit, at = np.nonzero((score[:, None] >= low[row]) & (score[:, None] <= high[row]))
                    best.add((first + row[hit]) * width + at, score[hit], ids[column[hit]])
                else:
                    same = np.flatnonzero(np.isin(labels, tree.labels))
                    wanted = (tree.labels[:, None] == labels[same]) & (tree.ids[:, None] != ids[same])
                    row, column, score = scores_within(tree, x[same], worst[:, 0], np.full(size, np.inf), wanted)
                    best.add(first + row, score, ids[same[column]])
                first += size
        at, place = np.nonzero(np.isfinite(best.score))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(best.score[at, place].astype(np.int64)), pa.array(best.id[at, place])], ["search", "score", "id"])

    found = rows.mapInArrow(tidy(run), fields("search long, score long, id long"))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def grow_trees(anchors: DataFrame, length: int, scale: int) -> DataFrame:
    """Trees of near anchors, as one row of packed arrays for each.

    Anchors are put in order of their label and of the signs of their first
    entries, so that a tree's anchors tend to share both.
    """

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, x = on_grid(batch.column(2), length, scale)
            key = (x[:, :32] > 0) @ (1 << np.arange(min(length, 32), dtype=np.int64))[::-1]
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(key), pa.array([p.tobytes() for p in x], pa.binary())], ["id", "label", "near", "point"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def packed(rows: pa.Table) -> pa.RecordBatch:
            points = np.frombuffer(b"".join(rows["point"].to_pylist())).reshape(-1, length)
            tree = span(rows["id"].to_numpy(), rows["label"].to_numpy(), points)
            depth = np.zeros(len(points), np.int64)
            for d, level in enumerate(tree.levels):
                depth[level] = d
            return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (tree.ids, tree.labels, points, tree.parent, tree.edge, depth)], PACKED)

        for batch in batches:
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            while len(rows) >= TREE:
                yield packed(rows.slice(0, TREE))
                rows = rows.slice(TREE)
            waiting = rows.to_batches()
        rest = pa.Table.from_batches(waiting) if waiting else None
        if rest:
            yield packed(rest)

    found = anchors.mapInArrow(tidy(signs), fields("id long, label long, near long, point binary"))
    parts = max(1, anchors.count() // (TREE * SLICE))
    spread = found.repartitionByRange(parts, "label", "near", "id").sortWithinPartitions("label", "near", "id")
    return spread.mapInArrow(tidy(trees), fields(", ".join(f"{name} binary" for name in PACKED)))


PACKED = ["ids", "labels", "points", "parent", "edge", "depth"]


def unpacked(row, length: int) -> Tree:
    """A tree from its packed arrays."""
    ids, labels, parent, depth = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "parent", "depth"))
    points, edge = np.frombuffer(row["points"]).reshape(-1, length), np.frombuffer(row["edge"])
    return Tree(ids, labels, points, parent, edge, [np.flatnonzero(depth == d) for d in range(depth.max() + 1)])


def mine(
    vectors: DataFrame, is_anchor: Column, doc_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor (rows where ``is_anchor`` holds), for each of its positives.

    Scores are inner products of vectors whose entries are rounded down to
    whole parts of 1 / ``scale``, so they are whole numbers and ties are the
    same everywhere.  An anchor's positives are the ``positives`` rows of its
    label with the highest scores, ties by smaller id.  Of the rows of other
    labels whose score is ``least`` to ``most`` hundredths of a positive's, the
    ``negatives`` highest are returned with their ``rank``.

    Rows take no part if their id or label is null, or their vector is null,
    holds a null, a number that isn't finite or one beyond 2**20 parts, or has
    another length than most.  Labels are whole numbers.  Ids should be unique:
    a repeated row counts each time, but never as a positive of its own id.  An
    anchor without positives, or without rows in the window, has no result.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard-negatives")
    used = (vectors[c].isNotNull() for c in (doc_id, label, vector))
    length = usual_length(vectors, vector)
    for known in used:
        vectors = vectors.where(known)
    columns = [vectors[doc_id].cast("long").alias("id"), vectors[label].cast("long").alias("label"), vectors[vector].alias("vector")]
    rows = vectors.select(*columns)
    grow_trees(vectors.where(is_anchor).select(*columns), length, scale).write.parquet(f"{folder}/trees")
    waiting: list[Tree] = []
    results = []

    def finish() -> None:
        part = Slice(list(waiting), length, scale)
        waiting.clear()
        anchors = np.concatenate([t.ids for t in part.trees])
        shared = spark.sparkContext.broadcast(part)
        # At most ``positives`` rows for each anchor of the slice.
        near = search(rows, shared, positives, least, most).toArrow()
        shared.destroy()
        at, place = near["search"].to_numpy(), near["rank"].to_numpy() - 1
        part.positive, part.positive_score = np.zeros((len(anchors), positives), np.int64), np.full((len(anchors), positives), np.nan)
        part.positive[at, place], part.positive_score[at, place] = near["id"].to_numpy(), near["score"].to_numpy()
        shared = spark.sparkContext.broadcast(part)

        def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: Slice = shared.value
            for batch in batches:
                anchor, place = np.divmod(batch.column("search").to_numpy(), known.positive.shape[1])
                ids = np.concatenate([t.ids for t in known.trees])
                new = [pa.array(ids[anchor]), pa.array(known.positive[anchor, place]), batch.column("rank"), batch.column("id"), pa.array(known.positive_score[anchor, place].astype(np.int64)), batch.column("score")]
                yield pa.RecordBatch.from_arrays(new, [f.split()[0] for f in FOUND.split(", ")])

        results.append(f"{folder}/found-{len(results)}")
        search(rows, shared, negatives, least, most).mapInArrow(tidy(named), fields(FOUND)).write.parquet(results[-1])
        shared.destroy()

    for row in spark.read.schema(", ".join(f"{name} binary" for name in PACKED)).parquet(f"{folder}/trees").toLocalIterator():
        waiting.append(unpacked(row, length))
        if len(waiting) == SLICE:
            finish()
    if waiting:
        finish()
    return spark.read.schema(FOUND).parquet(*results) if results else spark.createDataFrame([], FOUND)
