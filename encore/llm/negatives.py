"""Mining hard negatives: rows of another label that score almost as high with
an anchor as its best rows of the same label.

Anchors are joined by a minimum spanning tree.  With a candidate x, the scores
of two joined anchors differ by the length of their edge times the norm of x at
most, so the score at the parent bounds the one at the child.  Only candidates
whose bounds meet the window that an anchor searches are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.batches import named
from encore.llm.vectors import batches_of, blocks_of, usable
from encore.session import broadcast_if_small, materialize

# Anchors in one tree.
TREE_ANCHORS = 1024
_SLACK = 1 + 1e-9


def _spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parent of each vector in a minimum spanning tree (-1 for the root),
    the length of the edge to it, and its depth."""
    n = len(vectors)
    norms = (vectors**2).sum(axis=1)
    parent, depth = np.full(n, -1), np.zeros(n, int)
    nearest, length = np.full(n, -1), np.full(n, np.inf)
    outside, at = np.ones(n, bool), int(norms.argmin())
    for _ in range(n):
        outside[at] = False
        parent[at] = nearest[at]
        depth[at] = depth[nearest[at]] + 1 if nearest[at] >= 0 else 0
        apart = np.maximum(norms + norms[at] - 2 * vectors @ vectors[at], 0)
        closer = outside & (apart < length)
        nearest[closer], length[closer] = at, apart[closer]
        at = int(np.where(outside, length, np.inf).argmin())
    edges = vectors - vectors[np.maximum(parent, 0)]
    return parent, np.sqrt((edges**2).sum(axis=1)), depth


class AnchorTree:
    """Anchors and what bounds their scores."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        parent, length, depth = _spanning_tree(vectors)
        self.levels = [(at, parent[at], length[at]) for at in (np.flatnonzero(depth == d) for d in range(depth.max() + 1))]

    def scores(self, candidates: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Inner products by anchor and candidate where ``allowed`` holds and
        they lie from the anchor's ``least`` to its ``most``; others are NaN."""
        norms = np.sqrt((candidates**2).sum(axis=1)) * _SLACK
        shape = (len(self.vectors), len(candidates))
        low, high, exact = np.empty(shape), np.empty(shape), np.full(shape, np.nan)
        for level, (at, parent, length) in enumerate(self.levels):
            if level:
                reach = length[:, None] * norms
                a, b = low[parent] - reach, high[parent] + reach
                near = np.flatnonzero((allowed[at] & (b >= least[at][:, None]) & (a <= most[at][:, None])).any(axis=0))
            else:
                a, b, near = np.empty((len(at), shape[1])), np.empty((len(at), shape[1])), np.arange(shape[1])
            score = self.vectors[at] @ candidates[near].T
            a[:, near] = b[:, near] = score
            low[at], high[at] = a, b
            inside = allowed[np.ix_(at, near)] & (score >= least[at][:, None]) & (score <= most[at][:, None])
            exact[np.ix_(at, near)] = np.where(inside, score, np.nan)
        return exact


class _Best:
    """The k highest scores of each row so far, ties to the smaller id.  New
    ones wait until there are enough of them to be worth sorting."""

    def __init__(self, rows: int, k: int):
        self.k, self.least = k, np.full(rows, -np.inf)
        self.row, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, row: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        self.waiting.append((row, id, score))
        if sum(len(w[0]) for w in self.waiting) > len(self.row):
            self.sort()

    def sort(self) -> None:
        row, id, score = (np.concatenate(c) for c in zip((self.row, self.id, self.score), *self.waiting))
        order = np.lexsort((id, -score, row))
        place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
        order = order[place < self.k]
        self.row, self.id, self.score, self.waiting = row[order], id[order], score[order], []
        last = np.arange(self.k - 1, len(order))
        last = last[self.row[last] == self.row[last - self.k + 1]]
        self.least[self.row[last]] = self.score[last]


class AnchorBlock:
    """Anchors of one dimension; after the first search also the scores of their
    positives (by anchor, NaN where there are fewer)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels, self.dims = ids[order], labels[order], vectors.shape[1]
        self.parts = [(a, AnchorTree(vectors[order[a : a + TREE_ANCHORS]])) for a in range(0, len(order), TREE_ANCHORS)]
        self.windows: tuple[np.ndarray, np.ndarray] | None = None

    def _search(self, batches: Iterator[pa.RecordBatch], best: _Best, look) -> _Best:
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            for rows, vectors in batches_of(batch, self.dims, 1024):
                for first, tree in self.parts:
                    own = slice(first, first + len(tree.vectors))
                    look(own, tree, ids[rows], labels[rows], vectors, best)
        best.sort()
        return best

    def positives(self, batches: Iterator[pa.RecordBatch], k: int) -> _Best:
        """The k best rows of the same label for each anchor."""

        def look(own, tree, ids, labels, vectors, best):
            allowed = (self.labels[own][:, None] == labels) & (self.ids[own][:, None] != ids)
            score = tree.scores(vectors, allowed, best.least[own], np.full(len(tree.vectors), np.inf))
            row, col = np.nonzero(~np.isnan(score))
            best.add(row + own.start, ids[col], score[row, col])

        return self._search(batches, _Best(len(self.ids), k), look)

    def negatives(self, batches: Iterator[pa.RecordBatch], k: int) -> _Best:
        """The k best rows of other labels in the window of each positive; a
        result's row is that of the window."""
        low, high = self.windows
        width = low.shape[1]

        def look(own, tree, ids, labels, vectors, best):
            a, b = low[own], high[own]
            score = tree.scores(vectors, self.labels[own][:, None] != labels, a.min(axis=1), b.max(axis=1))
            row, col = np.nonzero(~np.isnan(score))
            value, row = score[row, col], row + own.start
            for j in range(width):
                fits = (value >= low[row, j]) & (value <= high[row, j]) & (value >= best.least[row * width + j])
                best.add(row[fits] * width + j, ids[col[fits]], value[fits])

        return self._search(batches, _Best(len(self.ids) * width, k), look)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: float | None = None,
) -> DataFrame:
    """For each of ``anchors`` and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels whose score lies from
    ``least`` to ``most`` percent of the positive's.

    Scores are inner products with the anchor, ties go to the smaller id, and
    an anchor is no match of its own id.  Columns: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  A positive without such rows, one with a negative
    score too, gives no row.  ``scale``: numbers count as ``floor(scale * x)``;
    scores are then whole, exact up to 2 ** 53.  Rows without an id or label, and
    vectors that are null or empty or hold null or non-finite numbers, take no
    part; vectors are compared with those of their own dimension only.
    """
    session = vectors.sparkSession
    # Labels of any type become numbers that differ when the labels do.
    labels = vectors.select(named(label).alias("kind")).unionByName(anchors.select(named(label).alias("kind"))).where("kind is not null").distinct()
    kinds = broadcast_if_small(materialize(labels.withColumn("label", F.monotonically_increasing_id())))

    def ready(rows: DataFrame) -> DataFrame:
        return materialize(usable(rows, id, vector, scale, kind=named(label)).join(kinds, "kind").drop("kind"))

    candidates, asked = ready(vectors), ready(anchors)
    found = []
    kind = "bigint" if scale else "double"
    for rows, own in blocks_of(asked):
        block = AnchorBlock(rows["id"].to_numpy(), rows["label"].to_numpy(), own)
        same = _ranked(candidates, block, "positives", positives)
        # At most ``positives`` rows for each anchor of the block.
        near = same.select("row", "rank", "id", "score").toArrow()
        row, place, score = near["row"].to_numpy(), near["rank"].to_numpy() - 1, near["score"].to_numpy()
        low, high = (np.full((len(block.ids), positives), x) for x in (np.inf, -np.inf))
        low[row, place], high[row, place] = least * score / 100, most * score / 100
        block.windows = low, high
        other = _ranked(candidates, block, "negatives", negatives)
        pairs = session.createDataFrame(pa.table({"row": row * positives + place, "anchor_id": block.ids[row], "positive_id": near["id"], "positive_score": score}))
        found.append(materialize(other.join(F.broadcast(pairs), "row").select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("positive_score").cast(kind).alias("positive_score"), F.col("score").cast(kind).alias("negative_score"))))
    result = session.createDataFrame([], f"anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score {kind}, negative_score {kind}")
    for part in found:
        result = result.unionByName(part)
    return result


def _ranked(candidates: DataFrame, block: AnchorBlock, search: str, k: int) -> DataFrame:
    """The k best of what ``search`` finds for each row of the block."""
    shared = candidates.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = getattr(shared.value, search)(batches, k)
        yield pa.RecordBatch.from_arrays([pa.array(best.row), pa.array(best.id), pa.array(best.score)], names=["row", "id", "score"])

    best = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    found = materialize(candidates.mapInArrow(run, "row bigint, id bigint, score double").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    shared.destroy()
    return found
