"""Exact search for the highest inner products.

Vectors are summarised in segments at several resolutions.  With the segment
means and deviations of two vectors, Cauchy-Schwarz bounds their distance from
below; candidates whose bound cannot reach a query's k-th best so far drop
out, coarse segments first, and only the survivors are compared exactly.
Queries come in blocks of a fixed size: each is broadcast, its matches are
written, and its memory is freed before the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.vectors import batches_of, blocks_of, usable
from encore.session import materialize


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled by the root of the
    segment's length, so that their inner product is never below that of the
    vectors (and the squared distance of the summaries never above)."""
    out = []
    for part in np.array_split(vectors, segments, axis=1):
        scale = np.sqrt(part.shape[1])
        out += [part.mean(axis=1) * scale, part.std(axis=1) * scale]
    return np.stack(out, 1)


class QueryBlock:
    """Queries of one dimension and what is known of their best matches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        dims = vectors.shape[1]
        self.levels = [s for s in (4, 16) if 2 * s < dims]
        self.summaries = [_summary(vectors, s) for s in self.levels]
        self.norms = (vectors**2).sum(axis=1)

    def search(self, batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's k best among the candidates."""
        n = len(self.ids)
        best_id, best = np.full((n, self.k), np.iinfo(np.int64).max), np.full((n, self.k), -np.inf)
        for ids, vectors in batches:
            queries, candidates = self._survivors(vectors, best[:, -1])
            if not len(queries):
                continue
            score = self.vectors[queries] @ vectors[candidates].T
            score[self.ids[queries][:, None] == ids[candidates]] = -np.inf
            cut = best[queries, -1]
            if len(candidates) > self.k and np.isneginf(cut).any():
                cut = np.maximum(cut, np.partition(score, -self.k, axis=1)[:, -self.k])
            row, col = np.nonzero((score >= cut[:, None]) & (score > -np.inf))
            # What the queries had and what is new, best first, k for each.
            row = np.concatenate([np.repeat(np.arange(len(queries)), self.k), row])
            value = np.concatenate([best[queries].ravel(), score[row[len(queries) * self.k :], col]])
            match = np.concatenate([best_id[queries].ravel(), ids[candidates][col]])
            order = np.lexsort((match, -value, row))
            first = np.searchsorted(row[order], np.arange(len(queries)))
            order = order[first[:, None] + np.arange(self.k)]
            best[queries], best_id[queries] = value[order], match[order]
        return best_id, best

    def _survivors(self, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries and candidates of which some pair may still reach the
        query's k-th best: |q - c|^2 is at most |q|^2 + |c|^2 - 2 * least."""
        norms = (vectors**2).sum(axis=1)
        rows, cols = np.arange(len(self.ids)), np.arange(len(vectors))
        for segments, mine in zip(self.levels, self.summaries):
            if not len(rows):
                break
            mine, theirs = mine[rows], _summary(vectors[cols], segments)
            # The squared distance of the summaries, with room for rounding.
            size = self.norms[rows][:, None] + norms[cols]
            bound = (mine**2).sum(axis=1)[:, None] + (theirs**2).sum(axis=1) - 2 * mine @ theirs.T
            alive = bound <= (1 + 1e-9) * size - 2 * least[rows][:, None] + 1e-6
            rows, cols = rows[alive.any(axis=1)], cols[alive.any(axis=0)]
        return rows, cols


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, *, id: str = "vec_id", vector: str = "embedding", scale: float | None = None) -> DataFrame:
    """For each row of ``queries`` its ``k`` highest inner products with the
    rows of ``vectors`` with another id: ``query_id``, ``rank`` (from 1),
    the match's ``id`` and ``score``, ties to the smaller id.

    ``scale``: components count as ``floor(scale * x)``; scores are then whole
    numbers, exact up to 2 ** 53.  Rows without an id and vectors that are null
    or empty or hold null or non-finite numbers take no part; vectors are
    compared with those of their own dimension only.  With fewer than ``k``
    candidates all are returned.
    """
    session = vectors.sparkSession
    candidates, asked = materialize(usable(vectors, id, vector, scale)), materialize(usable(queries, id, vector, scale))
    found = []
    for block, own in blocks_of(asked):
        shared = session.sparkContext.broadcast(QueryBlock(block["id"].to_numpy(), own, k))
        found.append(materialize(_search(candidates, shared)))
        shared.destroy()
    if not found:
        found = [session.createDataFrame([], "query_id bigint, id bigint, score double")]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), F.col("score").cast("bigint" if scale else "double").alias("score"))


def _search(candidates: DataFrame, shared) -> DataFrame:
    """The best matches of one block of queries in each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        dims = block.vectors.shape[1]
        ids, scores = block.search((batch.column("id").to_numpy()[i], v) for batch in batches for i, v in batches_of(batch, dims))
        real = scores > -np.inf
        query = np.broadcast_to(block.ids[:, None], ids.shape)
        yield pa.RecordBatch.from_arrays([pa.array(query[real]), pa.array(ids[real]), pa.array(scores[real])], names=["query_id", "id", "score"])

    return candidates.mapInArrow(run, "query_id bigint, id bigint, score double")
