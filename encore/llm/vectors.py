"""Reading vectors for exact comparisons: usable rows, small batches inside
tasks, and blocks of queries that tasks get one after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import named

# Numbers in one block of queries.
BLOCK_NUMBERS = 1 << 20
BATCH_ROWS = 2048


def usable(vectors: DataFrame, id: str, vector: str, scale: float | None = None, **more: Column) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have an id and a vector
    of finite numbers.  With ``scale`` each number x becomes ``floor(scale * x)``."""
    rows = vectors.select(named(id).cast("bigint").alias("id"), named(vector).cast("array<double>").alias("vector"), *[c.alias(name) for name, c in more.items()])
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale or 1))).cast("double"))
    return rows.withColumn("vector", whole) if scale else rows


def batches_of(batch: pa.RecordBatch, dims: int, most: int = BATCH_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Small groups of the vectors with ``dims`` numbers: their row numbers in
    the batch, and the vectors as rows of an array."""
    column = batch.column("vector")
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    starts, at = np.cumsum(sizes) - sizes, np.flatnonzero(sizes == dims)
    for rows in np.array_split(at, len(at) // most + 1):
        if len(rows):
            yield rows, flat[starts[rows][:, None] + np.arange(dims)]


def blocks_of(queries: DataFrame, block_numbers: int = BLOCK_NUMBERS) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The usable ``queries`` in blocks, one at a time: the other columns of its
    rows, and the vectors as an array.

    A block holds vectors of one dimension and about ``block_numbers`` numbers.
    """
    for dims, count in queries.groupBy(F.size("vector")).count().orderBy(F.size("vector")).collect():
        blocks = -(-count * dims // block_numbers)
        for i in range(blocks):
            block = queries.where((F.size("vector") == dims) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i)).toArrow()
            if block.num_rows:
                yield block.drop(["vector"]), block["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
