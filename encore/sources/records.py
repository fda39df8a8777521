"""Records of comma-separated text whose quoted fields hold line breaks, read by
many tasks.

A line break belongs to a field when the number of quotes before it is odd
(a quote inside a field is written twice, so it changes nothing).  The quotes of
every split of a file are counted first; their running total tells how each split
begins, and from there every task finds the borders of its own records.  Records
that go on in the next split are put together apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import materialize

def _records(batches: Iterator[pa.RecordBatch], inside: set[int], headed: set[int]) -> Iterator[tuple[int, bool, bool, list[bytes]]]:
    """The records of each split in order: the split, whether they begin in it,
    whether they are complete, and the records.  ``inside``: splits that begin
    within a quoted field; ``headed``: those whose first record is left out."""
    at, state, held, begun = None, 0, [], False

    def last() -> Iterator[tuple[int, bool, bool, list[bytes]]]:
        if held:
            yield at, begun, begun and not state, [b"\n".join(held)]

    for batch in batches:
        splits, lines = batch.column("split").to_numpy(), batch.column("value")
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.append(True, splits[1:] != splits[:-1])).tolist() if len(splits) else []
        for a, b in zip(edges, [*edges[1:], len(splits)]):
            if splits[a] != at:
                yield from last()
                at, held, begun, skip = int(splits[a]), [], False, int(splits[a]) in headed
                state = int(at in inside)
            total = state + np.cumsum(quotes[a:b])
            starts = np.flatnonzero((total - quotes[a:b]) % 2 == 0)
            text, state = lines.slice(a, b - a).to_pylist(), int(total[-1] % 2)
            if not len(starts):
                held += text
                continue
            held += text[: starts[0]]
            if held:
                yield at, begun, begun, [b"\n".join(held)]
            if len(starts) == len(text):
                found = text[:-1]
            else:
                found = [b"\n".join(text[i:j]) for i, j in zip(starts.tolist(), starts[1:].tolist())]
            held, begun = text[starts[-1] :], True
            if skip and found:
                found, skip = found[1:], False
            if found:
                yield at, True, True, found
    yield from last()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the headed text files at ``path`` as ``record`` (binary),
    without the first one of each file.

    The encoding must write line feeds and quotes as ASCII does.  Of line
    breaks within a file's records nothing is changed.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    text = spark.read.option("lineSep", "\n").text(path).select("value", *place).withColumn("split", F.xxhash64("file", "start"))
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each split of the files.
    splits = materialize(
        text.groupBy("file", "start", "split").agg(F.sum(quotes).alias("quotes")).withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    )
    inside = {r.split for r in splits.where("inside").collect()}
    headed = {r.split for r in splits.where("start = 0").select("split").collect()}
    lines = text.select("split", F.col("value").cast("binary").alias("value"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, complete, found in _records(batches, inside, headed):
            if complete:
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, begins, complete, found in _records(batches, inside, headed):
            if not complete:
                yield pa.RecordBatch.from_arrays([pa.array([split]), pa.array([begins]), pa.array(found, pa.binary())], names=["split", "begins", "piece"])

    records = lines.mapInArrow(whole, "record binary")
    if not inside:
        return records
    # At most two pieces for each split.  A record is a piece that begins one and all up to the next such piece.
    pieces = materialize(lines.mapInArrow(cut, "split bigint, begins boolean, piece binary")).join(splits, "split")
    order = Window.partitionBy("file").orderBy("start", "begins")
    joined = (
        pieces.withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
        .groupBy("file", "number")
        .agg(F.array_sort(F.collect_list(F.struct("start", "begins", F.hex("piece").alias("piece")))).alias("pieces"))
        .select(F.unhex(F.array_join("pieces.piece", "0A")).alias("record"))
    )
    return records.unionByName(joined)
