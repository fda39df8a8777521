"""Reading texts out of Arrow batches in bounded portions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# White space that separates words: space, tab, line feed, vertical tab, form
# feed, carriage return.  ``bytes.split()`` splits on exactly these.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def named(column: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + column.replace("`", "``") + "`")


def numbered_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns renamed to ``c0``, ``c1``, ..., so that no name
    clashes with one that an operator adds."""
    return rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``mapInArrow`` for columns of any name; Spark's own takes no dots."""
    names = rows.columns
    return numbered_columns(rows).mapInArrow(lambda batches: run(pa.RecordBatch.from_arrays(b.columns, names=names) for b in batches), schema)


def texts(batch: pa.RecordBatch | pa.Table, column: str | int) -> list[bytes]:
    """The texts of the column with that name or place as UTF-8; null counts
    as empty."""
    values = batch.column(column)
    large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    return [t or b"" for t in values.cast(pa.large_binary() if large else pa.binary()).to_pylist()]


def portions(items: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``most`` bytes together; a
    longer text makes a range of its own."""
    first = size = 0
    for i, t in enumerate(items):
        if i > first and size + len(t) > most:
            yield first, i
            first, size = i, 0
        size += len(t)
    if first < len(items):
        yield first, len(items)


def words(items: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each followed by one space, as one byte array;
    the start of every word in it (and the array's length); and the number of
    the first word of every text (and the number of words)."""
    flat = np.frombuffer(b"\n".join(items) + b"\n", np.uint8)
    space = _SPACE[flat]
    begins = ~space
    begins[1:] &= space[:-1]
    lengths = np.fromiter(map(len, items), np.int64, len(items)) + 1
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    begun = np.concatenate([[0], np.cumsum(begins)])
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    packed = np.where(space, np.uint8(32), flat)[keep]
    starts = np.flatnonzero(begins[keep])
    return packed, np.append(starts, len(packed)), begun[firsts]


def mixed(h: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``words``."""
    lengths = np.diff(starts)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)), 0x9E3779B97F4A7C15, np.uint64))
    out = [np.zeros(0, np.uint64)]
    for a in range(0, len(lengths), 50_000):  # small blocks: each byte takes several numbers
        size, begin = lengths[a : a + 50_000], starts[:-1][a : a + 50_000]
        place = np.arange(begin[0], begin[-1] + size[-1]) - np.repeat(begin, size)
        out.append(np.add.reduceat((packed[begin[0] : begin[-1] + size[-1]] + np.uint64(1)) * powers[place], begin - begin[0]))
    return mixed(np.concatenate(out))
