"""Dealing rows into shards in a reproducible random order.

Rows get global numbers from their content, a Feistel network permutes the
numbers, and the permuted number gives the shard and the slot.  Values that
fall outside the range walk on along their cycle.  All of it is column
arithmetic: whoever knows a row's number can compute its place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.batches import numbered_columns
from encore.session import materialize

ROUNDS = 6
# Copies of one row that are written out together.
_COPIES = 100_000


def _sides(count: int) -> tuple[int, int]:
    """Sides of a rectangle of at least ``count`` cells with few to spare."""
    root = math.isqrt(max(count - 1, 0)) + 1
    return min(((a, max(1, -(-count // a))) for a in range(root, root + 64)), key=lambda s: s[0] * s[1])


def permuted(number: Column, count: int, seed: int = 0) -> Column:
    """A random permutation of the whole numbers from 0 to ``count - 1``."""
    a, b = _sides(count)

    def turned(p: Column, i: Column) -> Column:
        """One round: each side moves by a hash of the other, in turn."""
        by = lambda other, side: F.pmod(F.xxhash64(other, i, F.lit(seed)), F.lit(side))
        left = F.pmod(p["left"] + by(p["right"], a), F.lit(a))
        right = F.pmod(p["right"] + by(p["left"], b), F.lit(b))
        odd = i % 2 == 1
        return F.struct(F.when(odd, left).otherwise(p["left"]).alias("left"), F.when(odd, p["right"]).otherwise(right).alias("right"))

    def network(x: Column) -> Column:
        start = F.struct((x % a).alias("left"), F.call_function("div", x, F.lit(a)).alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned, lambda p: p["right"] * a + p["left"])

    first, spare = network(number.cast("bigint")), a * b - count
    if not spare:
        return first
    # A cycle meets each spare cell once, so this many further steps lead back.
    # Only the few numbers outside the range take them.
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(spare)), first, lambda x, _: F.when(x < count, x).otherwise(network(x)))
    return F.when(first < count, first).otherwise(walk)


def numbered(rows: DataFrame, number: str = "row_number") -> DataFrame:
    """``rows`` with a global number from 0 without gaps, which depends on the
    rows' contents only, not on their order or partitions.

    Equal rows are counted before they are moved.  About as many buckets as
    rows in a bucket keep both the sorting and the table of bucket offsets small.
    """
    columns = rows.columns
    counted = materialize(rows.groupBy(*columns).agg(F.count("*").alias("_copies")))
    total = counted.agg(F.coalesce(F.sum("_copies"), F.lit(0))).first()[0]
    bucket = F.pmod(F.xxhash64(*columns), F.lit(math.isqrt(total) + 1))
    counted = counted.withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_size")).select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_first", F.coalesce(F.sum("_copies").over(inside), F.lit(0))).join(offsets, "_bucket")
    blocks = placed.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(_COPIES).cast("bigint"))))
    copy = F.explode(F.sequence(F.col("_block"), F.least(F.col("_block") + _COPIES, F.col("_copies")) - 1))
    return blocks.withColumn("_copy", copy).select(*columns, (F.col("_offset") + F.col("_first") + F.col("_copy")).alias(number))


def assign_shards(rows: DataFrame, shards: int, *, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0,
    without gaps in each shard), in random order.

    Shards differ by one row at most.  The same rows, ``shards`` and ``seed``
    give the same result.  Nulls are values like any other; of equal rows each
    gets a place of its own.  Give the columns that tell rows apart, not whole
    texts; existing columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    plain = numbered_columns(rows)
    ready = numbered(plain, "_number")
    place = permuted(F.col("_number"), rows.count(), seed)
    return ready.withColumn("_place", place).select(*plain.columns, (F.col("_place") % shards).cast("int"), F.call_function("div", "_place", F.lit(shards))).toDF(*rows.columns, "shard", "slot")
