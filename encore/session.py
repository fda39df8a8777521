"""Session-level helpers: lineage cuts and size-checked broadcasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions whose values take at most this many bytes are broadcast to every
# task.  The postal table (about 30,000 rows) and the concert catalogue (a few
# hundred) stay far below it; anything larger falls back to a shuffle join.
BROADCAST_MAX_BYTES = 64 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors share.

    It is the one that the context or ``spark.checkpoint.dir`` names.  On a single
    machine it may be left out; then a folder in the warehouse serves.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(folder or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written to the shared checkpoint folder, so later reads
    survive lost executors.  With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark removes the files
    once nothing refers to them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def value_bytes(df: DataFrame) -> int:
    """About how many bytes the values of ``df`` take: the length of each as
    text and eight bytes for its slot."""
    sizes = [F.coalesce(F.octet_length(F.col("`" + c.replace("`", "``") + "`").cast("string")), F.lit(0)) for c in df.columns]
    row = reduce(Column.__add__, sizes, F.lit(8 * len(sizes)).cast("bigint"))
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def broadcast_if_small(
    df: DataFrame,
    max_bytes: int = BROADCAST_MAX_BYTES,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Mark ``df`` for broadcast when its values are measured to be small.

    ``bounded_by`` is a frame known to hold at least as much as ``df`` (for
    example the table a dimension is aggregated from), so that ``df`` is not
    computed twice.  Above the bound the frame is returned unchanged and the
    join planner chooses a shuffle join (AQE may still switch to broadcast
    at run time from measured sizes).
    """
    return F.broadcast(df) if value_bytes(df if bounded_by is None else bounded_by) <= max_bytes else df
