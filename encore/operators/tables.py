"""Table-level operators: left joins of summaries, role lookups and fills."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from encore.functions.columns import presence_flag
from encore.session import broadcast_if_small


def q(name: str) -> str:
    """Back-quoted column reference, safe for names with dots or spaces."""
    return f"`{name}`"


def attach(spine: DataFrame, other: DataFrame, key: str = "account_id") -> DataFrame:
    """Left join ``other`` to ``spine`` on ``key``.

    Every spine row survives; a key with k matches gives k rows.  A null key
    matches nothing.  Both sides are large and grow with the data, so the
    planner picks a shuffle (sort-merge) join on the key, and summaries that
    were grouped by the same key are joined without another shuffle.
    """
    return spine.join(other, on=key, how="left")


def attach_with_flag(
    spine: DataFrame, summary: DataFrame, flag: str, key: str = "account_id"
) -> DataFrame:
    """Left join a per-key summary and add ``flag`` = 1 where a row matched."""
    marked = summary.withColumn("_matched", F.lit(True))
    return attach(spine, marked, key).withColumn(flag, presence_flag("_matched")).drop("_matched")


def lookup_roles(
    df: DataFrame,
    dimension: DataFrame,
    dim_key: str,
    roles: dict[str, str],
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join one dimension several times, once per role.

    ``roles`` maps a prefix to the column of ``df`` that holds the key for
    that role, e.g. ``{"shipping_": "shipping_zip_clean"}``.  Each copy of
    the dimension gets its attributes prefixed.  The dimension is broadcast
    when its size is proven small (``bounded_by``: a frame that holds at
    least as much, such as the table the dimension is built from), so ``df`` is
    not shuffled.
    """
    attrs = [c for c in dimension.columns if c != dim_key]
    small = broadcast_if_small(dimension, bounded_by=bounded_by)
    out = df
    for prefix, key_col in roles.items():
        side = small.select(
            F.col(dim_key).alias(f"_{prefix}key"),
            *[F.col(q(a)).alias(f"{prefix}{a}") for a in attrs],
        )
        out = out.join(side, out[key_col] == side[f"_{prefix}key"], "left").drop(f"_{prefix}key")
    return out


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace nulls by 0 in the listed columns that exist; types are kept."""
    present = [c for c in cols if c in df.columns]
    return df.fillna(0, subset=present) if present else df


def fill_by_type(df: DataFrame, prefixes: Iterable[str], text_value: str = "unknown") -> DataFrame:
    """In columns whose names start with one of ``prefixes``: numeric nulls
    become 0; booleans and text become text with nulls as ``text_value``.

    Booleans are carried as text ('true' / 'false') so that a missing lookup
    is a category of its own, like any other text attribute.
    """
    prefixes = tuple(prefixes)
    exprs = []
    for f in df.schema.fields:
        c = F.col(q(f.name))
        if f.name.startswith(prefixes):
            if isinstance(f.dataType, NumericType):
                c = F.coalesce(c, F.lit(0).cast(f.dataType))
            elif isinstance(f.dataType, (StringType, BooleanType)):
                c = F.coalesce(c.cast("string"), F.lit(text_value))
        exprs.append(c.alias(f.name))
    return df.select(exprs)
