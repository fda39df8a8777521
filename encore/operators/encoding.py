"""Frequency encoding of text columns.

The encoder state is a plain table ``(column, value, n, freq)``: the share of
rows holding each value of each text column, with null counted as
'unknown'.  It is fitted by one unpivot and one grouped count, so every
column is fitted in a single pass with map-side combining; a value held by a
third of all rows costs no more than any other.  Applying it is one left
join per column against that small table, broadcast when its size is proven
small, so the encoded rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from encore.functions.columns import booleans_to_int
from encore.operators.tables import q
from encore.session import broadcast_if_small, materialize

MISSING = "unknown"
SHARE_SCHEMA = "column string, value string, n bigint, freq double"


def text_columns(df: DataFrame, exclude: Sequence[str] = ("account_id",)) -> list[str]:
    """The text columns to encode, in column order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (input row, text column): the column name and the value,
    null read as 'unknown'."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(q(c)), F.lit(MISSING)).alias("value")) for c in cols]
    )
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, value) over all text columns, in one aggregation."""
    return _long_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def fit_value_shares(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Fitted encoder state: n and freq = n / rows for every value of every
    text column (null merged into 'unknown').  Per column, n sums to the row
    count and freq to 1.

    ``rows`` is the row count of ``df`` when already known.
    """
    cols = list(cols) if cols is not None else text_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], SHARE_SCHEMA)
    counts = value_counts(df, cols)
    if rows is None:
        counts = materialize(counts)
        # Every row holds exactly one value of each column, so the counts of
        # any one column add up to the row count.
        total = counts.where(F.col("column") == F.lit(cols[0])).agg(F.sum("n")).first()[0] or 0
    else:
        total = rows
    return counts.select(
        "column",
        "value",
        "n",
        (F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("freq"),
    )


def frequent_value_shares(
    df: DataFrame,
    min_share: float = 0.001,
    cols: Sequence[str] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Value shares restricted to values held by at least ``min_share`` of
    the rows, for a compact encoder on columns with long tails."""
    shares = fit_value_shares(df, cols, rows)
    return shares.where(F.col("freq") >= F.lit(min_share))


def apply_value_shares(
    df: DataFrame,
    shares: DataFrame,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``<col>_freq`` for each text column, read from a share table.

    A null value, or a value the table does not hold, encodes as 0.0.  The
    text columns themselves are left in place.
    """
    cols = list(cols) if cols is not None else text_columns(df)
    table = broadcast_if_small(shares.select("column", "value", "freq"))
    out = df
    for i, c in enumerate(cols):
        side = table.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"_v{i}"), F.col("freq").alias(f"_f{i}")
        )
        out = out.join(side, out[q(c)] == side[f"_v{i}"], "left")
    return out.select(
        *[F.col(q(c)) for c in df.columns],
        *[F.coalesce(F.col(f"_f{i}"), F.lit(0.0)).alias(f"{c}_freq") for i, c in enumerate(cols)],
    )


def finish_encoding(
    encoded: DataFrame,
    cols: Sequence[str],
    id_col: str = "account_id",
    label: str = "label",
    training: bool = True,
) -> DataFrame:
    """Drop the encoded text columns, cast booleans to 0/1, fill numeric
    nulls (label included) with 0 and lay out id, label, features."""
    freq_cols = [f"{c}_freq" for c in cols]
    kept = [c for c in encoded.columns if c not in set(cols)]
    out = booleans_to_int(encoded.select(*[q(c) for c in kept]))
    numeric = [f.name for f in out.schema.fields if isinstance(f.dataType, NumericType)]
    out = out.fillna(0, subset=numeric) if numeric else out
    base = [c for c in out.columns if c not in (id_col, label) and c not in set(freq_cols)]
    head = [id_col] + ([label] if training and label in out.columns else [])
    return out.select(*[q(c) for c in head + base + freq_cols])


def encode_features(
    df: DataFrame,
    training: bool = True,
    id_col: str = "account_id",
    label: str = "label",
    shares: DataFrame | None = None,
) -> DataFrame:
    """Frequency-encode every text column except the id and lay the table
    out for modelling: id, label (only when ``training``), numeric columns in
    input order, then the ``_freq`` columns in the order of their text
    columns.  No value of the result is null.

    Without ``shares`` the encoder is fitted on ``df`` itself; ``df`` is then
    read twice (fit and apply), so it is materialised once first.
    """
    cols = text_columns(df, exclude=(id_col,))
    if shares is None:
        df = materialize(df)
        shares = fit_value_shares(df, cols)
    encoded = apply_value_shares(df, shares, cols)
    return finish_encoding(encoded, cols, id_col, label, training)
