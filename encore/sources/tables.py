"""Typed reading of the six input tables.

``ingest`` is the single place where raw values are normalised: column names
are lower-cased with dots turned into underscores, missing-value tokens in
text columns become null, NaN in floating-point columns becomes null, and
declared columns are cast to their declared type.  Rows, row multiplicity
and column order are kept; nothing is deduplicated.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    DateType,
)

from encore.functions.columns import null_if_nan, null_if_token, parse_integer, parse_number
from encore.sources.schemas import NULL_TOKENS, TABLES, TableSpec

# Source spellings that are renamed on ingest: 'set' is an SQL keyword and
# 'long' a type name.
RENAMES = {"set": "set_no", "long": "lon"}

# Date and time layouts tried, in order, when a timestamp arrives as text.
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy",
)


def normalise_name(name: str) -> str:
    """'Account.ID' -> 'account_id'; 'set' -> 'set_no'."""
    out = name.strip().lower().replace(".", "_")
    return RENAMES.get(out, out)


def _spec(table: str | TableSpec) -> TableSpec:
    return table if isinstance(table, TableSpec) else TABLES[table]


def _convert(c: Column, source: DataType, target: str) -> Column:
    """Cast ``c`` from ``source`` to the declared ``target`` type.

    Text is parsed leniently: anything unparseable becomes null rather than
    failing the job.  Raises ``TypeError`` for conversions that make no sense
    (for example a struct declared as int).
    """
    if source.simpleString() == target:
        return c
    if isinstance(source, StringType):
        if target in ("int", "bigint"):
            whole = parse_integer(c).cast(target)
            number = parse_number(c)
            # '4.0' is an integer written as a decimal.
            return F.coalesce(whole, F.when(number == F.floor(number), number.cast(target)))
        if target == "double":
            return parse_number(c)
        if target == "boolean":
            return F.trim(c).try_cast("boolean")
        if target in ("timestamp_ntz", "timestamp"):
            parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])
            return parsed.cast(target)
        if target == "string":
            return c
    if isinstance(source, (NumericType, BooleanType)) and target in ("int", "bigint", "double", "boolean"):
        return c.try_cast(target)
    if isinstance(source, NumericType) and target == "string":
        return c.cast("string")
    if isinstance(source, (TimestampType, TimestampNTZType, DateType)) and target in (
        "timestamp_ntz",
        "timestamp",
        "string",
    ):
        return c.cast(target)
    raise TypeError(f"cannot read a {source.simpleString()} column as {target}")


def ingest(df: DataFrame, table: str | TableSpec, tokens=NULL_TOKENS) -> DataFrame:
    """Validate and type one raw table.

    * names are normalised (see :func:`normalise_name`);
    * every required column of the table must be present, else ``ValueError``;
    * text equal to a missing-value token becomes null (exact comparison);
    * declared columns are cast to their declared type, NaN becomes null;
    * undeclared columns pass through unchanged, in their original position.
    """
    spec = _spec(table)
    renamed = df.toDF(*[normalise_name(c) for c in df.columns])
    missing = [c for c in spec.required if c not in renamed.columns]
    if missing:
        raise ValueError(f"table {spec.name} lacks required columns {missing}")
    exprs = []
    for field in renamed.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = null_if_token(c, tokens)
        target = spec.types.get(field.name)
        if target is not None:
            c = _convert(c, field.dataType, target)
            if target == "double":
                c = null_if_nan(c)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = null_if_nan(c)
        exprs.append(c.alias(field.name))
    return renamed.select(exprs)


def with_file_position(raw: DataFrame, col: str = "row_id") -> DataFrame:
    """Prepend ``col``: the 1-based position of each row in its input files.

    Positions inside a split come from ``monotonically_increasing_id`` taken
    at the scan; splits are ordered by file path and start offset, and their
    row counts (one row per split, so a small table) give each split's
    offset.  For a single input file this is the file order exactly.
    """
    tagged = raw.select(
        "*",
        F.monotonically_increasing_id().alias("_pos"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
    )
    split = F.shiftright("_pos", 33)
    sizes = tagged.groupBy(split.alias("_split")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_file").alias("_file"), F.min("_start").alias("_start")
    )
    offsets = sizes.select(
        "_split",
        (F.sum("_n").over(Window.orderBy("_file", "_start", "_split")) - F.col("_n")).alias("_offset"),
    )
    within = F.col("_pos") - F.shiftleft(F.shiftright("_pos", 33), 33)
    return tagged.join(F.broadcast(offsets), split == F.col("_split")).select(
        (F.col("_offset") + within + F.lit(1)).cast("bigint").alias(col),
        *[F.col(f"`{c}`") for c in raw.columns],
    )


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a folder of tables: ``<dir>/<name>.<fmt>``."""
    return os.path.join(tables_dir, f"{name}.{fmt}")


def read_table(
    spark: SparkSession,
    path: str,
    table: str | TableSpec,
    fmt: str = "parquet",
    **csv_options,
) -> DataFrame:
    """Read one table from ``path`` and :func:`ingest` it.

    Parquet keeps its stored types; CSV is read as text (header required) and
    then parsed by the declared types, so ids and postal codes keep their
    leading zeros.  Columns that no schema declares get their type from their
    values (:func:`encore.sources.csv.infer_types`).
    """
    spec = _spec(table)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        from encore.sources.csv import infer_types, read_raw_csv

        in_order = "row_id" in spec.required
        raw = read_raw_csv(spark, path, in_order=in_order, **csv_options)
        if in_order and "row_id" not in [normalise_name(c) for c in raw.columns]:
            # The postal export has no position column: derive it from file order.
            raw = with_file_position(raw)
        raw = raw.toDF(*[normalise_name(c) for c in raw.columns])
        found = infer_types(raw, [c for c in raw.columns if c not in spec.types])
        spec = replace(spec, columns=(*spec.columns, *found.items()))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return ingest(raw, spec)


def load_tables(
    spark: SparkSession,
    tables_dir: str | None = None,
    paths: dict[str, str] | None = None,
    fmt: str = "parquet",
    names=tuple(TABLES),
    options: dict[str, dict] | None = None,
    **csv_options,
) -> dict[str, DataFrame]:
    """Read and ingest the input tables.

    Either give a folder holding ``<name>.<fmt>`` for each table, or an
    explicit ``paths`` mapping from table name to location.  ``csv_options``
    hold for every CSV file; ``options`` adds to them by table name, for
    example ``{"accounts": {"encoding": "ISO-8859-1"}}``.
    """
    out = {}
    for name in names:
        if paths and name in paths:
            path = paths[name]
        elif tables_dir is not None:
            path = table_path(tables_dir, name, fmt)
        else:
            raise ValueError(f"no location given for table {name}")
        out[name] = read_table(spark, path, name, fmt, **csv_options, **(options or {}).get(name, {}))
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a table as a folder of part files and return its location."""
    df.write.mode(mode).format(fmt).save(path)
    return path
