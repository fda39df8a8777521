"""Comma-separated text sources and sinks.

Raw tables are read as text only (no type inference) so that ids and postal
codes keep leading zeros; :func:`encore.sources.tables.ingest` then applies
the declared types.  The feature table is written as a headed folder of part
files and read back with inferred types for modelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from encore.functions.columns import null_if_token, parse_number
from encore.sources.records import read_records


def read_raw_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    multi_line: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Read a headed CSV as all-text columns.

    ``multi_line`` must be on when quoted fields contain line breaks; large
    files are still read by many tasks.  ``in_order`` keeps the rows where
    their position in the file can be told; with ``multi_line`` each file is then
    one task.  Latin-1 files need ``encoding='ISO-8859-1'``.
    """
    options = {"escape": '"', "emptyValue": ""}
    reader = spark.read.options(header=True, inferSchema=False, encoding=encoding, **options)
    if not multi_line or in_order:
        return reader.option("multiLine", multi_line).csv(path)
    names = reader.csv(path).columns
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    utf8 = encoding.upper() in ("UTF-8", "UTF8")
    text = F.make_valid_utf8(F.col("record").cast("string")) if utf8 else F.decode("record", encoding)
    text = F.regexp_replace(text, "\r$", "")
    rows = read_records(spark, path).select(text.alias("text")).where("text <> ''")
    return rows.select(F.from_csv("text", schema, options).alias("row")).select("row.*").toDF(*names)


def infer_types(df: DataFrame, cols: list[str]) -> dict[str, str]:
    """The type of each text column, from all its values: ``boolean`` if they
    are true or false, ``double`` if they are numbers (or there are none), else
    ``string``.  Missing-value tokens say nothing."""
    if not cols:
        return {}
    value = {c: null_if_token(F.col(f"`{c}`")) for c in cols}
    counts = df.agg(
        *[F.count(v) for v in value.values()],
        *[F.count(parse_number(v)) for v in value.values()],
        *[F.count_if(F.lower(v).isin("true", "false")) for v in value.values()],
    ).first()
    n = len(cols)
    return {
        c: "double" if counts[i] == counts[n + i] else "boolean" if counts[i] == counts[2 * n + i] else "string"
        for i, c in enumerate(cols)
    }


def write_features_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a table as a headed comma-separated folder of part files, no index."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_features_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV folder back, with ``schema`` or else inferred types.

    ``account_id`` is always text and keeps its spaces, case, leading zeros and
    line breaks.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is None:
        inferred = reader.option("preferDate", False).option("inferSchema", True).csv(path).schema
        schema = StructType([StructField(f.name, StringType()) if f.name == "account_id" else f for f in inferred])
    rows = reader.option("inferSchema", False).schema(schema).csv(path)
    return rows.withColumns({c: null_if_token(c, ("",)) for c in rows.columns if c == "account_id"})
