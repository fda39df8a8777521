"""Typed input tables kept in the catalogue, in buckets by account.

Jobs that run again and again on the same tables join and group them by account.
Stored this way, the rows of an account lie together already, so such a run
moves none of these tables through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.sources.schemas import TABLES

KEY = "account_id"


def store_tables(tables: dict[str, DataFrame], database: str, buckets: int, location: str | None = None) -> None:
    """Writes the tables to ``database``, replacing tables of the same names.

    Those with an account are split into ``buckets`` parts by it; choose as many
    as give parts of 100 to 200 MB for the largest table.  The database is made
    at ``location``, by default in the warehouse, if it doesn't exist.
    """
    spark = next(iter(tables.values())).sparkSession
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
    for name, rows in tables.items():
        writer = rows.write.mode("overwrite").format("parquet")
        if KEY in rows.columns:
            # One file for each bucket.
            writer = rows.repartition(buckets, KEY).write.mode("overwrite").format("parquet").bucketBy(buckets, KEY).sortBy(KEY)
        writer.saveAsTable(f"`{database}`.`{name}`")


def stored_tables(spark: SparkSession, database: str, names=tuple(TABLES)) -> dict[str, DataFrame]:
    """The tables that :func:`store_tables` wrote, for the feature stages."""
    return {name: spark.table(f"`{database}`.`{name}`") for name in names}
