"""Data-quality reports over the input tables and the feature table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import clean_zip, season_start_year
from encore.operators.summaries import CATALOG_KEYS, DEFAULT_CUTOFF, before_cutoff, join_catalog, zip_dimension
from encore.operators.tables import q

KEY = "account_id"


def _check(name: str, n_frame: DataFrame) -> DataFrame:
    return n_frame.select(F.lit(name).alias("check"), F.col("n").cast("bigint").alias("n"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def join_coverage_report(tables: dict[str, DataFrame], cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """How well the inputs join, one row per check.

    Checks over distinct labelled ids use semi and anti joins on the account
    id; ticket checks are single passes over the ticket rows.
    """
    train, accounts = tables["train"], tables["accounts"]
    subs, tickets, concerts = tables["subscriptions"], tables["tickets"], tables["concerts"]
    ids = train.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    year = season_start_year("season")

    kept = tickets.where(before_cutoff(year, cutoff))
    ticket_counts = tickets.agg(
        F.count_if(F.col(KEY).isNull()).alias("tickets_without_account_id"),
        F.count_if(year.isNull()).alias("tickets_with_unknown_season_year"),
        F.count_if(~before_cutoff(year, cutoff)).alias("tickets_removed_by_cutoff"),
    )
    # One scan counts all three; each count then becomes a row.
    ticket_checks = ticket_counts.unpivot([], ticket_counts.columns, "check", "n")
    joined = join_catalog(kept.select(*CATALOG_KEYS), concerts, keep_marker=True)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in CATALOG_KEYS])
    null_matches = joined.agg(F.count_if(F.col("_catalogued") & null_key).alias("n"))

    codes = accounts.select(
        KEY,
        clean_zip("shipping_zip_code").alias("ship"),
        clean_zip("billing_zip_code").alias("bill"),
    )
    labelled_codes = codes.join(ids, KEY, "left_semi")
    dim = zip_dimension(tables["zipcodes"]).select(F.col("zip_clean").alias("bill"))
    billing_missing = (
        labelled_codes.where(F.col("bill").isNotNull()).join(dim, "bill", "left_anti").select(KEY).distinct()
    )
    codes_match = labelled_codes.where(F.col("ship") == F.col("bill")).select(KEY).distinct()
    subs_2014 = subs.where(F.substring("season", 1, 4) == F.lit(str(cutoff))).select(KEY).distinct()

    # Right sides of the semi and anti joins are reduced to distinct ids
    # first, which combines map-side, so only distinct ids are shuffled.
    account_ids = accounts.select(KEY).distinct()
    subscriber_ids = subs.select(KEY).distinct()
    ticket_ids = kept.select(KEY).distinct()
    parts = [
        _check("labelled_ids_without_account", _count(ids.join(account_ids, KEY, "left_anti"))),
        _check("labelled_ids_without_subscription", _count(ids.join(subscriber_ids, KEY, "left_anti"))),
        _check("labelled_ids_without_pre_cutoff_ticket", _count(ids.join(ticket_ids, KEY, "left_anti"))),
        ticket_checks,
        _check("ticket_concert_rows_matched_on_null_key", null_matches),
        _check("labelled_ids_billing_code_not_in_zipcodes", _count(billing_missing)),
        _check("labelled_ids_codes_match", _count(codes_match)),
        _check("labelled_ids_with_2014_subscription", _count(ids.join(subs_2014, KEY, "left_semi"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def _key_stats(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """(keys, extra_rows) of ``df`` keyed by ``key_cols``, from one grouped count."""
    per_key = df.groupBy(*[q(c) for c in key_cols]).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).cast("bigint").alias("keys"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("extra_rows"),
    )


def _whole_row_repeats(df: DataFrame) -> DataFrame:
    return _key_stats(df, list(df.columns)).select(F.col("extra_rows").alias("whole_row_repeats"))


def duplicate_keys(
    df: DataFrame,
    table: str,
    key_cols: list[str],
    whole_rows: DataFrame | None = None,
) -> DataFrame:
    """Repeated keys and whole-row repeats of one table, as one row.

    keys = distinct key values occurring more than once; extra_rows = rows
    minus distinct key values (a null key counts as one value);
    whole_row_repeats = rows minus distinct whole rows of ``whole_rows``
    (default ``df``).  Distinct counts come from grouped counts, which
    combine map-side.
    """
    keyed = _key_stats(df, key_cols).select("keys", "extra_rows", F.lit(0).cast("bigint").alias("whole_row_repeats"))
    whole = _whole_row_repeats(df if whole_rows is None else whole_rows).select(
        F.lit(0).cast("bigint").alias("keys"), F.lit(0).cast("bigint").alias("extra_rows"), "whole_row_repeats"
    )
    return keyed.unionByName(whole).agg(
        F.lit(table).alias("table"),
        F.lit(",".join(key_cols)).alias("key"),
        F.sum("keys").cast("bigint").alias("keys"),
        F.sum("extra_rows").cast("bigint").alias("extra_rows"),
        F.sum("whole_row_repeats").cast("bigint").alias("whole_row_repeats"),
    )


def duplicate_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys per input table: train and accounts by account id,
    concerts by their catalogue key, postal codes by clean code (rows without
    one left out of the key counts), subscriptions and tickets by all columns."""
    zips = tables["zipcodes"]
    zip_keyed = zips.select(clean_zip("zipcode").alias("zip_clean")).where(F.col("zip_clean").isNotNull())
    parts = [
        duplicate_keys(tables["train"], "train", [KEY]),
        duplicate_keys(tables["accounts"], "accounts", [KEY]),
        duplicate_keys(tables["subscriptions"], "subscriptions", list(tables["subscriptions"].columns)),
        duplicate_keys(tables["tickets"], "tickets", list(tables["tickets"].columns)),
        duplicate_keys(tables["concerts"], "concerts", list(CATALOG_KEYS)),
        duplicate_keys(zip_keyed, "zipcodes", ["zip_clean"], whole_rows=zips),
    ]
    return reduce(DataFrame.unionByName, parts)


def label_rate_by(features: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, positive labels and purchase rate per combination of ``cols``."""
    return features.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ).select(*cols, "rows", "positives", (F.col("positives") / F.col("rows")).alias("rate"))


def label_rate_by_history(features: DataFrame) -> DataFrame:
    """Purchase rate per combination of subscription, ticket and donation
    history flags."""
    return label_rate_by(features, ["has_subscription_history", "has_ticket_history", "has_donated"])


def label_rate_by_ticket_recency(features: DataFrame) -> DataFrame:
    """Purchase rate by the start year of the latest pre-cutoff ticket season
    (0 when the account has no ticket history), split by subscription
    history: how recent single-ticket buying relates to subscribing."""
    return label_rate_by(features, ["last_ticket_season", "has_subscription_history"])
