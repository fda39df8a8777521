"""The feature-building stages, each a DataFrame -> DataFrame step.

    train ⟕ accounts ⟕ subscription summary          account_base
      → clean postal codes, flags, fills              clean_accounts
      ⟕ postal dimension (shipping and billing)       geo_features
      ⟕ ticket summary (before the cutoff)            ticket_features
      ⟕ concert summary (before the cutoff)           concert_features
      → frequency encoding, model layout              encode_features

The labelled accounts (``train``) are the spine: every other table is
reduced to one row per account and left-joined to it, so the output has one
row per train row per matching accounts row.  All stages stay lazy; the
only materialisation is inside the encoder, which reads its input twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import presence_flag, timestamp_text
from encore.operators.encoding import encode_features
from encore.operators.summaries import (
    CONCERT_MEASURES,
    SUBSCRIPTION_MEASURES,
    DEFAULT_CUTOFF,
    TICKET_MEASURES,
    subscription_summary,
    ticket_history,
    ticket_summary,
    zip_dimension,
    zip_fields,
)
from encore.operators.tables import attach, attach_with_flag, fill_by_type, fill_zero, lookup_roles

KEY = "account_id"
RAW_LOCATION_COLUMNS = ("shipping_zip_code", "billing_zip_code", "shipping_city", "billing_city", "relationship")
STAGES = ("account_base", "clean_accounts", "geo_features", "ticket_features", "concert_features")


def account_base(train: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Labelled accounts with their account attributes and subscription
    summary.  Nothing is filled; a repeated account id multiplies rows."""
    return account_base_from(train, accounts, subscription_summary(subscriptions, KEY))


def account_base_from(train: DataFrame, accounts: DataFrame, subscription_totals: DataFrame) -> DataFrame:
    """:func:`account_base` with an already computed subscription summary."""
    spine = attach(train, accounts, KEY)
    return attach(spine, subscription_totals.select(KEY, *SUBSCRIPTION_MEASURES), KEY)


def _history_fills(df: DataFrame) -> DataFrame:
    """Subscription and donation flags, then their fills.

    ``has_subscription_history`` reads the unfilled seat total, which is 0
    rather than null for an account whose seat counts are all missing.
    ``last_season`` and ``first_donated`` become text with '0' for missing,
    so they are encoded as categories, not used as numbers.
    """
    out = df.withColumns(
        {
            "has_subscription_history": presence_flag("total_seats"),
            "has_donated": presence_flag("first_donated"),
        }
    )
    out = fill_zero(out, ("total_seats", "num_seasons"))
    return out.withColumns(
        {
            "last_season": F.coalesce(F.col("last_season"), F.lit("0")),
            "first_donated": F.coalesce(timestamp_text("first_donated"), F.lit("0")),
        }
    )


def clean_accounts(base: DataFrame) -> DataFrame:
    """Clean postal codes with presence and match flags, subscription and
    donation flags and fills; raw codes, cities and relationship dropped."""
    with_zip = base.select("*", *zip_fields("shipping_zip_code", "billing_zip_code"))
    flagged = _history_fills(with_zip.drop(*RAW_LOCATION_COLUMNS))
    order = [c for c in base.columns if c not in RAW_LOCATION_COLUMNS] + [
        "shipping_zip_clean",
        "billing_zip_clean",
        "primary_zip",
        "has_shipping_zip",
        "has_billing_zip",
        "shipping_matches_billing",
        "has_subscription_history",
        "has_donated",
    ]
    return flagged.select(*order)


def clean_accounts_basic(base: DataFrame) -> DataFrame:
    """The exploration variant of the cleaning: location columns dropped
    without deriving postal fields, history flags and fills as usual."""
    out = _history_fills(base.drop(*RAW_LOCATION_COLUMNS))
    return out


def geo_features(cleaned: DataFrame, zipcodes: DataFrame) -> DataFrame:
    """Postal attributes for the shipping and the billing code.

    The dimension holds the first row of each clean code.  It is joined
    twice with prefixed attributes; ``has_*_zip_info`` tests the joined
    ``zipcodetype``.  Then every ``shipping_*`` and ``billing_*`` column has
    numeric nulls set to 0 and text (and boolean) nulls set to 'unknown'.
    """
    dim = zip_dimension(zipcodes)
    joined = lookup_roles(
        cleaned,
        dim,
        "zip_clean",
        {"shipping_": "shipping_zip_clean", "billing_": "billing_zip_clean"},
        bounded_by=zipcodes,
    )
    flagged = joined.withColumns(
        {
            "has_shipping_zip_info": presence_flag("shipping_zipcodetype"),
            "has_billing_zip_info": presence_flag("billing_zipcodetype"),
        }
    )
    return fill_by_type(flagged, ("shipping_", "billing_"))


def ticket_features(df: DataFrame, tickets: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Ticket-history measures before the cutoff and ``has_ticket_history``;
    unknown measures become 0."""
    joined = attach_with_flag(df, ticket_summary(tickets, cutoff, KEY), "has_ticket_history", KEY)
    return fill_zero(joined, TICKET_MEASURES)


def assembled_from_summaries(
    train: DataFrame,
    accounts: DataFrame,
    zipcodes: DataFrame,
    subscription_totals: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """The assembled rows before encoding, from per-account summaries that
    are maintained elsewhere (for example incrementally by a stream)."""
    base = account_base_from(train, accounts, subscription_totals)
    geo = geo_features(clean_accounts(base), zipcodes)
    return history_features(geo, history)


def history_features(df: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the combined ticket and concert history (one join): the ten
    ticket measures, ``has_ticket_history``, then the six concert measures,
    unknown values filled with 0."""
    joined = attach_with_flag(df, history, "has_ticket_history", KEY)
    ordered = joined.select(*df.columns, *TICKET_MEASURES, "has_ticket_history", *CONCERT_MEASURES)
    return fill_zero(ordered, TICKET_MEASURES + CONCERT_MEASURES)


def stage_frames(
    tables: dict[str, DataFrame],
    cutoff: int = DEFAULT_CUTOFF,
    watch: Callable[[str, DataFrame], DataFrame] = lambda stage, df: df,
) -> dict[str, DataFrame]:
    """Every feature-building stage before encoding, by name, all lazy.

    The ticket and concert stages share one ticket history: the tickets are
    scanned, reduced and joined to the spine once.  ``watch`` gets each stage
    that is computed, and the next one builds on what it returns.
    """
    base = watch("account_base", account_base(tables["train"], tables["accounts"], tables["subscriptions"]))
    cleaned = watch("clean_accounts", clean_accounts(base))
    geo = watch("geo_features", geo_features(cleaned, tables["zipcodes"]))
    history = ticket_history(tables["tickets"], tables["concerts"], cutoff, KEY)
    concerts = watch("concert_features", history_features(geo, history))
    tickets = concerts.drop(*CONCERT_MEASURES)
    return {
        "account_base": base,
        "clean_accounts": cleaned,
        "geo_features": geo,
        "ticket_features": tickets,
        "concert_features": concerts,
    }


def assembled_rows(tables: dict[str, DataFrame], cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """All joined, cleaned and filled columns before encoding."""
    return stage_frames(tables, cutoff)["concert_features"]


def feature_table(
    tables: dict[str, DataFrame],
    cutoff: int = DEFAULT_CUTOFF,
    training: bool = True,
    shares: DataFrame | None = None,
) -> DataFrame:
    """One model-ready, all-numeric row per labelled account row."""
    return encode_features(assembled_rows(tables, cutoff), training=training, shares=shares)


def basic_feature_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled accounts with donation and subscription columns, cleaned
    but not encoded and without postal work."""
    base = account_base(tables["train"], tables["accounts"], tables["subscriptions"])
    return clean_accounts_basic(base)
