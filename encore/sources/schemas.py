"""Declared schemas of the six input tables.

Each table lists its columns in the expected order with the Spark type they
are read as.  ``required`` columns must be present; the others are optional
and, when present, pass through (cast to the declared type).  Columns that
are not declared at all pass through with whatever type they arrive with.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text values read as missing: the default missing-value markers of the
# pandas CSV reader, compared exactly (case and surrounding spaces count).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class TableSpec:
    """Name, declared columns ``(name, spark type)`` and required column names."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)


TRAIN = TableSpec(
    "train",
    (("account_id", "string"), ("label", "int")),
    ("account_id", "label"),
)

ACCOUNTS = TableSpec(
    "accounts",
    (
        ("account_id", "string"),
        ("shipping_zip_code", "string"),
        ("billing_zip_code", "string"),
        ("shipping_city", "string"),
        ("billing_city", "string"),
        ("relationship", "string"),
        ("amount_donated_2013", "double"),
        ("amount_donated_lifetime", "double"),
        ("no_donations_lifetime", "int"),
        ("first_donated", "timestamp_ntz"),
    ),
    ("account_id", "shipping_zip_code", "billing_zip_code", "first_donated"),
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    (
        ("account_id", "string"),
        ("season", "string"),
        ("package", "string"),
        ("no_seats", "int"),
        ("location", "string"),
        ("section", "string"),
        ("price_level", "string"),
        ("subscription_tier", "string"),
        ("multiple_subs", "string"),
    ),
    ("account_id", "season", "no_seats"),
)

TICKETS = TableSpec(
    "tickets",
    (
        ("account_id", "string"),
        ("price_level", "string"),
        ("no_seats", "int"),
        ("marketing_source", "string"),
        ("season", "string"),
        ("location", "string"),
        ("set_no", "int"),
        ("multiple_tickets", "string"),
    ),
    ("account_id", "season", "price_level", "multiple_tickets", "no_seats", "location", "set_no"),
)

CONCERTS = TableSpec(
    "concerts",
    (
        ("season", "string"),
        ("concert_name", "string"),
        ("set_no", "int"),
        ("who", "string"),
        ("what", "string"),
        ("location", "string"),
    ),
    ("season", "set_no", "location", "concert_name", "who", "what"),
)

ZIPCODES = TableSpec(
    "zipcodes",
    (
        ("row_id", "bigint"),
        ("zipcode", "string"),
        ("zipcodetype", "string"),
        ("city", "string"),
        ("state", "string"),
        ("locationtype", "string"),
        ("lat", "double"),
        ("lon", "double"),
        ("location", "string"),
        ("decommisioned", "boolean"),
        ("taxreturnfiled", "double"),
        ("estimatedpopulation", "double"),
        ("totalwages", "double"),
    ),
    ("row_id", "zipcode", "zipcodetype"),
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in (TRAIN, ACCOUNTS, SUBSCRIPTIONS, TICKETS, CONCERTS, ZIPCODES)
}
