"""A small hand-worked case: expected values are worked out by hand from the
rules, not produced by the code under test."""

import datetime

import pytest

from encore.plans import features

NTZ = "timestamp_ntz"


@pytest.fixture()
def tables(spark):
    train = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("d", 1)], "account_id string, label int")
    accounts = spark.createDataFrame(
        [
            ("a", " 94110-1234", "94110", datetime.datetime(2001, 7, 1)),
            ("b", None, "94301", None),
            ("c", "V6B 4Y8", None, None),
        ],
        f"account_id string, shipping_zip_code string, billing_zip_code string, first_donated {NTZ}",
    )
    subscriptions = spark.createDataFrame(
        [("a", "2012-2013", 2), ("a", "2014-2015", 3), ("b", "2010-2011", None)],
        "account_id string, season string, no_seats int",
    )
    zipcodes = spark.createDataFrame(
        [(0, "94110", "STANDARD", 37.5), (1, "94110", "PO BOX", 99.0)],
        "row_id bigint, zipcode string, zipcodetype string, lat double",
    )
    tickets = spark.createDataFrame(
        [
            ("a", "2013-2014", 1, "SF", 2, "3", "YES"),
            ("a", "2013-2014", None, "SF", 4, "GA", None),
            ("a", "2014-2015", 1, "SF", 9, "9", "yes"),
            ("b", "TBD", 2, "SF", None, None, "no"),
        ],
        "account_id string, season string, set_no int, location string, no_seats int, "
        "price_level string, multiple_tickets string",
    )
    concerts = spark.createDataFrame(
        [("2013-2014", 1, "SF", "X"), ("2013-2014", 1, "SF", "Y"), ("2013-2014", None, "SF", "Z")],
        "season string, set_no int, location string, concert_name string",
    ).selectExpr("*", "'p' AS who", "'q' AS what")
    return dict(
        train=train,
        accounts=accounts,
        subscriptions=subscriptions,
        zipcodes=zipcodes,
        tickets=tickets,
        concerts=concerts,
    )


EXPECTED = {
    "total_seats": {"a": 5, "b": 0, "c": 0, "d": 0},
    "has_subscription_history": {"a": 1, "b": 1, "c": 0, "d": 0},
    "shipping_matches_billing": {"a": 1, "b": 0, "c": 0, "d": 0},
    "billing_lat": {"a": 37.5, "b": 0, "c": 0, "d": 0},
    "total_ticket_orders": {"a": 2, "b": 1, "c": 0, "d": 0},
    "avg_seats_per_order": {"a": 3.0, "b": 0, "c": 0, "d": 0},
    "sets_attended": {"a": 1, "b": 1, "c": 0, "d": 0},
    "max_price_level": {"a": 3, "b": 0, "c": 0, "d": 0},
    "share_multiple_tickets": {"a": 0.5, "b": 0, "c": 0, "d": 0},
    "known_concert_orders": {"a": 3, "b": 0, "c": 0, "d": 0},
    "share_known_concerts": {"a": 1.0, "b": 0, "c": 0, "d": 0},
    "last_season_freq": {"a": 0.25, "b": 0.25, "c": 0.5, "d": 0.5},
    "first_donated_freq": {"a": 0.25, "b": 0.75, "c": 0.75, "d": 0.75},
    "billing_zip_clean_freq": {"a": 0.25, "b": 0.25, "c": 0.5, "d": 0.5},
    "primary_zip_freq": {"a": 0.25, "b": 0.25, "c": 0.0, "d": 0.0},
}


def test_hand_worked_features(tables):
    rows = {r.account_id: r.asDict() for r in features.feature_table(tables).collect()}
    assert set(rows) == {"a", "b", "c", "d"}
    for column, by_account in EXPECTED.items():
        for account, value in by_account.items():
            assert rows[account][column] == pytest.approx(value), (column, account)


def test_hand_worked_primary_zip(tables):
    cleaned = features.clean_accounts(
        features.account_base(tables["train"], tables["accounts"], tables["subscriptions"])
    )
    primary = {r.account_id: r.primary_zip for r in cleaned.collect()}
    assert primary == {"a": "94110", "b": "94301", "c": None, "d": None}
