"""Jobs without a reference statement, checked against exact versions or
their stated laws."""

import pytest

from compare import data_dir
from encore.operators import encoding, summaries
from encore.plans import features, jobs
from encore.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("odd"))


def test_approx_ticket_summary_within_tolerance(spark, tables):
    exact = {r.account_id: r for r in summaries.ticket_summary(tables["tickets"]).collect()}
    approx = {r.account_id: r for r in summaries.ticket_summary(tables["tickets"], distinct=summaries.sketch_size).collect()}
    assert set(exact) == set(approx)
    for account, e in exact.items():
        a = approx[account]
        for c in ("total_ticket_orders", "total_seats_ticket", "last_ticket_season", "any_multiple_tickets"):
            assert a[c] == e[c]
        for c in ("avg_seats_per_order", "max_price_level", "share_multiple_tickets"):
            assert a[c] == pytest.approx(e[c]) if e[c] is not None else a[c] is None
        for c in ("ticket_season_count", "locations_visited", "sets_attended"):
            ok = abs(a[c] - e[c]) <= 1 if e[c] < 20 else abs(a[c] - e[c]) <= 0.05 * e[c]
            assert ok, (account, c, a[c], e[c])


def test_frequent_value_shares(spark, tables):
    rows = features.assembled_rows(tables)
    exact = {(r.column, r.value): r.freq for r in encoding.fit_value_shares(rows).collect()}
    frequent = {(r.column, r.value): r.freq for r in encoding.frequent_value_shares(rows, 0.001).collect()}
    assert {k for k, f in exact.items() if f >= 0.001} <= set(frequent)
    assert all(f >= 0.0005 for f in frequent.values())
    for k, f in frequent.items():
        assert f == pytest.approx(exact[k], rel=0.1)


def test_stage_null_profile_laws(spark):
    profile = jobs.stage_null_profile(spark, data_dir("odd"))
    by_stage = {}
    for r in profile.collect():
        by_stage.setdefault(r.stage, {})[r.column] = r.nulls
    assert list(by_stage) == list(features.STAGES) + ["feature_table"]
    assert all(n == 0 for n in by_stage["feature_table"].values())
    allowed = {
        "label",
        "amount_donated_2013",
        "amount_donated_lifetime",
        "no_donations_lifetime",
        "primary_zip",
        "shipping_zip_clean",
        "billing_zip_clean",
    }
    assert all(n == 0 for c, n in by_stage["clean_accounts"].items() if c not in allowed)


def test_shape_profile_lists_columns(spark):
    shapes = {r.name: r for r in jobs.shape_profile(spark, data_dir("sf0.001")).collect()}
    assert list(shapes)[:6] == ["train", "accounts", "subscriptions", "tickets", "concerts", "zipcodes"]
    assert shapes["feature_table"].n_columns == 58
    assert shapes["concert_features"].columns.split(",")[-1] == "has_concert_metadata"
    for r in shapes.values():
        assert r.n_columns == len(r.columns.split(","))
    counts = {r.name: r.rows for r in shapes.values()}
    assert counts["feature_table"] == counts["account_base"] == counts["concert_features"]
    assert counts["tickets"] == spark.read.parquet(data_dir("sf0.001") + "/tickets.parquet").count()


def test_ticket_summary_by_cutoff_monotone(spark, tables):
    by_cutoff = summaries.ticket_summary_by_cutoff(tables["tickets"])
    rows = {(r.cutoff, r.account_id): r.total_ticket_orders for r in by_cutoff.collect()}
    for (cutoff, account), n in rows.items():
        if cutoff > 2010:
            assert rows.get((cutoff - 1, account), 0) <= n
    at_2014 = {r.account_id: r for r in summaries.ticket_summary(tables["tickets"]).collect()}
    assert {a for c, a in rows if c == 2014} == set(at_2014)
