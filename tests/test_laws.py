"""Properties the feature table must have whatever the data."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalise
from encore.functions.columns import season_start_year
from encore.plans import features
from encore.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def table(tables):
    return features.feature_table(tables).cache()


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_no_nulls_and_finite(table):
    checks = [F.count_if(F.col(f"`{c}`").isNull()) for c in table.columns]
    assert all(v == 0 for v in table.agg(*checks).first())
    doubles = [c for c, t in table.dtypes if t == "double"]
    finite = table.agg(*[F.count_if(F.isnan(c) | (F.abs(c) == float("inf"))) for c in doubles]).first()
    assert all(v == 0 for v in finite)


def test_one_row_per_spine_row(tables, table):
    train, accounts = tables["train"], tables["accounts"]
    per_id = accounts.groupBy("account_id").count()
    expected = (
        train.join(per_id, "account_id", "left")
        .select(F.coalesce("count", F.lit(1)).alias("n"))
        .agg(F.sum("n"))
        .first()[0]
    )
    assert table.count() == expected


def test_label_season_tickets_change_nothing(tables, table):
    tickets = tables["tickets"]
    kept = tickets.where(season_start_year("season").isNull() | (season_start_year("season") < 2014))
    assert _rows(features.feature_table({**tables, "tickets": kept})) == _rows(table)


def test_partitioning_does_not_matter(tables, table):
    shuffled = {k: v.repartition(7).orderBy(F.rand(3)) for k, v in tables.items()}
    assert _rows(features.feature_table(shuffled)) == _rows(table)


def test_share_sums(table):
    for c in [c for c in table.columns if c.endswith("_freq")]:
        total = table.where(F.col(c) > 0).select(c).distinct().agg(F.sum(c)).first()[0] or 0.0
        assert total <= 1.0 + 1e-9, c


def test_scoring_layout_drops_only_label(tables, table):
    scoring = features.feature_table(tables, training=False)
    assert scoring.columns == [c for c in table.columns if c != "label"]
