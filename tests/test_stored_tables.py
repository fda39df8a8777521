"""Tables stored by account give the same features without moving them."""

import re

import pytest

from compare import data_dir, normalise
from encore.plans import features
from encore.sources.stored import store_tables, stored_tables
from encore.sources.tables import load_tables


@pytest.fixture()
def no_broadcast(spark):
    """As with tables too large to send to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_tables_are_joined_where_they_lie(spark, scratch, no_broadcast):
    t = load_tables(spark, data_dir("odd"))
    store_tables(t, "stored_test", 4, scratch)
    rows = features.assembled_rows(stored_tables(spark, "stored_test"))
    moved = re.findall(r"Exchange hashpartitioning\((\w+)#", rows._jdf.queryExecution().executedPlan().toString())
    assert "account_id" not in moved
    assert normalise([tuple(r) for r in rows.collect()]) == normalise([tuple(r) for r in features.assembled_rows(t).collect()])
