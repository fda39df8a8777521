"""Audience reports and the jobs over earlier seasons."""

import numpy as np
import pytest

from compare import assert_same, data_dir
from encore.operators import summaries
from encore.plans import features, jobs
from encore.sources.tables import load_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendations_are_scored_within_the_row(spark):
    """No row for each account's performers and concerts is made, sorted or shuffled."""
    assert "hashpartitioning(names" not in _plan(jobs.concert_recommendations(spark, data_dir("sf0.001")))


def test_copies_for_several_seasons_are_not_shuffled(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    for found in (
        summaries.ticket_history_by_cutoff(t["tickets"], t["concerts"], (2012, 2014)),
        summaries.subscription_summary_by_cutoff(t["subscriptions"], (2012, 2014)),
    ):
        assert "hashpartitioning(cutoff" not in _plan(found)


def test_numbers_stand_for_catalogue_texts(spark):
    t = load_tables(spark, data_dir("odd"))
    keys = t["tickets"].select(*summaries.CATALOG_KEYS).distinct()
    for text in summaries.CATALOG_TEXTS:
        counts = []
        for numbered in (False, True):
            joined = summaries.join_catalog(keys, t["concerts"], numbered=numbered)
            counts.append(sorted(r[0] for r in joined.groupBy(text).count().select("count").collect()))
            assert (dict(joined.dtypes)[text] == "bigint") == numbered
        assert counts[0] == counts[1]
