"""Segments and package offers against exact solutions, on made-up patrons."""

import numpy as np
import pytest

from encore.operators import segments


def test_segments_find_separate_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(f"a{i}", float(10 ** (i % 4)), float(10 ** (i // 4 % 2 * 3) + rng.integers(3)), 7.0) for i in range(400)]
    rows += [(f"b{i}", 1.0, 1.0, 7.0) for i in range(50)]
    df = spark.createDataFrame(rows, "account_id string, gifts double, seats double, same double")
    got = segments.segments(df, 8, ("gifts", "seats", "same")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.segment, set()).add((r.gifts, r.seats > 500))
    assert len(got) == 450 and sorted(groups) == list(range(1, 9)) and all(len(g) == 1 for g in groups.values())
    assert groups[1] == {(1.0, False)}
    alone = segments.segments(df.limit(1), 8, ("gifts", "seats", "same")).collect()
    assert [r.segment for r in alone] == [1]
