"""Patron segments by k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import broadcast_if_small, materialize

MEASURES = ("amount_donated_lifetime", "total_seats", "num_seasons", "total_ticket_orders", "avg_seats_per_order", "unique_performers")
# k-means finds a local optimum only.  The best of so many runs over a sample of
# about so many patrons is where the run over all of them starts.
STARTS = 60
SAMPLE = 5000


def patron_measures(accounts: DataFrame, subscriptions: DataFrame, history: DataFrame, key: str = "account_id") -> DataFrame:
    """The ``MEASURES`` of every account, given the summaries of its
    subscriptions and tickets; missing and negative ones are 0."""
    gifts = accounts.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("amount_donated_lifetime").alias("amount_donated_lifetime"))
    rows = gifts.join(subscriptions, key, "left").join(history, key, "left")
    return rows.select(key, *[F.greatest(F.coalesce(F.col(m).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(m) for m in MEASURES])


def _k_means(points: np.ndarray, count: int, seed: int) -> tuple[float, np.ndarray]:
    """The sum of squared distances and the centres of one run whose starting
    centres are drawn far apart."""
    random = np.random.default_rng(seed)
    centres = points[random.integers(len(points))][None]
    apart = lambda: np.maximum((points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T, 0)
    while len(centres) < count:
        chance = apart().min(axis=1) + 1e-12
        centres = np.vstack([centres, points[random.choice(len(points), p=chance / chance.sum())]])
    for _ in range(100):
        nearest = apart().argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)[:, None]
        sums = np.stack([np.bincount(nearest, column, count) for column in points.T], 1)
        moved = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        if np.allclose(moved, centres):
            break
        centres = moved
    return apart().min(axis=1).sum(), centres


def segments(patrons: DataFrame, count: int = 8, measures: tuple[str, ...] = MEASURES, key: str = "account_id") -> DataFrame:
    """``patrons`` with a ``segment`` from 1, numbered by falling size.

    Measures are compared by their logarithms, each in units of its standard
    deviation; constant ones tell nothing.  Patrons with equal measures share a
    segment.
    """
    patrons = materialize(patrons)
    spread = patrons.agg(F.count(F.lit(1)).alias("_rows"), *[F.stddev_pop(F.log1p(m)).alias(m) for m in measures]).first()
    used = [m for m in measures if spread[m]]
    if not used:
        return patrons.withColumn("segment", F.lit(1))
    point = F.array(*[F.log1p(m) / spread[m] for m in used])
    chosen = patrons.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) <= int(min(1.0, SAMPLE / spread["_rows"]) * (1 << 30)))
    sample = np.array([r[0] for r in chosen.select(key, point.alias("p")).orderBy(key).select("p").collect()])
    centres = min((_k_means(sample, count, seed) for seed in range(STARTS)), key=lambda run: run[0])[1]
    points = materialize(patrons.groupBy(*measures).agg(F.count(F.lit(1)).alias("patrons")).withColumn("p", point))

    def placed() -> DataFrame:
        """The points with the number of their nearest centre."""
        apart = F.array(*[sum(((F.col("p")[i] - float(x)) ** 2 for i, x in enumerate(c)), F.lit(0.0)) for c in centres])
        return points.withColumn("centre", F.array_position(apart, F.array_min(apart)).cast("int") - 1)

    for _ in range(100):
        means = placed().groupBy("centre").agg(*[F.sum(F.col("p")[i] * F.col("patrons")) / F.sum("patrons") for i in range(len(used))]).collect()
        moved = centres.copy()
        for centre, *mean in means:
            moved[centre] = mean
        settled, centres = np.allclose(moved, centres, atol=1e-6), moved
        if settled:
            break
    found = materialize(placed().drop("p"))
    sizes = found.groupBy("centre").agg(F.sum("patrons").alias("size"))
    numbers = sizes.select("centre", F.row_number().over(Window.orderBy(F.desc("size"), "centre")).alias("segment"))
    known = found.join(F.broadcast(numbers), "centre").select(*[F.col(m).alias(f"_{m}") for m in measures], "segment")
    return patrons.join(broadcast_if_small(known), [F.col(m) == F.col(f"_{m}") for m in measures]).select(*patrons.columns, "segment")


def describe(segmented: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Each segment's number of patrons and mean measures."""
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("patrons"), *[F.avg(m).alias(f"mean_{m}") for m in measures])
