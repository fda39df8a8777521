"""URL filtering by rules and, where no rule fits, by a classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_batches, named, texts
from encore.llm.linear import HashedScorer

BITS = 16
# URLs that the classifier is trained on, at most.
TRAINING_URLS = 10_000


class Rule(NamedTuple):
    """Allows or blocks a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty without ``://`` and for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or
    null."""
    cases = [
        (((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), nothing)


def _ngrams(hosts: list[bytes], paths: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of three to five characters; those of host and path
    count as different."""
    features, sizes = [], np.zeros(len(hosts), np.int64)
    for part, items in enumerate((hosts, paths)):
        items = [b"^" + t + b"$" for t in items]
        flat = np.frombuffer(b"".join(items), np.uint8).astype(np.uint64)
        lengths = np.fromiter(map(len, items), np.int64, len(items))
        row = np.repeat(np.arange(len(items)), lengths)
        for n in (3, 4, 5):
            if len(flat) < n:
                continue
            gram = np.full(len(flat) - n + 1, part * 8 + n, np.uint64)
            for k in range(n):
                gram = gram * np.uint64(257) + flat[k : len(flat) - n + 1 + k]
            inside = row[: len(gram)] == row[n - 1 :]
            gram = (gram[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
            features.append((row[: len(inside)][inside], gram.astype(np.int64)))
            sizes += np.bincount(features[-1][0], minlength=len(items))
    if not features:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(len(hosts) + 1, np.int64)
    row, gram = (np.concatenate(x) for x in zip(*features))
    order = np.argsort(row, kind="stable")
    return gram[order], 1 / np.sqrt(sizes[row[order]]), np.append(0, np.cumsum(sizes))


def fit(labelled: DataFrame, *, url: str = "url", allowed: str = "allowed", most: int = TRAINING_URLS, bits: int = BITS) -> HashedScorer:
    """Trains on the labelled URLs, or on ``most`` different ones chosen by
    hash.  Rows without a URL or a label teach nothing; without any, every URL
    scores 0.5."""
    rows = labelled.select(host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), F.col(allowed).cast("double").alias("allowed")).where("host <> '' and allowed is not null")
    rows = rows.groupBy("host", "path").agg(F.avg("allowed").alias("allowed")).orderBy(F.xxhash64("host", "path"), "host", "path").limit(most).toArrow()
    grams = _ngrams(texts(rows.combine_chunks(), "host"), texts(rows.combine_chunks(), "path"), bits)
    return HashedScorer(bits).fit(*grams, rows["allowed"].to_numpy())


def judge(pages: DataFrame, rules: Sequence[Rule], scorer: HashedScorer, *, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or
    ``block``) and ``score``, the classifier's probability of ``allow``.

    The longest fitting rule decides, else the score: at least ``threshold``
    allows.  A null URL or one without ``://`` has an empty host and path, fits
    no rule and is judged like any other.  Existing columns with those names
    are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    address = pages.select(*map(named, kept), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    shared = pages.sparkSession.sparkContext.broadcast(scorer)
    bits = len(scorer.weights).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(*_ngrams(texts(batch, "host"), texts(batch, "path"), bits))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*kept, "host", "path", "score"])

    scored = map_batches(address, run, address.withColumn("score", F.lit(0.0)).schema)
    fit = fitting_rule(rules, F.col("host"), F.col("path"))
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select(*map(named, kept), "host", "path", fit["rule"].alias("rule"), F.coalesce(fit["verdict"], own).alias("verdict"), "score")
