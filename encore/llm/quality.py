"""Text quality without labels.

Several simple rules vote on every document, each for one sign of good or bad
text, and may abstain.  Expectation-maximisation over the counts of all vote
patterns estimates how far each rule can be trusted and so how good the
documents of a pattern are.  These posterior labels train a linear scorer on
hashed features of the text's form, which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_batches, portions, texts, word_hashes, words
from encore.llm.linear import HashedScorer
from encore.llm.main_text import STOP_WORDS

BITS = 14
# Documents that the scorer is trained on, about.
TRAINING_DOCUMENTS = 8000
VOTERS = ("common words", "word endings", "symbols", "capitals", "repetition", "loose symbols")

_UPPER, _LOWER, _DIGIT = 1, 2, 3
_KIND = np.array([0 if c == 32 else _DIGIT if 48 <= c < 58 else _UPPER if 65 <= c < 91 else _LOWER if 97 <= c < 123 or c > 127 else c for c in range(256)], np.uint8)
_KIND[[1, 2, 3]] = 4
_ENDINGS = np.isin(np.arange(256), list(b".,;:!?"))


def _stop_hashes() -> np.ndarray:
    packed, starts, _ = words([w.encode() for w in sorted(STOP_WORDS)])
    return np.sort(word_hashes(packed, starts))


_STOP = _stop_hashes()


class Texts:
    """What voters and scorer look at, for some texts at once."""

    def __init__(self, items: list[bytes]):
        self.packed, self.starts, self.firsts = words(items)
        self.hashes = word_hashes(self.packed, self.starts)
        self.kind = _KIND[self.packed]
        self.words = np.diff(self.firsts)
        # Repeats of the word before, which good text hardly has.
        same = np.append(False, self.hashes[1:] == self.hashes[:-1])[: len(self.hashes)]
        same[self.firsts[:-1][self.words > 0]] = False
        self.repeated = same

    def by_word(self, flag: np.ndarray) -> np.ndarray:
        """The share of each text's words with the flag."""
        total = np.append(0, np.cumsum(flag))
        return (total[self.firsts[1:]] - total[self.firsts[:-1]]) / np.maximum(1, self.words)

    def by_byte(self, flag: np.ndarray) -> np.ndarray:
        """The number of each text's bytes with the flag."""
        total, at = np.append(0, np.cumsum(flag)), self.starts[self.firsts]
        return total[at[1:]] - total[at[:-1]]

    def votes(self) -> np.ndarray:
        """For each text and voter 1 (good), 0 (bad) or -1 (abstains)."""
        kind, begin, end = self.kind, self.starts[:-1], self.starts[1:] - 2
        at = np.minimum(np.searchsorted(_STOP, self.hashes), len(_STOP) - 1)
        common = self.by_word((_STOP[at] == self.hashes) & ~self.repeated)
        ending = self.by_word(_ENDINGS[self.packed[end]])
        upper, lower = self.by_byte(kind == _UPPER), self.by_byte(kind == _LOWER)
        symbols = self.by_byte(kind > _DIGIT) / np.maximum(1, self.by_byte(kind > 0))
        plain = np.append(0, np.cumsum((kind > 0) & (kind <= _DIGIT)))
        loose = self.by_word(plain[end + 1] == plain[begin])
        repeated = self.by_word(self.repeated)
        vote = lambda good, bad: np.where(bad, 0, np.where(good, 1, -1))
        none = np.zeros(len(self.words), bool)
        return np.stack(
            [
                vote(common > 0.1, (common < 0.03) & (self.words >= 20)),
                vote((ending > 0.02) & (ending < 0.3), ending > 0.6),
                vote(none, symbols > 0.15),
                vote(none, upper > lower),
                vote(none, repeated > 0.15),
                vote(none, loose > 0.15),
            ],
            1,
        )

    def features(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashed n-grams of the kinds of characters, runs taken as one, with
        repeated words marked; values by their share in the text."""
        kind = self.kind.copy()
        begin = self.starts[:-1][self.repeated]
        kind[begin - 1] = 5  # the space before a repeated word
        at = np.flatnonzero(np.append(True, kind[1:] != kind[:-1])) if len(kind) else np.zeros(0, np.int64)
        runs = kind[at].astype(np.uint64)
        text = np.searchsorted(self.starts[self.firsts], at, "right") - 1
        grams, rows = [], []
        for n in (1, 2, 4):
            if len(runs) >= n:
                gram = np.full(len(runs) - n + 1, n, np.uint64)
                for k in range(n):
                    gram = gram * np.uint64(257) + runs[k : len(runs) - n + 1 + k]
                inside = text[: len(gram)] == text[n - 1 :]
                grams.append((gram[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits))
                rows.append(text[: len(inside)][inside])
        key = np.concatenate([np.zeros(0, np.int64), *[(r << bits) + g.astype(np.int64) for r, g in zip(rows, grams)]])
        key, count = np.unique(key, return_counts=True)
        row = key >> bits
        total = np.bincount(row, weights=count, minlength=len(self.words))
        return key & ((1 << bits) - 1), np.sqrt(count / np.maximum(1, total[row])), np.searchsorted(row, np.arange(len(self.words) + 1))


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of good text for each vote pattern, by
    expectation-maximisation; the start is the majority of the votes."""
    good = ((patterns == 1).sum(axis=1) + 0.5) / ((patterns >= 0).sum(axis=1) + 1)
    # Whatever is flagged as bad starts as doubtful.
    good = np.where((patterns == 0).any(axis=1), np.minimum(good, 0.4), good)
    cast = np.stack([patterns == v for v in (-1, 0, 1)], 2).astype(float)
    # A voter for both sides that abstains says nothing; one that only flags
    # bad text says that it saw none.
    cast[:, (patterns == 1).any(axis=0), 0] = 0
    for _ in range(rounds):
        chance = []
        for share in (1 - good, good):
            weight = share * counts
            votes = np.einsum("p,pvk->vk", weight, cast) + 0.1
            accuracy = votes / votes.sum(axis=1, keepdims=True)
            chance.append(np.log(weight.sum() + 1) + np.einsum("pvk,vk->p", cast, np.log(accuracy)))
        new = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good


def _coded(votes: np.ndarray) -> np.ndarray:
    return (votes + 1) @ 3 ** np.arange(votes.shape[1])


def fit(docs: DataFrame, *, text: str = "text", training: int = TRAINING_DOCUMENTS, bits: int = BITS) -> HashedScorer:
    """Estimates the voters' accuracies over all documents and trains the
    scorer on about ``training`` of them, chosen by a hash of their text.
    Without documents every text scores 0.5."""
    source = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = source.count()
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, training / max(1, total)))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vote patterns with their counts, and the chosen texts' features."""
        counts = np.zeros(3 ** len(VOTERS), np.int64)
        for batch in batches:
            every, marked = texts(batch, "text"), batch.column("chosen").to_numpy(zero_copy_only=False)
            for a, b in portions(every):
                votes = _coded(Texts(every[a:b]).votes())
                counts += np.bincount(votes, minlength=len(counts))
                some = np.flatnonzero(marked[a:b])
                if len(some):
                    features, values, firsts = Texts([every[a + i] for i in some]).features(bits)
                    lists = [pa.array([x[i:j] for i, j in zip(firsts, firsts[1:])], kind) for x, kind in ((features, pa.list_(pa.int32())), (values.astype(np.float32), pa.list_(pa.float32())))]
                    yield pa.RecordBatch.from_arrays([pa.array(votes[some]), pa.nulls(len(some), pa.int64()), *lists], names=["pattern", "n", "features", "vals"])
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met]), pa.nulls(len(met), pa.list_(pa.int32())), pa.nulls(len(met), pa.list_(pa.float32()))], names=["pattern", "n", "features", "vals"])

    seen = source.select("text", chosen.alias("chosen")).mapInArrow(look, "pattern bigint, n bigint, features array<int>, vals array<float>")
    # One row for each pattern, and the bounded sample.
    seen = seen.groupBy("pattern", F.when(F.col("n").isNull(), F.monotonically_increasing_id()).alias("row")).agg(F.sum("n").alias("n"), F.first("features").alias("features"), F.first("vals").alias("vals")).toArrow()
    count = seen["n"].to_numpy()
    pattern = seen["pattern"].to_numpy()
    whole = ~np.isnan(count.astype(float))
    if not whole.any():
        return HashedScorer(bits)
    votes = pattern[whole][:, None] // 3 ** np.arange(len(VOTERS)) % 3 - 1
    good = dict(zip(pattern[whole].tolist(), posteriors(votes, count[whole].astype(float)).tolist()))
    sample = seen.filter(pa.array(~whole))
    features, values = (sample[c].combine_chunks() for c in ("features", "vals"))
    firsts = np.append(0, np.cumsum([len(x) for x in features]))
    return HashedScorer(bits).fit(features.flatten().to_numpy(), values.flatten().to_numpy().astype(float), firsts.astype(np.int64), np.array([good[p] for p in sample["pattern"].to_pylist()]), penalty=1e-5, steps=300)


def score(docs: DataFrame, scorer: HashedScorer, *, id: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``id``, ``n_words``, ``quality`` (the probability of good text) and
    ``keep`` (at least ``threshold``) of each document.

    A text without words, null ones too, has quality 0 and is not kept.
    """
    return _scored(docs.select(F.col(id), F.col(text)), scorer, text, threshold, False)


def keep_good(docs: DataFrame, scorer: HashedScorer, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that ``score`` keeps, in their own columns."""
    return _scored(docs, scorer, text, threshold, True)


def _scored(docs: DataFrame, scorer: HashedScorer, text: str, threshold: float, only: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    bits = len(scorer.weights).bit_length() - 1
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = texts(batch, text)
            for a, b in portions(every):
                found = Texts(every[a:b])
                quality = np.where(found.words > 0, shared.value.score(*found.features(bits)), 0.0)
                part = batch.slice(a, b - a)
                if only:
                    yield part.filter(pa.array(quality >= threshold))
                else:
                    rest = [c for i, c in enumerate(part.columns) if i != place]
                    yield pa.RecordBatch.from_arrays([*rest, pa.array(found.words), pa.array(quality), pa.array(quality >= threshold)], names=[*names, "n_words", "quality", "keep"])

    names = [c for c in docs.columns if c != text]
    if only:
        return map_batches(docs, run, docs.schema)
    return docs.mapInArrow(run, docs.select(*names, F.lit(0).cast("bigint").alias("n_words"), F.lit(0.0).alias("quality"), F.lit(True).alias("keep")).schema)
