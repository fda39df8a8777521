"""Language identification by multinomial naive Bayes over hashed character
n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_batches, named, portions, texts

UNKNOWN = "und"
BITS = 15
# Labelled documents of each language that the model learns from, about.
TRAINING_DOCUMENTS = 4000
_OTHER = re.compile(r"[\W\d_]+")


def ngrams(items: list[bytes], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of one to three characters of every text, and the
    number of the first of each text (and their count).  Only letters count;
    whatever lies between them is one space."""
    clean = [" " + _OTHER.sub(" ", t.decode("utf-8", "replace").lower()).strip() + " " for t in items]
    # Number signs such as fractions count as word characters, but a text needs a letter.
    clean = [t if any(map(str.isalpha, t)) else "" for t in clean]
    c = np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, clean), np.int64, len(clean))
    grams, scrambled = [c], c
    for n, factor in ((2, 0x9E3779B1), (3, 0x85EBCA6B)):
        scrambled = scrambled[:-1] * np.uint32(factor) + c[n - 1 :] if len(c) >= n else c[:0]
        grams.append(np.concatenate([scrambled, c[: len(c) - len(scrambled)]]))
    # The grams at a text's end that would reach into the next one are their first characters.
    ends = np.cumsum(lengths)[lengths > 0]
    for n in (2, 3):
        for back in range(1, n):
            at = ends - back
            at = at[at >= 0]
            grams[n - 1][at] = c[at]
    mixed = np.stack([(g + np.uint32(n)) * np.uint32(0xC2B2AE35) for n, g in enumerate(grams)], 1).ravel()
    mixed ^= mixed >> np.uint32(15)
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - bits)).astype(np.int64), np.append(0, 3 * np.cumsum(lengths))


class LanguageModel:
    """Log probabilities of the hashed n-grams in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        """``counts``: by language and n-gram; ``documents``: by language."""
        self.languages = languages
        smooth = counts + 0.5
        self.weights = np.ascontiguousarray(np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32))
        self.prior = np.log(np.maximum(documents, 1) / max(1, documents.sum()))

    def predict(self, items: list[bytes]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; texts
        without letters are ``UNKNOWN``, with 0."""
        names, scores = [UNKNOWN] * len(items), [0.0] * len(items)
        if not self.languages:
            return names, scores
        grams, firsts = ngrams(items, int(len(self.weights)).bit_length() - 1)
        full = np.flatnonzero(np.diff(firsts))
        if len(full):
            starts, total = firsts[full], np.empty((len(full), len(self.languages)))
            for k in range(len(self.languages)):
                total[:, k] = np.add.reduceat(self.weights[:, k][grams].astype(np.float64), starts) + self.prior[k]
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            for i, b, s in zip(full.tolist(), best.tolist(), share.tolist()):
                names[i], scores[i] = self.languages[b], s
        return names, scores


def fit(labelled: DataFrame, *, text: str = "text", language: str = "lang", per_language: int = TRAINING_DOCUMENTS, bits: int = BITS) -> LanguageModel:
    """Learns from about ``per_language`` documents of each language, chosen by
    a hash of their text, or all if there are fewer.

    Rows without a text or a language teach nothing.  Without any labelled row
    every prediction is ``UNKNOWN``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).where("text is not null and language is not null")
    documents = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(documents)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << bits)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / documents[name]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            every, names = texts(batch, "text"), batch.column("language").to_pylist()
            for a, b in portions(every):
                grams, firsts = ngrams(every[a:b], bits)
                for name, i, j in zip(names[a:b], firsts, firsts[1:]):
                    totals.setdefault(name, np.zeros(1 << bits, np.int64))
                    np.add.at(totals[name], grams[i:j], 1)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(total[at])], names=["language", "gram", "n"])

    counts, number = np.zeros((len(languages), 1 << bits)), {name: i for i, name in enumerate(languages)}
    # At most one row for each language and hashed n-gram.
    found = chosen.mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts[[number[name] for name in found["language"].to_pylist()], found["gram"].to_numpy()] = found["n"].to_numpy()
    return LanguageModel(languages, counts, np.array([documents[name] for name in languages]))


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", into: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` without ``text`` but with the predicted language and its
    probability; ``UNKNOWN`` and 0 where the text is null or has no letter.
    Existing columns with those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (text, into, score)]
    source = docs.select(*map(named, kept), F.col(text).alias(into))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, names, scores = texts(batch, len(kept)), [], []
            for a, b in portions(every, 1 << 18):
                found = shared.value.predict(every[a:b])
                names += found[0]
                scores += found[1]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*kept, into, score])

    return map_batches(source, run, source.withColumn(score, F.lit(0.0)).schema)
