"""Benchmark decontamination: find benchmark word windows in documents.

The benchmark's windows of consecutive words become a hash set that is
broadcast to the tasks; every document is scanned once, hash hits are verified
word by word, and the hit words are counted or cut out.  A benchmark too large
for one broadcast is split into slices of bounded size; after each one what was
found is written and the broadcast is freed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import LOWER, named, portions, texts
from encore.session import materialize

# Benchmark text per broadcast.  A broadcast takes some 25 bytes for each word.
SLICE_BYTES = 32 << 20

# Lower-cases A-Z and turns every ASCII character that is no letter or digit
# into a space, so that splitting leaves the words.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER)
_WORD = re.compile(rb"[^ ]+")


class BenchmarkWindows:
    """The distinct word windows of some benchmark texts.

    A window is ``size`` consecutive words; a text with fewer words, but not
    none, is one window.
    """

    def __init__(self, items: list[tuple[object, str | None]], size: int = 13):
        self.vocabulary: dict[bytes, int] = {}
        self.items = sorted({str(item) for item, _ in items if item is not None})
        number, codes, counts = {name: i for i, name in enumerate(self.items)}, [], []
        for _, text in items:
            words = (text or "").encode().translate(_WORDS).split()
            codes.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words), np.int32, len(words)))
            counts.append(len(words))
        # All words of all items; a window is told by its first.
        self.codes = np.concatenate(codes) if codes else np.zeros(0, np.int32)
        counts, owners = np.array(counts, np.int64), np.array([number.get(str(i), -1) if i is not None else -1 for i, _ in items], np.int32)
        firsts, widths = np.cumsum(counts) - counts, np.minimum(counts, size)
        self.tables = {}
        for n in np.unique(widths[widths > 0]).tolist():
            own = np.flatnonzero(widths == n)
            windows = counts[own] - n + 1
            at = np.repeat(firsts[own] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            self.tables[n] = self._table(n, at, np.repeat(owners[own], windows))

    def _hashes(self, codes: np.ndarray, at: np.ndarray, factors: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for k, factor in enumerate(factors):
            out += (codes[at + k].astype(np.uint64) + np.uint64(1)) * factor
        return out

    def _table(self, n: int, at: np.ndarray, owner: np.ndarray) -> tuple:
        """Of all windows of ``n`` words: the hash factors; the sorted hashes of
        the distinct ones; where each begins, how many items have it, and which."""
        random = np.random.default_rng(n)
        while True:  # until no two different windows share a hash
            factors = random.integers(1, 2**63, n, np.uint64) | np.uint64(1)
            hashes = self._hashes(self.codes, at, factors)
            order = np.lexsort((owner, hashes))
            hashes, begins, who = hashes[order], at[order], owner[order]
            new = np.append(True, hashes[1:] != hashes[:-1])
            same = np.flatnonzero(~new)
            if all((self.codes[begins[same] + k] == self.codes[begins[same - 1] + k]).all() for k in range(n)):
                break
        told = (new | np.append(True, who[1:] != who[:-1])) & (who >= 0)
        sizes = np.add.reduceat(told.astype(np.int64), np.flatnonzero(new))
        return factors, hashes[new], begins[new], sizes, who[told]

    def scan(self, items: list[bytes]) -> tuple[list[int], list[np.ndarray], list[list[str]]]:
        """For each text its number of words, the places of the words that lie
        in an occurrence of a window, and the items with such windows."""
        get, codes, counts = self.vocabulary.get, [], []
        for t in items:
            words = t.translate(_WORDS).split()
            codes.append(np.fromiter(map(get, words, repeat(-1)), np.int32, len(words)))
            codes.append(np.array([-1], np.int32))
            counts.append(len(words))
        flat = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        firsts = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) + 1)])
        place = np.arange(len(flat))
        known = np.minimum.accumulate(np.where(flat < 0, place, len(flat))[::-1])[::-1] - place
        change = np.zeros(len(flat) + 1, np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for n, (factors, hashes, begins, sizes, owners) in self.tables.items():
            at, ends = np.flatnonzero(known >= n), np.cumsum(sizes)
            for at in np.array_split(at, len(at) // 100_000 + 1):
                h = self._hashes(flat, at, factors)
                k = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
                hit = np.flatnonzero(hashes[k] == h)
                at, k = at[hit], k[hit]
                # Hits are compared word by word.
                words = np.arange(n)
                hit = (self.codes[begins[k][:, None] + words] == flat[at[:, None] + words]).all(axis=1)
                at, k = at[hit], k[hit]
                np.add.at(change, at, 1)
                np.add.at(change, at + n, -1)
                text = np.searchsorted(firsts, at, "right") - 1
                own = np.repeat(ends[k] - sizes[k], sizes[k]) + np.arange(sizes[k].sum()) - np.repeat(np.cumsum(sizes[k]) - sizes[k], sizes[k])
                pairs.append(np.unique(np.stack([np.repeat(text, sizes[k]), owners[own]], 1), axis=0))
        covered = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        cuts = np.searchsorted(covered, firsts)
        names: list[list[str]] = [[] for _ in items]
        for text, item in np.unique(np.concatenate(pairs), axis=0):
            names[text].append(self.items[item])
        return counts, [covered[a:b] - f for a, b, f in zip(cuts, cuts[1:], firsts)], names


def _slices(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[tuple[bool, list[tuple[object, str | None]]]]:
    """The benchmark's rows in portions of about ``most`` bytes of text, each
    with whether it is the last."""
    rows = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(16)), F.lit(0))).first()[0]
    n = math.ceil(2 * size / most) if size > most else 1
    for i in range(n):
        part = rows if n == 1 else rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i)
        yield i == n - 1, [tuple(r) for r in part.collect()]


def _cut(text: str, hit: list[int]) -> str:
    """``text`` without the words at the places ``hit``."""
    raw, gone = text.encode(), set(hit)
    spans = [m.span() for i, m in enumerate(_WORD.finditer(raw.translate(_WORDS))) if i in gone]
    kept, at = [], 0
    for a, b in spans:
        kept.append(raw[at:a])
        at = b
    return b"".join([*kept, raw[at:]]).decode()


def _scanned(docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, window: int, slice_bytes: int, cut: bool | None) -> DataFrame:
    """Columns ``rest`` (the document's other columns by place), ``text``, ``n_words``,
    ``hit`` and ``items``.  ``cut``: whether the text comes back without the
    hit words; None: no text comes back."""
    found = docs.select(
        F.struct(F.lit(0).alias("_"), *[named(c).alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text]).alias("rest"),
        F.col(text).alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<bigint>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    kinds = found.schema
    for last, rows in _slices(benchmark, item_id, item_text, slice_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows(rows, window))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                every = texts(batch, "text")
                for a, b in portions(every):
                    part = batch.slice(a, b - a)
                    counts, hit, items = shared.value.scan(every[a:b])
                    hit = [sorted({*h.tolist(), *o}) for h, o in zip(hit, part.column("hit").to_pylist())]
                    items = [sorted({*i, *o}) for i, o in zip(items, part.column("items").to_pylist())]
                    out = part.column("text")
                    if last and cut is None:
                        out = pa.nulls(b - a, out.type)
                    elif last and cut:
                        out = pa.array([_cut(t, h) if h else t for t, h in zip(out.to_pylist(), hit)], out.type)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("rest"), out, pa.array(counts, pa.int64()), pa.array(hit, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                        names=["rest", "text", "n_words", "hit", "items"],
                    )

        found = found.mapInArrow(scan, kinds)
        if not last:
            found = materialize(found)
            shared.destroy()
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``hit`` (places of the words,
    from 0, that lie in an occurrence of a benchmark window) and ``items`` (the
    benchmark items with such windows, as sorted strings).

    A null or empty text has no words.  Repeated rows give repeated results.
    Items without an id still mark words.  An empty benchmark hits nothing.
    Other columns of either table are not read.
    """
    found = _scanned(docs.select(id, text), benchmark, text, item_id, item_text, window, slice_bytes, None)
    return found.select(F.col("rest")["c0"].alias(id), "n_words", "hit", "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, remove: str = "documents", share: float = 0.05, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The documents, in their own columns, without benchmark passages.

    ``remove="documents"`` drops each document of which at least ``share`` of
    the words (and at least one) are hit; all others stay as they are.
    ``remove="words"`` keeps every document and cuts the hit words out of its
    text.  Texts are treated as in ``find_contamination``, so documents with a
    null or empty text stay.
    """
    if remove not in ("documents", "words"):
        raise ValueError(f"remove is 'documents' or 'words', not {remove!r}")
    found = _scanned(docs, benchmark, text, item_id, item_text, window, slice_bytes, remove == "words")
    if remove == "documents":
        found = found.where((F.size("hit") == 0) | (F.size("hit") < F.lit(share) * F.col("n_words")))
    return found.select(*[F.col("text").alias(c) if c == text else F.col("rest")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns)])
