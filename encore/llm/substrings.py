"""Removing passages that repeat across documents, word for word.

Every window of consecutive words has a minimiser: the least of its words in a
fixed random order that puts long words first.  Neighbouring windows with the
same minimiser travel as one packed string to the minimiser's bucket, where
sorting brings equal windows together and shows the smallest document of each.
A string that a task has sent before, from a smaller document, is decided on the
spot, so a passage that every document has reaches its bucket about once for
each task, however many documents there are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import mixed, numbered_columns, portions, texts, word_hashes, words

# Text whose windows one bucket gets, on average.
BUCKET_BYTES = 2 << 20
_PORTION_BYTES = 2 << 20
# Strings that a task remembers having sent; then it starts anew.
SENT_STRINGS = 200_000
_NO_DOCUMENT = np.iinfo(np.int64).max
_WORD = re.compile(rb"[^ \t-\r]+")
_PACKED = "bucket int, strings int, places int, size int, packed binary"


def _range_hashes(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each sequence of words from ``a`` to before ``b``."""
    base, n = 0x9E3779B97F4A7C15, len(hashes) + 1
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))
    inverse = np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, pow(base, -1, 1 << 64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64))
    return mixed((sums[b] - sums[a]) * inverse[a])


def _minimisers(order: np.ndarray, window: int) -> np.ndarray:
    """The least value in each window."""
    width = 1
    while 2 * width <= window:
        order, width = np.minimum(order[:-width], order[width:]), 2 * width
    return np.minimum(order[: len(order) - (window - width)], order[window - width :]) if window > width else order


def _merged(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges with overlapping and touching ones of a document joined."""
    if not len(doc):
        return doc, first, last
    order = np.lexsort((first, doc))
    doc, first, last = doc[order], first[order], last[order]
    _, number = np.unique(doc, return_inverse=True)
    lift = number * (int(last.max()) + 1)
    reach = np.maximum.accumulate(last + lift)
    new = np.append(True, (first + lift)[1:] > reach[:-1]) | np.append(True, doc[1:] != doc[:-1])
    start = np.flatnonzero(new)
    return doc[start], first[start], (reach - lift)[np.append(start[1:], len(doc)) - 1]


def _strings(ids: np.ndarray, items: list[bytes], window: int, buckets: int, sent: dict[bytes, int]) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Packed rows of one portion of documents.  ``sent`` has the strings that
    this task has sent to their buckets, with the smallest document of each."""
    packed, starts, firsts = words(items)
    hashes = word_hashes(packed, starts)
    if len(hashes) < window:
        return
    lengths = np.diff(starts) - 1
    order = (hashes >> np.uint64(2)) | (np.where(lengths > 7, 0, np.where(lengths > 3, 1, 2)).astype(np.uint64) << np.uint64(62))
    least = _minimisers(order, window)
    doc = np.repeat(np.arange(len(items)), np.diff(firsts))
    inside = doc[: len(least)] == doc[window - 1 :]
    new = np.append(True, (least[1:] != least[:-1]) | (doc[1 : len(least)] != doc[: len(least) - 1])) & inside
    begin = np.flatnonzero(new)
    if not len(begin):
        return
    end = np.minimum(np.append(begin[1:], len(least)), firsts[doc[begin] + 1] - window + 1) + window - 1
    flat, at = packed.tobytes(), ids[doc[begin]]
    same = _range_hashes(hashes, begin, end) ^ mixed((end - begin).astype(np.uint64))
    by = np.lexsort((begin, at, same))
    fresh = np.append(True, same[by][1:] != same[by][:-1])
    text = [flat[a:b] for a, b in zip(starts[begin[by]].tolist(), starts[end[by]].tolist())]
    # Equal hashes of different strings: they stay apart.
    fresh[1:] |= np.fromiter((not f and x != y for f, x, y in zip(fresh[1:].tolist(), text, text[1:])), bool, len(text) - 1)
    lead = np.flatnonzero(fresh)
    group = np.cumsum(fresh) - 1
    at, place, size = at[by], (begin - firsts[doc[begin]])[by], (end - begin)[by]
    smallest = at == at[lead][group]
    named = [text[k] for k in lead.tolist()]
    known = np.fromiter((sent.get(t, _NO_DOCUMENT) for t in named), np.int64, len(named)) < at[lead]
    smallest &= ~known[group]
    if len(sent) > SENT_STRINGS:
        sent.clear()
    sent.update((t, d) for t, d, k in zip(named, at[lead].tolist(), known.tolist()) if not k)
    done = _merged(at[~smallest], place[~smallest], (place + size)[~smallest])
    if len(done[0]):
        # Ranges that are decided need no bucket of their own kind.
        yield int(mixed(done[0][:1].astype(np.uint64))[0] % np.uint64(buckets)), 0, len(done[0]), 0, pa.compress(np.stack(done).astype(np.int64).tobytes(), "zstd", asbytes=True)
    times = np.add.reduceat(smallest.astype(np.int64), lead)
    cut = np.cumsum(times) - times
    place = place[smallest]
    bucket = (mixed(least[begin][by][lead]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    order = order[times[order] > 0]
    if not len(order):
        return
    edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) > 0))
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(order)]):
        some = order[a:b]
        places = np.concatenate([place[cut[k] : cut[k] + times[k]] for k in some.tolist()]) if times[some].max() > 1 else place[cut[some]]
        raw = b"".join([at[lead[some]].astype(np.int64).tobytes(), size[lead[some]].astype(np.int32).tobytes(), times[some].astype(np.int32).tobytes(), places.astype(np.int32).tobytes(), *[text[k] for k in lead[some].tolist()]])
        yield int(bucket[some[0]]), len(some), len(places), len(raw), pa.compress(raw, "zstd", asbytes=True)


def _same_windows(flat: bytes, starts: np.ndarray, hashes: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the windows at the words ``at`` that brings equal ones
    together, and where a new one begins in it."""
    h = _range_hashes(hashes, at, at + window)
    order = np.argsort(h)
    new = np.append(True, h[order][1:] != h[order][:-1])
    a, b = starts[at[order]], starts[at[order] + window]
    pair = np.flatnonzero(~new)
    if all(flat[i:j] == flat[k:m] for i, j, k, m in zip(a[pair - 1].tolist(), b[pair - 1].tolist(), a[pair].tolist(), b[pair].tolist())):
        return order, new
    # Different windows share a hash: compare the windows themselves.
    number: dict[bytes, int] = {}
    kind = np.array([number.setdefault(flat[i:j], len(number)) for i, j in zip(starts[at].tolist(), starts[at + window].tolist())])
    order = np.argsort(kind)
    return order, np.append(True, np.diff(kind[order]) > 0)


def _repeats(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges of one bucket that a smaller document has too."""
    found, docs, sizes, times, places, text = [], [], [], [], [], []
    for strings, n, size, packed in zip(*(table[c].to_pylist() for c in ("strings", "places", "size", "packed"))):
        if not strings:
            found.append(np.frombuffer(pa.decompress(packed, 24 * n, "zstd", asbytes=True), np.int64).reshape(3, -1))
            continue
        raw, k = pa.decompress(packed, size, "zstd", asbytes=True), strings
        docs.append(np.frombuffer(raw, np.int64, k))
        sizes.append(np.frombuffer(raw, np.int32, k, 8 * k))
        times.append(np.frombuffer(raw, np.int32, k, 12 * k))
        places.append(np.frombuffer(raw, np.int32, n, 16 * k))
        text.append(raw[16 * k + 4 * n :])
    if docs:
        doc, size, time, place = np.concatenate(docs), np.concatenate(sizes).astype(np.int64), np.concatenate(times).astype(np.int64), np.concatenate(places)
        flat = b"".join(text)
        packed = np.frombuffer(flat, np.uint8)
        starts = np.append(0, np.flatnonzero(packed == 32) + 1)
        hashes = word_hashes(packed, starts)
        count = size - window + 1
        string = np.repeat(np.arange(len(doc)), count)
        inner = np.arange(len(string)) - np.repeat(np.cumsum(count) - count, count)
        order, new = _same_windows(flat, starts, hashes, (np.cumsum(size) - size)[string] + inner, window)
        least = np.minimum.reduceat(doc[string[order]], np.flatnonzero(new))
        later = np.empty(len(string), bool)
        later[order] = doc[string[order]] > least[np.cumsum(new) - 1]
        before, after = np.append(False, later[:-1]) & (inner > 0), np.append(later[1:], False) & (inner < count[string] - 1)
        a, b = np.flatnonzero(later & ~before), np.flatnonzero(later & ~after)
        k = time[string[a]]
        spread = np.repeat(np.arange(len(a)), k)
        at = place[(np.cumsum(time) - time)[string[a]][spread] + np.arange(len(spread)) - np.repeat(np.cumsum(k) - k, k)]
        found.append(np.stack([doc[string[a]][spread], at + inner[a][spread], at + inner[b][spread] + window]).astype(np.int64))
    return _merged(*np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1))


def repeated_ranges(docs: DataFrame, *, id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """``id`` and ``ranges`` (``first`` and ``last``, exclusive, by word from 0)
    of the words that lie in a window which a document with a smaller id has
    too.  Documents without such words do not appear."""
    source = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    total = source.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint")), F.lit(0))).first()[0]
    buckets = total // BUCKET_BYTES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}
        for batch in batches:
            every, ids = texts(batch, "text"), batch.column("id").to_numpy()
            for a, b in portions(every, _PORTION_BYTES):
                rows = list(_strings(ids[a:b], every[a:b], window, buckets, sent))
                if rows:
                    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "strings", "places", "size", "packed"])

    parts = buckets // 4 + 1

    def search(table: pa.Table) -> pa.Table:
        """Packs what a bucket finds by the part that its document belongs to."""
        found = np.stack(_repeats(table, window))
        part = (mixed(found[0].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        numbers, firsts = np.unique(part[order], return_index=True)
        packed = [np.ascontiguousarray(x).tobytes() for x in np.split(found[:, order], firsts[1:], axis=1)][: len(numbers)]
        return pa.table({"part": numbers, "ranges": pa.array(packed, pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        """One row for each document of a part."""
        doc, first, last = _merged(*np.concatenate([np.frombuffer(x, np.int64).reshape(3, -1) for x in table["ranges"].to_pylist()], axis=1))
        new = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        ranges = pa.StructArray.from_arrays([pa.array(first), pa.array(last)], ["first", "last"])
        return pa.table({id: doc[new], "ranges": pa.ListArray.from_arrays(np.append(new, len(doc)).astype(np.int32), ranges)})

    found = source.mapInArrow(pack, _PACKED).groupBy("bucket").applyInArrow(search, "part bigint, ranges binary")
    return found.groupBy("part").applyInArrow(gather, f"`{id}` bigint, ranges array<struct<first:bigint,last:bigint>>")


def _without(text: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """``text`` without the words in ``ranges``, and how many those are."""
    spans = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(spans) + 1, bool)
    for r in ranges:
        gone[r["first"] : r["last"]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)))
    kept, at = [], 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(text[at : spans[a][0]])
        at = spans[b][0] if b < len(spans) else len(text)
    return b"".join([*kept, text[at:]]), int(gone.sum())


def remove_repeats(docs: DataFrame, *, id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """The documents, in their own columns, without words that lie in a window
    of ``window`` words which a document with a smaller id has too.

    Windows are judged on the texts as given, so a passage stays in the first
    document that has it.  Every document comes back, if need be with an empty
    text; untouched texts, null ones too, stay as they are, and so do rows
    without an id.  An id stands for one text; exact repeats of a row are
    treated alike.
    """
    found = repeated_ranges(docs, id=id, text=text, window=window).select(F.col(id).alias("_id"), F.col("ranges").alias("_ranges"))
    names, plain = docs.columns, numbered_columns(docs)
    joined = plain.join(found, plain[names.index(id)] == found["_id"], "left").drop("_id")
    place = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, ranges = batch.columns
            values = columns[place].to_pylist()
            columns[place] = pa.array([_without(v.encode(), r)[0].decode() if r and v else v for v, r in zip(values, ranges.to_pylist())], columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(run, docs.schema)


def digest(docs: DataFrame, *, id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """What ``remove_repeats`` does to each document: ``n_words``,
    ``n_removed`` and the SHA-256 of the kept words joined by one space."""
    found = repeated_ranges(docs, id=id, text=text, window=window).select(F.col(id).alias("_id"), F.col("ranges").alias("_ranges"))
    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    joined = source.join(found, F.col("id") == F.col("_id"), "left").select("id", "text", "_ranges")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, r in zip(texts(batch, "text"), batch.column("_ranges").to_pylist()):
                kept, removed = _without(t, r) if r else (t, 0)
                left = kept.split()
                out.append((len(left) + removed, removed, hashlib.sha256(b" ".join(left)).hexdigest()))
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], names=[id, "n_words", "n_removed", "kept_sha256"])

    return joined.mapInArrow(run, f"`{id}` {source.schema['id'].dataType.simpleString()}, n_words bigint, n_removed bigint, kept_sha256 string")
