"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked when few of their 64 bits differ.  Cut into parts,
linked fingerprints agree in all but as many parts as bits may differ, so each
combination of that many parts makes a shard of candidates.  A shard is a
BK-tree: a child hangs at the Hamming distance to its parent, and a search
follows only the edges within the radius.  Shards travel by shuffle, never
through the driver, and pass on a spanning forest of their links, not all
pairs; connected components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import LOWER, portions, texts, words
from encore.session import materialize

# Fingerprints that one task searches at a time, unless a shard has more.
GROUP_ROWS = 20_000
# Pairs of a search that are looked at together.
_FRONTIER = 1 << 20


def simhash(items: list[bytes], shingle: int = 4) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if it is set in over half of
    the hashes of the lower-cased word shingles, repeats included."""
    packed, starts, firsts = words([t.translate(LOWER) for t in items])
    flat, out = packed.tobytes(), np.zeros(len(items), np.uint64)
    for k, (a, b) in enumerate(zip(firsts.tolist(), firsts[1:].tolist())):
        n = min(shingle, b - a)
        if n:
            cuts = starts[a : b + 1].tolist()
            pieces = [flat[i : j - 1] for i, j in zip(cuts, cuts[n:])]
            h = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64, len(pieces))
            ones = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            out[k] = np.packbits(2 * ones > len(h), bitorder="little").view(np.uint64)[0]
    return out


def fingerprints(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed number) of each
    document; a text without words has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = texts(batch, "text")
            found = [simhash(every[a:b], shingle) for a, b in portions(every)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))], names=[id, "fingerprint"])

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"`{id}` {source.schema['id'].dataType.simpleString()}, fingerprint bigint")


class BKForest:
    """BK-trees over different fingerprints, one for each value of ``tree``."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        self.prints = prints
        n = len(prints)
        self.parent, self.edge = np.full(n, -1), np.zeros(n, np.int64)
        _, root, of = np.unique(tree, return_index=True, return_inverse=True)
        self.root = root[of]
        self.levels = [root]
        rest = np.flatnonzero(self.root != np.arange(n))
        at = self.root[rest]
        while len(rest):
            d = self._distance(rest, at)
            _, first, of = np.unique(at * 65 + d, return_index=True, return_inverse=True)
            child = rest[first]
            self.parent[child], self.edge[child] = at[first], d[first]
            self.levels.append(child)
            at = child[of]
            stay = at != rest
            rest, at = rest[stay], at[stay]
        self.children = np.flatnonzero(self.parent >= 0)
        key = self.parent[self.children] * 65 + self.edge[self.children]
        order = np.argsort(key)
        self.children, self.keys = self.children[order], key[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def components(self, radius: int) -> np.ndarray:
        """For each fingerprint one that stands for all it is linked with in
        its tree, directly or through others."""
        label = np.where((self.parent >= 0) & (self.edge <= radius), self.parent, np.arange(len(self.prints)))
        label = self._settled(label)
        for some in np.array_split(np.arange(len(self.prints)), len(self.prints) // 8192 + 1):
            # Below a node whose whole subtree is in the searcher's component
            # there is nothing left to link.
            low, high = label.copy(), label.copy()
            for level in reversed(self.levels[1:]):
                np.minimum.at(low, self.parent[level], low[level])
                np.maximum.at(high, self.parent[level], high[level])
            waiting = [(some, self.root[some])]
            while waiting:
                who, node = waiting.pop()
                if len(who) > _FRONTIER:
                    half = len(who) // 2
                    waiting += [(who[:half], node[:half]), (who[half:], node[half:])]
                    continue
                new = (low[node] != high[node]) | (low[node] != label[who])
                who, node = who[new], node[new]
                if not len(who):
                    continue
                d = self._distance(who, node)
                near = d <= radius
                label = self._linked(label, who[near], node[near])
                a = np.searchsorted(self.keys, node * 65 + np.maximum(d - radius, 0))
                b = np.searchsorted(self.keys, node * 65 + np.minimum(d + radius, 64), "right")
                size = b - a
                inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                waiting.append((np.repeat(who, size), self.children[np.repeat(a, size) + inner]))
        return label

    @staticmethod
    def _settled(label: np.ndarray) -> np.ndarray:
        while not np.array_equal(label, further := label[label]):
            label = further
        return label

    def _linked(self, label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        while len(a):
            x, y = label[a], label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            if len(a):
                label = label.copy()
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                label = self._settled(label)
        return label


def _shards(print_: Column, distance: int, count: int) -> Column:
    """The shards of a fingerprint: one for each combination of parts in which
    it agrees with all that differ in at most ``distance`` bits.  More
    fingerprints take more parts, which keeps the trees small."""
    parts = distance + 1
    while parts < 2 * distance and count >> (64 * (parts - distance) // parts) > 2048:
        parts += 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(((1 << b) - (1 << a)) for a, b in some) for some in combinations(list(zip(cuts, cuts[1:])), parts - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("which"), print_.bitwiseAND(F.lit(m).cast("bigint")).alias("bits")) for i, m in enumerate(signed)])


def _links(nodes: DataFrame, distance: int) -> DataFrame:
    """A spanning forest (``a``, ``b``) of the links between the nodes of each
    shard.  ``nodes``: different fingerprints with the node's number."""
    count = nodes.count()
    sharded = nodes.select("node", "fingerprint", F.explode(_shards(F.col("fingerprint"), distance, count)).alias("shard"))
    groups = max(1, 5 * count // GROUP_ROWS)
    sharded = sharded.select("node", "fingerprint", F.xxhash64("shard").alias("tree")).withColumn("part", F.pmod("tree", F.lit(groups)))

    def search(table: pa.Table) -> pa.Table:
        node, tree = table["node"].to_numpy(), table["tree"].to_numpy()
        label = BKForest(table["fingerprint"].to_numpy().view(np.uint64), tree).components(distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": node[linked], "b": node[label[linked]]})

    return sharded.groupBy("part").applyInArrow(search, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that is reachable) for
    every node of ``links`` (``a``, ``b``) but the smallest of each component.

    Every pass hangs the larger neighbours of a node, then the smaller ones, on
    the smallest; the links become stars in a few passes, whatever their shape.
    Minima are combined before the shuffle, so a node with many links is no
    burden.
    """
    star = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = lambda df: df.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
    before = state(star)
    while before[0]:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        star = materialize(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        now = state(star)
        if now == before:
            break
        before = now
    return star.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of each document: the
    smallest id that links of at most ``distance`` differing bits lead to.

    Texts without words (null and empty ones too) have fingerprint 0 and are
    linked like any other.  Rows that share an id are one document with several
    fingerprints only if their texts differ; each row comes back.  Ids are
    whole numbers; a row without one links others but is no one's component.
    """
    prints = materialize(fingerprints(docs, id=id, text=text, shingle=shingle).withColumnRenamed(id, "_id"))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("_id").cast("bigint").alias("least")).withColumn("node", F.coalesce("least", F.lit((1 << 63) - 1))))
    found = connected_components(_links(nodes, distance))
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "least").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("_id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents, in their own columns, but of each group of near
    duplicates only the one with the smallest id.  Rows without an id stay."""
    found = near_duplicates(docs, id=id, text=text, shingle=shingle, distance=distance)
    extra = found.where(F.col(id) != F.col("component_id")).select(F.col(id).alias("_extra")).distinct()
    return docs.join(extra, docs[id] == extra["_extra"], "left_anti")


def hexadecimal(print_: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(print_), 16, "0"))
