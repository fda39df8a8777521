"""The prefix trie of conversations: which openings they share, and how many
characters need no second reading when shared openings are kept.

Every turn is reduced to a digest, so conversations become short keys.  The keys
are sorted and cut into range shards.  A task gives the turns of its shard
numbers, inserts the conversations into a ternary search tree, medians first so
that siblings stay balanced, and sums up each node from the leaves to the root
without recursion.  Only nodes on a shard's first and last path can lie in other
shards too; these few are merged in key order at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import named
from encore.session import broadcast_if_small, materialize

# Turns in a range shard, about.
SHARD_TURNS = 200_000
_DIGEST = 16
# Ids of members in one row of a boundary node.
_IDS = 1000

_NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
# Nodes that lie in one shard only are finished; their parent may not be, then
# ``parent_step`` is its place among the shard's boundary nodes.  Boundary nodes
# have a ``step``, the digest and length of their turn, and the ids that end there.
_FOUND = f"{_NODE}, shard int, parent_step int, step int, digest binary, chars bigint, ends string"
_MERGED = f"{_NODE}, shard int, step int, parent_shard int, parent_step int, once boolean"


class TurnTree:
    """A trie over numbered turns whose sibling nodes form a search tree."""

    def __init__(self) -> None:
        # Of each node: its turn's number and length, the siblings below and
        # above it, its first child, its parent and its depth.
        self.code, self.chars, self.low, self.high, self.down, self.up, self.depth = [-1], [0], [0], [0], [0], [0], [0]

    def _new(self, code: int, chars: int, parent: int) -> int:
        for column, value in zip((self.code, self.chars, self.low, self.high, self.down, self.up, self.depth), (code, chars, 0, 0, 0, parent, self.depth[parent] + 1)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int], chars: list[int]) -> int:
        """The node of that sequence of turns."""
        node = 0
        for code, length in zip(codes, chars):
            side, at = self.down, node
            while side[at] and self.code[side[at]] != code:
                at = side[at]
                side = self.low if code < self.code[at] else self.high
            if not side[at]:
                side[at] = self._new(code, length, node)
            node = side[at]
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while node:
            node = self.up[node]
            found.append(node)
        return found[::-1]


def _medians_first(n: int) -> Iterator[int]:
    waiting = [(0, n)]
    while waiting:
        a, b = waiting.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            waiting += [(a, middle), (middle + 1, b)]


def _shard_nodes(shard: int, ids: list[int], keys: list[bytes], chars: list[list[int]]) -> Iterator[tuple]:
    """The nodes of one shard, whose conversations are given in key order."""
    firsts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
    turns = {i: [keys[i][a : a + _DIGEST] for a in range(0, len(keys[i]), _DIGEST)] for i in firsts}
    words = sorted(set().union(*turns.values()))
    number = {w: k for k, w in enumerate(words)}
    tree, ends = TurnTree(), {}
    for k in _medians_first(len(firsts)):
        i = firsts[k]
        ends[tree.insert([number[w] for w in turns[i]], chars[i])] = ids[i : firsts[k + 1] if k + 1 < len(firsts) else len(ids)]
        if k == 0:
            first = tree.path(next(reversed(ends)))
        if k == len(firsts) - 1:
            last = tree.path(next(reversed(ends)))
    step = {node: s for s, node in enumerate(dict.fromkeys([*first, *last]))}
    size = len(tree.code)
    members, least, children, leaves, saved = [0] * size, [None] * size, [0] * size, [0] * size, [0] * size
    for node, own in ends.items():
        members[node], least[node] = len(own), own[0]
    # Children are newer than their parents, so this runs from the leaves up.
    for node in range(size - 1, -1, -1):
        parent = tree.up[node]
        if node:
            members[parent] += members[node]
            least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])
        if node not in step:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.chars[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    for node in range(size):
        own = ends.get(node, [])
        if node not in step:
            parent, known = tree.up[node], tree.up[node] not in step
            sha = hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
            yield least[node], tree.depth[node], least[parent] if known else None, members[node], children[node], leaves[node], saved[node], sha, shard, None if known else step[parent], None, None, None, None
    for node, s in step.items():
        own, digest = ends.get(node, []), words[tree.code[node]] if node else b""
        for a in range(0, max(1, len(own)), _IDS):
            sums = (0, 0, 0, 0) if a else (members[node], children[node], leaves[node], saved[node])
            yield least[node], tree.depth[node], None, *sums, None, shard, None, s, digest, tree.chars[node], ",".join(map(str, own[a : a + _IDS])) or None


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])


class _Open:
    """A boundary node that later shards may add to."""

    def __init__(self, digest: bytes, chars: int):
        self.digest, self.chars, self.least = digest, chars, None
        self.members = self.children = self.leaves = self.saved = 0
        self.hash, self.some, self.places = hashlib.sha256(), False, []


def _merge(rows: Iterator[dict]) -> Iterator[tuple]:
    """Joins the boundary nodes of all shards, given in the order of their
    keys.  Only the path to the newest node is held."""
    path: list[_Open] = []

    def close(depth: int) -> Iterator[tuple]:
        while len(path) > depth:
            node = path.pop()
            leaves, saved = node.leaves or 1, node.saved + (node.members - 1) * node.chars
            above = path[-1].places[0] if path else (None, None)
            if path:
                path[-1].children += 1
                path[-1].leaves += leaves
                path[-1].saved += saved
            for k, place in enumerate(node.places):
                yield node.least, len(path), None, node.members, node.children, leaves, saved, node.hash.hexdigest(), *place, *above, k == 0

    for r in rows:
        depth = r["depth"]
        if depth >= len(path) or path[depth].digest != r["digest"]:
            yield from close(depth)
            path.append(_Open(r["digest"], r["chars"]))
        node = path[depth]
        node.members += r["n_convs"]
        node.children += r["n_children"]
        node.leaves += r["n_leaves"]
        node.saved += r["saved_tokens"]
        node.least = r["conv_id"] if node.least is None else min(node.least, r["conv_id"])
        if r["ends"]:
            node.hash.update((("," if node.some else "") + r["ends"]).encode())
            node.some = True
        if not node.places or node.places[-1] != (r["shard"], r["step"]):
            node.places.append((r["shard"], r["step"]))
    yield from close(0)


def prefix_trie(conversations: DataFrame, *, id: str = "conv_id", messages: str = "messages", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every sequence of turns with which a conversation begins,
    the empty one included.

    ``messages`` is an array of structs with ``role`` and ``text``; null arrays
    have no turns, null roles and texts are empty.  Columns: ``conv_id``, the
    smallest id that begins so; ``depth``, the number of turns;
    ``parent_conv_id``, the same of the sequence without its last turn (null for
    the empty one); ``n_convs``; ``n_children``, the different next turns;
    ``n_leaves``, the longest continuations; ``saved_tokens``, the characters of
    last turns in the whole subtree that are repeats; and ``ends_sha256``, the
    SHA-256 of the ids that end here, ascending and joined by commas.

    Rows without an id are left out; rows that share an id count each.  Without
    conversations there is no row.
    """
    turn = lambda m: F.substring(F.sha2(F.concat(F.length(F.coalesce(m["role"], F.lit(""))).cast("string"), F.lit(":"), F.coalesce(m["role"], F.lit("")), F.coalesce(m["text"], F.lit(""))), 256), 1, 2 * _DIGEST)
    told = F.coalesce(named(messages), F.array().cast("array<struct<role:string,text:string>>"))
    keys = materialize(
        conversations.select(
            named(id).cast("bigint").alias("id"),
            F.unhex(F.array_join(F.transform(told, turn), "")).alias("key"),
            F.transform(told, lambda m: F.length(F.coalesce(m["text"], F.lit("")))).alias("chars"),
        ).where("id is not null")
    )
    shards = (keys.agg(F.coalesce(F.sum(F.size("chars") + 1), F.lit(0))).first()[0]) // shard_turns + 1
    # The id is part of the range, so many equal conversations spread over shards.
    ordered = keys.repartitionByRange(shards, "key", "id").sortWithinPartitions("key", "id").withColumn("shard", F.spark_partition_id())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pydict({"id": [], "key": [], "chars": [], "shard": []})])
        if table.num_rows:
            columns = (table[c].to_pylist() for c in ("id", "key", "chars"))
            yield from _batches(_shard_nodes(table["shard"][0].as_py(), *columns), _arrow(_FOUND))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_merge(r for batch in batches for r in batch.to_pylist()), _arrow(_MERGED))

    found = materialize(ordered.mapInArrow(build, _FOUND))
    # A few rows for each shard.
    boundary = found.where("step is not null").withColumn("first_end", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("shard", "step", "first_end").drop("first_end")
    merged = materialize(boundary.mapInArrow(merge, _MERGED))
    columns = [c.split()[0] for c in _NODE.split(", ")]
    nodes = found.where("step is null").select(*columns, F.col("shard").alias("_shard"), F.col("parent_step").alias("_step")).unionByName(
        merged.where("once").select(*columns, F.col("parent_shard").alias("_shard"), F.col("parent_step").alias("_step"))
    )
    parents = broadcast_if_small(merged.select(F.col("shard").alias("_shard"), F.col("step").alias("_step"), F.col("conv_id").alias("_parent")))
    return nodes.join(parents, ["_shard", "_step"], "left").select(*[F.coalesce(c, "_parent").alias(c) if c == "parent_conv_id" else F.col(c) for c in columns])
