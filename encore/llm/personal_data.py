"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in full.  A skip-chain conditional random
field adds what they miss, such as a phone number whose country code is given
once and left out later.  Its nodes are the words with digits or an at sign.
Neighbouring nodes share potentials, and so do distant ones that repeat or
resemble each other; loopy message passing makes their labels agree throughout
a document.  The field learns from the patterns' own finds; what they left out
though it repeats or resembles a find is no counterexample and teaches nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_batches, named, portions, texts

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"
# Documents with numbers that the field learns from, about, and nodes of each at most.
TRAINING_DOCUMENTS = 3000
TRAINING_NODES = 50
BITS = 14
# How far words that repeat or resemble each other are expected to agree (a log
# weight), before any text is seen.
AGREEMENT = 10.0
# How sure the field must be of a find of its own.
SURE = 0.9
# A clamped node's other labels.
_NEVER = -1e4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]\S*")
_NUMBERS = re.compile(rb"[0-9@]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _checksum_holds(digits: str) -> bool:
    """The Luhn check of card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and _checksum_holds(digits)


def _is_address(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def pattern_finds(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data written in full, in order.

    Of each kind the leftmost matches that don't overlap count.  The time is
    linear in the text, also for a single endless word.
    """
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    for m in _DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            size = sum(map(len, parts[i : i + 4])) + 3
            if _is_address(parts[i : i + 4]):
                found.append((at, 1, at + size))
            at += size + 1
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(_digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _nodes(text: str) -> list[tuple[int, int]]:
    """The words with digits or an at sign."""
    found, free = [], 0
    for m in _MARKED.finditer(text):
        start = m.start()
        while start > free and not text[start - 1].isspace():
            start -= 1
        found.append((start, m.end()))
        free = m.end()
    return found


def _shape(word: str) -> str:
    return re.sub("a+", "a", "".join("9" if c.isdecimal() else "a" if c.isalpha() else c for c in word[:60]))


def _features(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a node: always the same number of them."""
    word = text[start:end]
    digits, core = _digits(word), word.strip(".,;:!?\"'()[]{}<>#$%&*")
    before = text[max(0, start - 30) : start].split()
    after = text[end : end + 30].split()
    said = (
        "any",
        f"shape {_shape(core)}",
        f"digits {min(len(digits), 20)} {'@' in word} {core.isdecimal()}",
        f"card {_is_card(digits)} {len(core) - len(digits)}" if len(core) < 30 else "long",
        f"address {_is_address(core.split('.'))}" if core.count(".") == 3 and core.replace(".", "").isascii() and core.replace(".", "").isdigit() else "no address",
        f"begins {word[:1] if not word[:1].isalnum() else ''}",
        f"before {_shape(before[-1].lower()) if before and any(c.isdecimal() for c in before[-1]) else before[-1].lower() if before else ''}",
        f"after {_shape(after[0]) if after and any(c.isdecimal() for c in after[0]) else ''}",
    )
    return [zlib.crc32(s.encode("utf-8", "replace")) & ((1 << BITS) - 1) for s in said]


class Graph:
    """The nodes of some documents and what joins them."""

    def __init__(self, items: list[str]):
        self.spans: list[tuple[int, int, int]] = []  # document, start, end
        self.base = [pattern_finds(t) for t in items]
        features, labels, chain, skip = [], [], [], []
        for d, text in enumerate(items):
            seen: dict[str, int] = {}
            finds, open_finds = self.base[d], 0
            for start, end in _nodes(text):
                i = len(self.spans)
                if i and self.spans[-1][0] == d and text[self.spans[-1][2] : start].isspace() and start - self.spans[-1][2] < 3:
                    chain.append((i - 1, i))
                self.spans.append((d, start, end))
                features.append(_features(text, start, end))
                while open_finds < len(finds) and finds[open_finds][2] <= start:
                    open_finds += 1
                labels.append(next((k + 1 for a, k, b in finds[open_finds : open_finds + 8] if a < end and b > start), 0))
                digits = _digits(text[start:end])
                same = text[start:end].strip(".,;:!?\"'()[]{}<>#$%&*").lower()
                # Each is joined to the one before it, so a group of n takes n - 1 edges.
                for key in {same, digits[-7:] if len(digits) > 6 else same}:
                    if key in seen:
                        skip.append((seen[key], i))
                    seen[key] = i
        self.features = np.array(features, np.int64).reshape(len(self.spans), -1)
        self.labels = np.array(labels, np.int64)
        self.chain = np.array(chain, np.int64).reshape(-1, 2)
        self.skip = np.unique(np.array(skip, np.int64).reshape(-1, 2), axis=0)


class PersonalDataField:
    """The potentials: of features and labels, of neighbouring labels, and of
    equal labels of nodes that repeat or resemble each other."""

    def __init__(self) -> None:
        n = len(KINDS) + 1
        self.weights, self.next, self.same = np.zeros((1 << BITS, n)), np.zeros((n, n)), np.full(n, AGREEMENT)

    def fit(self, features: np.ndarray, labels: np.ndarray, around: np.ndarray, steps: int = 200) -> PersonalDataField:
        """Maximises the pseudo-likelihood: the chance of each node's label given
        the labels ``around`` it (one-hot: of the node before, of the one after,
        and counts of those joined from afar)."""
        count, n = len(labels), len(self.same)
        if not count:
            self.weights[:, 0], self.same = 1, np.zeros(n)
            return self
        before, after, far = np.split(around, 3, axis=1)
        known, rate = np.eye(n)[labels], 1 / (2 + features.shape[1])
        now = expected = [self.weights, self.next, self.same]
        ahead = [x.copy() for x in now]
        for step in range(1, steps + 1):
            w, t, s = ahead
            score = w[features].sum(axis=1) + before @ t + after @ t.T + far * s
            score = np.exp(score - score.max(axis=1, keepdims=True))
            wrong = score / score.sum(axis=1, keepdims=True) - known
            slope = np.stack([np.bincount(features.ravel(), np.repeat(wrong[:, k], features.shape[1]), len(w)) for k in range(n)], 1)
            slopes = [slope, before.T @ wrong + wrong.T @ after, (far * wrong).sum(axis=0)]
            new = [x - rate * (g / count + 1e-5 * (x - e)) for x, e, g in zip(ahead, expected, slopes)]
            ahead = [b + (step - 1) / (step + 2) * (b - a) for a, b in zip(now, new)]
            now = new
        self.weights, self.next, self.same = now[0], now[1], np.maximum(now[2], 0)
        return self

    def beliefs(self, graph: Graph, rounds: int = 30) -> np.ndarray:
        """The probability of each label for each node, by loopy message
        passing; what the patterns found is certain."""
        n, edges = len(self.same), np.concatenate([graph.chain, graph.skip])
        own = self.weights[graph.features].sum(axis=1)
        own = np.where((graph.labels > 0)[:, None] & (np.arange(n) != graph.labels[:, None]), _NEVER, own)
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(edges))
        is_chain = np.arange(len(edges)) < len(graph.chain)
        pair = np.where(is_chain[:, None, None], self.next, np.diag(self.same))
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        sent = np.zeros((len(source), n))
        total = lambda: own + np.stack([np.bincount(target, sent[:, k], len(own)) for k in range(n)], 1)
        for _ in range(rounds if len(source) else 0):
            heard = (total()[source] - sent[back])[:, :, None] + pair
            top = heard.max(axis=1)
            new = top + np.log(np.exp(heard - top[:, None]).sum(axis=1))
            new -= new.max(axis=1, keepdims=True)
            change, sent = np.abs(new - sent).max(), (sent + new) / 2
            if change < 1e-3:
                break
        belief = total()
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def find(self, items: list[str]) -> list[list[tuple[int, int, int, bool]]]:
        """(start, kind, end, by pattern) of all personal data in each text."""
        graph = Graph(items)
        found = [[(*f, True) for f in finds] for finds in graph.base]
        if not len(graph.spans):
            return found
        belief = self.beliefs(graph)
        label = np.where(belief.max(axis=1) >= SURE, belief.argmax(axis=1), 0)
        joined, run = {tuple(e) for e in graph.chain.tolist()}, []
        for i in [*np.flatnonzero((label > 0) & (graph.labels == 0)).tolist(), None]:
            if run and (i is None or (run[-1], i) not in joined or label[i] != label[run[-1]]):
                d, start, end = *graph.spans[run[0]][:2], graph.spans[run[-1]][2]
                kind, word = int(label[run[0]]) - 1, items[d][start:end]
                start += len(word) - len(word.lstrip(".,;:!?\"')[]{}<>#$%&*-"))
                end -= len(word) - len(word.rstrip(".,;:!?\"'()[]{}<>#$%&*-"))
                if _plausible(kind, items[d][start:end]):
                    found[d].append((start, kind, end, False))
                run = []
            if i is not None:
                run.append(i)
        return [sorted(f) for f in found]


def _plausible(kind: int, text: str) -> bool:
    """Whether the text has what every find of its kind has."""
    digits = len(_digits(text))
    return (text.count("@") == 1, text.count(".") == 3 and digits >= 4, 12 <= digits <= 19, 7 <= digits <= 15)[kind]


def fit(docs: DataFrame, *, text: str = "text", training: int = TRAINING_DOCUMENTS) -> PersonalDataField:
    """Learns from about ``training`` of the documents that have numbers, chosen
    by a hash of their text.  Without any the field adds nothing."""
    rows = docs.select(named(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, training / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    n = len(KINDS) + 1

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in texts(batch, "text"):
                graph = Graph([t.decode("utf-8", "replace")])
                one, around = np.eye(n), np.zeros((len(graph.labels), 3 * n))
                a, b = graph.chain.T
                around[b, :n], around[a, n : 2 * n] = one[graph.labels[a]], one[graph.labels[b]]
                for a, b in (graph.skip.T, graph.skip.T[::-1]):
                    np.add.at(around[:, 2 * n :], a, one[graph.labels[b]])
                clear = np.flatnonzero((graph.labels > 0) | (around[:, 2 * n + 1 :].sum(axis=1) == 0))
                at = clear[np.unique(np.linspace(0, len(clear) - 1, min(len(clear), TRAINING_NODES)).astype(int))]
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(graph.features[at].tolist(), pa.list_(pa.int64())), pa.array(graph.labels[at]), pa.array(around[at].tolist(), pa.list_(pa.float64()))], names=["features", "label", "around"])

    # At most ``training * TRAINING_NODES`` rows, about.
    found = chosen.mapInArrow(learn, "features array<bigint>, label bigint, around array<double>").toArrow().combine_chunks()
    wide = lambda name, kind: np.array(found[name].to_pylist(), kind).reshape(found.num_rows, -1 if found.num_rows else 3)
    features, labels, around = wide("features", np.int64), found["label"].to_numpy(), wide("around", float)
    # Sums round alike whatever order the rows came in.
    order = np.lexsort(np.column_stack([around, features, labels]).T)
    return PersonalDataField().fit(features[order], labels[order], around[order])


def find_personal_data(docs: DataFrame, field: PersonalDataField, *, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``into``: an array of the
    personal data in it, with ``kind`` (one of ``KINDS``), ``start`` and ``end``
    (characters from 0, the end exclusive) and ``base`` (found by its pattern,
    not by the field), in order of start and kind.

    Null and empty texts hold nothing.  An existing column ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, into)]
    source = docs.select(*map(named, kept), named(text).alias(into))
    shared = docs.sparkSession.sparkContext.broadcast(field)
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = texts(batch, len(kept))
            spans: list[list[dict]] = [[] for _ in every]
            some = [i for i, t in enumerate(every) if _NUMBERS.search(t)]
            for a, b in portions([every[i] for i in some]):
                found = shared.value.find([every[i].decode("utf-8", "replace") for i in some[a:b]])
                for i, own in zip(some[a:b], found):
                    spans[i] = [{"kind": KINDS[k], "start": start, "end": end, "base": base} for start, k, end, base in own]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, pa.list_(struct))], names=[*kept, into])

    return map_batches(source, run, source.withColumn(into, F.array().cast(SPANS)).schema)
