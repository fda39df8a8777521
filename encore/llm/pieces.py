"""Subword encoding and decoding with a SentencePiece BPE vocabulary.

A text is cut into words before every run of spaces (no piece crosses such a
cut), and all words that a task has not met yet are encoded together: their
symbols lie in one flat array, each round finds every word's best-ranked pair,
merges its occurrences from the left and compacts the array, until no word has
a pair that the vocabulary knows.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_batches, named, portions, texts

SPACE = "▁"
_CHUNK = re.compile(" *[^ ]+| +")
_NONE = np.int64(1 << 40)
_GONE = -1
# Longer words merge pair by pair; rounds over a whole word would take a time
# that grows with its square.
LONG_WORD = 4096

# Words whose pieces a task remembers, and the longest word it remembers.
KEPT_WORDS = 400_000
KEPT_LENGTH = 64


def _replace_each(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _replace_each)


class PieceVocabulary:
    """The pieces of a SentencePiece BPE model that falls back to bytes and
    leaves the text as it is but for a leading space."""

    def __init__(self, path: str | None = None):
        """``path``: the model file; by default ``piece_bpe_32k.model`` in the
        folder that ``TOKENIZER_DIR`` names."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        every = range(model.vocab_size())
        self.pieces = [model.id_to_piece(i) for i in every]
        self.scores = [model.get_score(i) for i in every]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in every if model.is_byte(i)}
        self.hidden = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        if len(self.bytes) != 256 or model.decode(model.encode(" ﬁ  a ")) != " ﬁ  a ":
            raise ValueError("the model must fall back to bytes and not normalise its input")
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model has pieces that go on after a space")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_ready", "_known", "_joins", "_ranks")}

    def _prepare(self) -> None:
        """Tables derived from the pieces, made once in each process."""
        if hasattr(self, "_ready"):
            return
        n = len(self.pieces)
        plain = {p: i for i, p in enumerate(self.pieces) if i not in self.hidden and i not in set(self.bytes.values())}
        symbol = lambda s: plain.get(s, n + ord(s) if len(s) == 1 else None)
        ranks = {s: r for r, s in enumerate(sorted({self.scores[i] for i in plain.values()}, reverse=True))}
        self.rank = np.full(n, _NONE)
        for i in plain.values():
            self.rank[i] = ranks[self.scores[i]]
        shared = np.bincount(self.rank[list(plain.values())])
        pairs, self.alone = {}, np.zeros(n, bool)
        for p, i in plain.items():
            for k in range(1, len(p)):
                a, b = symbol(p[:k]), symbol(p[k:])
                if a is not None and b is not None:
                    pairs[a * (n + 0x110000) + b] = i
                    # A merge that makes a pair as good as itself must not be
                    # done in several places of a word at once.
                    for x in (a, b):
                        if x < n and self.rank[i] <= self.rank[x]:
                            self.alone[x] = True
        self.shared_rank = np.append(shared > 1, False)
        self.char = np.arange(n, n + 0x110000)
        for p, i in plain.items():
            if len(p) == 1:
                self.char[ord(p)] = i
        self._slots(pairs)
        self._joins, self._ranks = pairs, self.rank.tolist()
        self.surface = np.array([b"" if i in self.hidden else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)], object)
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.number = np.array([str(i) for i in range(n)], object)
        self._known: dict[str, bytes] = {}
        self._ready = True

    def _slots(self, pairs: dict[int, int]) -> None:
        """An open-addressing table of the pairs, for lookups by array."""
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1), np.full(1 << self.bits, -1)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slot] < 0
            at, first = np.unique(np.where(free, slot, -1), return_index=True)
            first = first[at >= 0]
            self.keys[slot[first]], self.values[slot[first]] = keys[first], values[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        keys = a * (len(self.pieces) + 0x110000) + b
        slot = self._slot(keys)
        at = self.keys[slot]
        out = np.where(at == keys, self.values[slot], -1)
        more = np.flatnonzero((at != keys) & (at >= 0))
        for step in range(1, self.probes):
            if not len(more):
                break
            slot = (self._slot(keys[more]) + step) & ((1 << self.bits) - 1)
            at = self.keys[slot]
            out[more] = np.where(at == keys[more], self.values[slot], -1)
            more = more[(at != keys[more]) & (at >= 0)]
        return out

    def _encode_words(self, items: list[str]) -> list[bytes]:
        """The ids of each word, given with its leading space marks, as the
        bytes of 32-bit numbers."""
        if not items:
            return []
        lengths = np.fromiter(map(len, items), np.int64, len(items))
        sym = self.char[np.frombuffer("".join(items).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ordered: dict[int, list[int]] = {}
        rank = np.append(self.rank, _NONE)

        def joined(sym: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
            """What the symbols at ``at`` make with the next ones."""
            out, inner = np.full(len(at), -1), at < len(sym) - 1
            i = at[inner]
            out[inner] = np.where(word[i] == word[i + 1], self._merged(sym[i], sym[i + 1]), -1)
            return out

        long = np.flatnonzero(lengths > LONG_WORD)
        if len(long):
            ends = np.cumsum(lengths)
            ordered |= {k: self._merge_in_order(sym[ends[k] - lengths[k] : ends[k]].tolist()) for k in long.tolist()}
            short = np.repeat(lengths <= LONG_WORD, lengths)
            sym, word = sym[short], word[short]
        made = joined(sym, word, np.arange(len(sym)))
        r = rank[made]
        while len(sym):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(sym)))
            best = np.minimum.reduceat(r, starts)
            # Words with equally ranked pairs of different kinds: one merge at a time.
            for k in np.flatnonzero(self.shared_rank[np.minimum(best, len(self.shared_rank) - 1)]):
                ordered[int(word[starts[k]])] = self._merge_in_order(sym[starts[k] : starts[k] + sizes[k]].tolist())
                best[k] = _NONE
            best = np.repeat(best, sizes)
            stay = best < _NONE
            if not stay.all():
                out = ~stay
                done.append((word[out], sym[out]))
                sym, word, made, r, best = sym[stay], word[stay], made[stay], r[stay], best[stay]
                if not len(sym):
                    break
            at = np.flatnonzero(r == best)
            # Of neighbouring occurrences every second one, from the left.
            new = np.append(True, np.diff(at) > 1)
            if not new.all():
                run = np.flatnonzero(new)
                at = at[(np.arange(len(at)) - run[np.cumsum(new) - 1]) % 2 == 0]
            at = at[~self.alone[made[at]] | np.append(True, word[at[1:]] != word[at[:-1]])]
            sym[at] = made[at]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            sym, word, made, r = sym[keep], word[keep], made[keep], r[keep]
            fresh = np.union1d(moved, moved[moved > 0] - 1) if len(moved) < len(sym) // 50 else np.flatnonzero(np.bincount(np.concatenate([moved, moved[moved > 0] - 1]), minlength=len(sym)))
            made[fresh] = joined(sym, word, fresh)
            r[fresh] = rank[made[fresh]]
        words, symbols = (np.concatenate([np.zeros(0, np.int32), *x]) for x in zip(*done)) if done else (np.zeros(0, np.int32),) * 2
        order = np.argsort(words, kind="stable")
        words, symbols = words[order], symbols[order].astype(np.int32)
        cuts = (4 * np.searchsorted(words, np.arange(len(items) + 1))).tolist()
        flat = symbols.tobytes()
        result = [flat[a:b] for a, b in zip(cuts, cuts[1:])]
        for k in np.unique(words[symbols >= len(self.pieces)]).tolist():
            ordered.setdefault(k, np.frombuffer(result[k], np.int32).tolist())
        for k, some in ordered.items():
            result[k] = np.array(self._spelled(some), np.int32).tobytes()
        return result

    def _spelled(self, symbols: list[int]) -> list[int]:
        """Ids for symbols, with bytes for characters without a piece."""
        n = len(self.pieces)
        return [i for s in symbols for i in ([s] if s < n else [self.bytes[b] for b in chr(s - n).encode("utf-8", "surrogatepass")])]

    def _merge_in_order(self, sym: list[int]) -> list[int]:
        """Merges one pair at a time: the best ranked, of these the leftmost.
        The places of all pairs wait in the order of their merging, so each
        merge costs the same however long the word is."""
        n = len(sym)
        row = np.array(sym, np.int64)
        joins, base, piece_rank = self._joins.get, len(self.pieces) + 0x110000, self._ranks
        made = [*self._merged(row[:-1], row[1:]).tolist(), -1]
        # The rank of the pair that begins at each place; without one, it is _NONE.
        none = int(_NONE)
        order = [piece_rank[m] if m >= 0 else none for m in made]
        waiting = [(r << 32) + i for i, r in enumerate(order) if r < none]
        heapq.heapify(waiting)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while waiting:
            r, i = divmod(heapq.heappop(waiting), 1 << 32)
            if order[i] != r:
                continue
            gone = after[i]
            sym[i], order[gone], after[i] = made[i], _GONE, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left < 0:
                    continue
                right, order[left] = after[left], none
                m = joins(sym[left] * base + sym[right], -1) if right < n else -1
                if m >= 0:
                    made[left], order[left] = m, piece_rank[m]
                    if piece_rank[m] < none:
                        heapq.heappush(waiting, (piece_rank[m] << 32) + left)
        return [s for s, r in zip(sym, order) if r != _GONE]

    def forget(self) -> None:
        """Frees the memory of the known words."""
        self._known = {}

    def encode(self, items: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        self._prepare()
        cut = []
        for t in items:
            t = t.replace(SPACE, " ")
            # Each word without its first space; the text's first one is added.
            cut.append([] if not t else t.split(" ") if "  " not in t and t[0] != " " else [c[1:] for c in _CHUNK.findall(" " + t)])
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        met = self._known
        new = sorted(set().union(*cut).difference(met), key=len)
        met.update(zip(new, self._encode_words([SPACE + w.replace(" ", SPACE) for w in new])))
        out = [np.frombuffer(b"".join(map(met.__getitem__, words)), np.int32) for words in cut]
        for w in reversed(new):
            if len(w) <= KEPT_LENGTH:
                break
            del met[w]
        return out

    def decode(self, items: list[np.ndarray]) -> list[str]:
        """The text of each list of ids; a byte that is no part of a
        character becomes U+FFFD."""
        self._prepare()
        out = []
        for ids in items:
            text = b"".join(self.surface[ids].tolist()).decode("utf-8", "replace-each-byte")
            # The space that encoding puts before a text.
            out.append(text[1:] if len(ids) and self.surface[ids[0]][:1] == b" " else text)
        return out


def encode(docs: DataFrame, vocabulary: PieceVocabulary, *, text: str = "text", ids: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with a column ``ids`` that holds the piece ids of each text
    and, if ``decoded`` names one, a column with the text decoded from them.

    A null or empty text has no ids and decodes to an empty text.  Existing
    columns with those names are replaced; all others come back as they are.
    """
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = texts(batch, text)
            for a, b in portions(every):
                found = shared.value.encode([t.decode("utf-8", "replace") for t in every[a:b]])
                part, again = batch.slice(a, b - a), [pa.array(shared.value.decode(found), pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(pa.int32())), *again], names=[*kept, ids, *([decoded] if decoded else [])])
        shared.value.forget()

    source = docs.select(*map(named, kept))
    added = {ids: F.array().cast("array<int>")} | ({decoded: F.lit("").cast("string")} if decoded else {})
    return map_batches(source, run, source.withColumns(added).schema)


def decode(docs: DataFrame, vocabulary: PieceVocabulary, *, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """``docs`` with a column ``text`` decoded from the ids in ``ids``; null
    ids give an empty text."""
    kept = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 200):
                part = batch.slice(a, 200)
                found = shared.value.decode([np.array(i or [], np.int32) for i in part.column(part.schema.get_field_index(ids)).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], names=[*part.schema.names, text])

    source = docs.select(*map(named, kept))
    return map_batches(source, run, source.withColumn(text, F.lit("").cast("string")).schema)


def digest(docs: DataFrame, vocabulary: PieceVocabulary, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of ids, the SHA-256 of the ids (decimal, joined
    by commas) and the SHA-256 of the text decoded from them, without moving
    either back to Spark.

    A null or empty text has no ids and decodes to an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda b: hashlib.sha256(b).hexdigest()
        for batch in batches:
            every, out = texts(batch, "text"), []
            for a, b in portions(every):
                ids = shared.value.encode([t.decode("utf-8", "replace") for t in every[a:b]])
                name = shared.value.number
                out += [(len(i), sha(",".join(name[i].tolist()).encode()), sha(t.encode())) for i, t in zip(ids, shared.value.decode(ids))]
            columns = list(zip(*out)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())], names=[id, "n_tokens", "ids_sha256", "decoded_sha256"])
        shared.value.forget()

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"`{id}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
