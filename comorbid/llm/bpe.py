"""Byte-level BPE encoding and decoding, without regular expressions.

Byte-level vocabularies split a text before merging, by this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Here a small automaton finds the same boundaries for many texts at once.  Each code point
becomes a symbol: its class, with white space and contractions told apart by the characters
that follow.  A symbol maps every state to a next state, and such maps compose associatively: a
long array is cut into blocks, the blocks' maps are computed side by side, a prefix scan gives
each block's first state, and a second sweep marks the boundaries.  The slices between them are
merged once per distinct slice and cached.

Ids are held as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from comorbid.llm.common import schema_with

_LETTER, _NUMBER, _OTHER, _SHORT, _LONG, _GLUE, _BLANKS, _BLANK, _END = range(9)
_SPACE, _WHITE = 9, 10  # classes that depend on what follows

#: Code points with the property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters and numbers of Unicode 16, as first and last code point; older tables lack them.
_NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
_NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]
#: Follows each text in the joined array; not a code point.
_SENTINEL = 0x110000
#: Code points scanned together, and in a block.
_CHUNK, _BLOCK = 1 << 20, 256
#: Longest slice, in bytes, that is merged together with others.
_TOGETHER = 100
#: Distinct slices kept with their ids.
CACHED_SLICES = 400_000


@lru_cache(1)
def _classes() -> np.ndarray:
    letters = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((letters.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(_SENTINEL)),
                        np.uint8, _SENTINEL)
    for kind, ranges in ((_LETTER, _NEW_LETTERS), (_NUMBER, _NEW_NUMBERS)):
        for first, last in ranges:
            table[first:last + 1] = kind
    table[_WHITE_SPACE] = _WHITE
    table[0x20] = _SPACE
    return np.append(table, np.uint8(_END))


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and 'a slice starts here', by state * 9 + symbol.

    States 0 to 2: inside letters, numbers, other marks; 3: after a space that the next slice
    takes in; 4: inside white space; 5 and 6: one or two characters of a contraction to come;
    7: nothing open.
    """
    opened = {_LETTER: 0, _NUMBER: 1, _OTHER: 2, _SHORT: 5, _LONG: 6, _GLUE: 3, _BLANKS: 4, _BLANK: 7, _END: 7}
    marks = (_OTHER, _SHORT, _LONG)  # an apostrophe inside a run, or after a space, is a mark
    step, starts = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    for state in range(8):
        for symbol in range(9):
            step[state, symbol] = opened[symbol]
    for state, symbols in {0: (_LETTER,), 1: (_NUMBER,), 2: marks, 3: (_LETTER, _NUMBER, *marks), 4: (_BLANKS,)}.items():
        for symbol in symbols:
            starts[state, symbol] = False
            step[state, symbol] = 2 if symbol in marks else opened[symbol]
    step[5, :], step[6, :], starts[5:7, :] = 7, 5, False
    return step.ravel(), starts.ravel()


@lru_cache(1)
def _by_follower() -> np.ndarray:
    """Symbol of a code point, by its class * 16 + the class of the next one."""
    table = np.repeat(np.arange(16, dtype=np.uint8), 16).reshape(16, 16)
    table[_SPACE:_WHITE + 1] = _BLANKS
    table[_SPACE, :_END], table[_WHITE, :_END] = _GLUE, _BLANK  # the last one before something else
    return table.ravel()


def _symbols(points: np.ndarray) -> np.ndarray:
    kind = _classes()[points]
    symbols = _by_follower()[(kind << 4) + np.append(kind[1:], np.uint8(_END))]
    at = np.flatnonzero(points == ord("'"))
    one, two = points[at + 1], points[np.minimum(at + 2, len(points) - 1)]
    symbols[at[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
    pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[at[pairs[0] | pairs[1] | pairs[2]]] = _LONG
    return symbols


def boundaries(points: np.ndarray) -> np.ndarray:
    """Where slices start in an array of code points in which ``_SENTINEL`` ends each text."""
    step, starts = _automaton()
    blocks = -(-len(points) // _BLOCK)
    symbols = np.full(blocks * _BLOCK, _END, np.uint8)
    symbols[:len(points)] = _symbols(points)
    # Two symbols at a time: a map for each of their 81 pairs, from state to state.
    pairs = symbols[0::2].astype(np.intp) * 9 + symbols[1::2]
    columns = np.ascontiguousarray(pairs.reshape(blocks, _BLOCK // 2).T) * 8
    one, two = np.divmod(np.arange(81), 9)
    state = np.arange(8)
    middle = step[state[None, :] * 9 + one[:, None]]
    double = step[middle.astype(np.intp) * 9 + two[:, None]].ravel().astype(np.intp)
    begins = np.stack([starts[state[None, :] * 9 + one[:, None]], starts[middle.astype(np.intp) * 9 + two[:, None]]], axis=-1).reshape(-1, 2)

    maps = np.tile(state[:, None], (1, blocks))
    for column in columns:
        maps = double.take(maps + column)
    shift = 1
    while shift < blocks:  # map i becomes the composition of the maps of blocks 0 to i
        maps[:, shift:] = np.take_along_axis(maps[:, shift:], maps[:, :-shift], axis=0)
        shift *= 2
    state = np.append(7, maps[7, :-1])
    marks = np.empty((_BLOCK // 2, blocks, 2), bool)
    for row, column in zip(marks, columns):
        at = state + column
        row[:] = begins[at]
        state = double.take(at)
    return np.flatnonzero(marks.transpose(1, 0, 2).ravel()[:len(points)])


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """A vocabulary with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: the adjacent parts with the lowest rank are merged, leftmost first, to the end.

    A priority queue keeps the work near-linear in the slice's length.
    """
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at i
    queue = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, end = heapq.heappop(queue)
        middle = ends[i]
        if middle < 0 or middle >= n or ends[middle] != end:
            continue  # a part of the pair has changed meanwhile
        ends[i], ends[middle] = end, -1
        if end < n:
            before[end] = i
            if (rank := ranks.get(piece[i:ends[end]])) is not None:
                heapq.heappush(queue, (rank, i, ends[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(queue, (rank, left, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return ids


class Merger:
    """Merges many slices at once; keeps the ids of those it has seen, as bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.seen = ranks, {}
        self.none = np.int64(1 << 40)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {(ranks[t[:k]] << 32) + ranks[t[k:]]: r for t, r in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], self.none << 20)
        self.merged = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], self.none)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.merged[at], self.none)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Every step merges one pair in each unfinished slice."""
        out: list[bytes] = [b""] * len(pieces)
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(ids), self.none)  # of each part with the next one
        same = np.flatnonzero(owner[:-1] == owner[1:])
        rank[same] = self._rank(ids[same], ids[same + 1])
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(np.append(first, len(ids)))
            least = np.minimum.reduceat(rank, first)
            if (done := least == self.none).any():
                ended = np.repeat(done, size)
                raw, at = ids[ended].astype("<u4").tobytes(), 0
                for piece, n in zip(owner[first[done]].tolist(), (4 * size[done]).tolist()):
                    out[piece] = raw[at:at + n]
                    at += n
                ids, owner, rank = ids[~ended], owner[~ended], rank[~ended]
                least, size = least[~done], size[~done]
            hit = np.flatnonzero(rank == np.repeat(least, size))
            hit = hit[np.append(True, owner[hit[1:]] != owner[hit[:-1]])[:len(hit)]]
            ids[hit] = rank[hit]
            stay = np.ones(len(ids), bool)
            stay[hit + 1] = False
            ids, owner, rank = ids[stay], owner[stay], rank[stay]
            hit = hit - np.arange(len(hit))
            rank[hit] = self.none
            changed = np.concatenate([hit, hit[hit > 0] - 1])
            changed = changed[changed < len(ids) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self._rank(ids[changed], ids[changed + 1])
        return out

    def ids(self, pieces: list[str]) -> dict[str, bytes]:
        """A dictionary that holds the ids of all ``pieces``, at least."""
        if len(self.seen) > CACHED_SLICES:
            self.seen = {}
        fresh = list(set(pieces) - self.seen.keys())
        raw = [p.encode() for p in fresh]
        short = [i for i, p in enumerate(raw) if len(p) <= _TOGETHER]
        for i, ids in zip(short, self.merge([raw[i] for i in short])):
            self.seen[fresh[i]] = ids
        for i in set(range(len(raw))).difference(short):
            self.seen[fresh[i]] = np.array(merge_long(raw[i], self.ranks), "<u4").tobytes()
        return self.seen


@lru_cache(1)
def _merger(vocabulary: bytes) -> Merger:
    """One for each worker process, which keeps it for its later tasks."""
    return Merger(parse_ranks(vocabulary))


def encode_texts(texts: list[str], merger: Merger) -> list[bytes]:
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    points[ends] = _SENTINEL
    starts = boundaries(points)
    cuts = np.searchsorted(starts, ends).tolist()
    starts = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)])]
    ids, out, first = merger.ids(pieces), [], 0
    for cut in cuts:  # pieces[cut] is the text's sentinel
        out.append(b"".join([ids[p] for p in pieces[first:cut]]))
        first = cut + 1
    return out


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``documents`` with ``ids``, the token ids of each whole text.

    ``ranks_file`` is read by the driver and sent to the executors.  A null or empty text has no
    ids.  Text that looks like a special token is ordinary text.  A column named ``ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_read(ranks_file))  # a vocabulary, about 1 MB
    documents = documents.drop("ids")
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(shared.value)
        for batch in batches:
            ids: list[bytes] = []
            held, size = [], 0
            for text in batch.column(place):
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size >= _CHUNK:
                    ids += encode_texts(held, merger)
                    held, size = [], 0
            if held:
                ids += encode_texts(held, merger)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    return documents.mapInArrow(run, schema_with(documents, "ids", T.BinaryType()))


def decode_ids(ids: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> bytes:
    """Bytes of the ids: each token is a slice of ``tokens`` that starts at its offset."""
    if not len(ids):
        return b""
    start, size = offsets[ids], offsets[ids + 1] - offsets[ids]
    ends = np.cumsum(size)
    return tokens[np.repeat(start - ends + size, size) + np.arange(ends[-1])].tobytes()


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids stand for; null for null ids."""
    ranks = parse_ranks(_read(ranks_file))
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    table = (np.frombuffer(b"".join(by_id), np.uint8), np.cumsum([0, *map(len, by_id)]))
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    encoded = encoded.drop("decoded")
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, offsets = shared.value
        for batch in batches:
            out = [None if (raw := x.as_py()) is None else decode_ids(np.frombuffer(raw, "<u4").astype(np.int64), tokens, offsets)
                   for x in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema_with(encoded, "decoded", T.BinaryType()))
