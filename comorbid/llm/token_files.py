"""Token ids in bit-packed files.

Each id takes the fewest bits that the vocabulary needs.  A file holds blocks of 4,096 ids, then
its documents and the blocks' offsets, then the length of that index:

    block 0 | block 1 | ... | document ids | document ends | block offsets | trailer

Integers are little-endian.  A block is a whole number of 64-bit words, and numpy unpacks it
with 64 vector operations, whatever the width.  Any run of ids is read by seeking to its first
block.

Tasks write to the shared folder under names of their own, and a table lists the files of the
attempts that succeeded, in order, so lost executors and repeated tasks leave no wrong ids.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comorbid.llm.common import spread, stored
from comorbid.session import run_dir

BLOCK = 4096
_TRAILER = struct.Struct("<8sIQQQ")  # magic, bits, ids, documents, start of the index
_MAGIC = b"idblocks"
#: Ids read and handed on together.
_READ_IDS = 1 << 20
#: Distinct words kept with their ids, about 200 bytes each.
CACHED_WORDS = 1_000_000
#: Marks that may follow a word; its ids are then those of the word and of the marks.
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
#: 1 for ASCII letters and digits, 2 for marks, 0 for other bytes; neighbours with the sum 3 can be parted.
_KINDS = np.array([2 if b in _MARKS else bytes([b]).isalnum() for b in range(256)], np.uint8)
#: Bytes of text encoded together.
_PART = 8 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Whole blocks of ids, each id in ``bits`` bits (1 to 32)."""
    rows = np.ascontiguousarray(ids.astype(np.uint64).reshape(-1, 64).T)
    words = np.zeros((bits, rows.shape[1]), np.uint64)
    for i, row in enumerate(rows):
        word, shift = divmod(i * bits, 64)
        words[word] |= row << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= row >> np.uint64(64 - shift)
    return words.T.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(np.frombuffer(packed, "<u8").reshape(-1, bits).T)
    rows = np.empty((64, words.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        rows[i] = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            rows[i] |= words[word + 1] << np.uint64(64 - shift)
    return (rows.T & np.uint64((1 << bits) - 1)).astype("<u4").ravel()


def address(path: str) -> str:
    """A path as pyarrow writes it; Spark has other names for S3."""
    return re.sub("^s3[an]://", "s3://", path)


def open_file(path: str, write: bool = False):
    """A file in any store that pyarrow knows, by address or absolute path."""
    store, name = fs.FileSystem.from_uri(address(path))
    if write:
        store.create_dir(os.path.dirname(name), recursive=True)
        return store.open_output_stream(name)
    return store.open_input_file(name)


class Writer:
    def __init__(self, path: str, bits: int):
        self.path, self.bits, self.out = path, bits, open_file(path, write=True)
        self.rest, self.ids = np.zeros(0, np.uint32), 0
        self.documents, self.ends = [], []

    def add(self, documents: list[int | None], ids: list[np.ndarray]) -> None:
        self.documents += documents
        self.ends += (self.ids + np.cumsum([len(x) for x in ids], dtype=np.int64)).tolist()
        self.ids = self.ends[-1] if self.ends else 0
        held = np.concatenate([self.rest, *ids])
        full = len(held) // BLOCK * BLOCK
        self.out.write(pack(held[:full], self.bits))
        self.rest = held[full:]

    def close(self) -> None:
        if len(self.rest):
            self.out.write(pack(np.pad(self.rest, (0, BLOCK - len(self.rest))), self.bits))
        size, blocks = BLOCK * self.bits // 8, -(-self.ids // BLOCK)
        missing = -(1 << 63)  # stands for a null document id
        self.out.write(np.array([missing if d is None else d for d in self.documents], "<i8").tobytes())
        self.out.write(np.array(self.ends, "<i8").tobytes())
        self.out.write((np.arange(blocks, dtype="<i8") * size).tobytes())
        self.out.write(_TRAILER.pack(_MAGIC, self.bits, self.ids, len(self.documents), blocks * size))
        self.out.close()


class Reader:
    def __init__(self, path: str):
        self.file = open_file(path)
        end = self.file.size() - _TRAILER.size
        magic, self.bits, self.ids, n, index = _TRAILER.unpack(self.file.read_at(_TRAILER.size, end))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a file of token blocks")
        table = np.frombuffer(self.file.read_at(end - index, index), "<i8")
        self.documents, self.ends, self.offsets = table[:n], table[n:2 * n], table[2 * n:]

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` - 1 of the file."""
        if first >= last:
            return np.zeros(0, "<u4")
        a, b = first // BLOCK, (last - 1) // BLOCK
        size = self.offsets[b] - self.offsets[a] + BLOCK * self.bits // 8
        return unpack(self.file.read_at(int(size), int(self.offsets[a])), self.bits)[first - a * BLOCK:last - a * BLOCK]

    def each(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, start and token ids of each document."""
        starts = np.append(0, self.ends[:-1]) if len(self.ends) else self.ends
        for _, group in groupby(range(len(starts)), lambda i: starts[i] // _READ_IDS):
            group = list(group)
            first = int(starts[group[0]])
            ids = self.read(first, int(self.ends[group[-1]]))
            for i in group:
                name = int(self.documents[i])
                yield None if name == -(1 << 63) else name, int(starts[i]), ids[starts[i] - first:self.ends[i] - first]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space.

    Each distinct word is encoded once and kept, which gives the same ids as encoding the text.
    Marks next to ASCII letters or digits are words of their own, except in texts with ``<|``.
    The tokenizer must ignore case; only its special tokens, written ``<|name|>``, may not.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.seen = Tokenizer.from_str(definition), {}
        self.mark = self._ids("|")[0]
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())

    def _learn(self, words: list[bytes], between: str) -> None:
        """Encode words as one text, which is faster; the mark between them has an id of its own."""
        if not words:
            return
        ids = self._ids(between.join(w.decode() for w in words))
        cuts = np.flatnonzero(ids == self.mark) if between else ids[:0]
        raw, first = ids.tobytes(), 0
        for word, cut in zip(words, [*(4 * cuts).tolist(), len(raw)]):
            self.seen[word] = raw[first:cut]
            first = cut + 4

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        words = self._split([(t or "").encode() for t in texts])
        coded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        known = [*map(self.seen.get, distinct)]
        self._learn_all({w for w, ids in zip(distinct, known) if ids is None})
        known = [self.seen[w] if ids is None else ids for w, ids in zip(distinct, known)]
        if len(self.seen) > CACHED_WORDS:
            self.seen = dict(zip(distinct, known))  # frequent words are among these
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        _, ends, raw = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets] // 4
        flat = np.frombuffer(raw or b"", "<u4")
        return [flat[first:last] for first, last in pairwise(ends.tolist())]

    @staticmethod
    def _split(raw: list[bytes]) -> pa.ListArray:
        """The words of each text."""
        special = np.array([b"<|" in t for t in raw], bool)
        ends = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(t if s else t.lower() for t, s in zip(raw, special)), np.uint8)
        kinds = _KINDS[data]
        cuts = np.flatnonzero(kinds[1:] + kinds[:-1] == 3) + 1
        if special.any():
            cuts = cuts[~special[np.searchsorted(ends, cuts, "right") - 1]]
        parted = np.insert(data, cuts, ord(" "))
        ends += np.searchsorted(cuts, ends)
        return pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(raw), pa.py_buffer(ends), pa.py_buffer(parted)))

    def _learn_all(self, fresh: set[bytes]) -> None:
        parts, joined = set(), []
        for word in fresh:
            stem = word.rstrip(_MARKS)
            if b"|" in word:
                self._learn([word], "")
            elif len(stem) < len(word) and stem.decode()[-1:].isalnum():
                joined.append((word, stem, word[len(stem):]))
                parts.update(joined[-1][1:])
            else:
                parts.add(word)
        self._learn(list(parts.difference(self.seen)), " | ")
        for word, stem, marks in joined:
            self.seen[word] = self.seen[stem] + self.seen[marks]


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch of ids and texts in slices, each with about as much text as is best encoded together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _PART)) + 1
    for first, last in pairwise([0, *cuts.tolist(), batch.num_rows]):
        if first < last:
            yield batch.slice(first, last - first)


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """One for each worker process, which keeps it for its later tasks."""
    return WordEncoder(definition)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order; returns the list of files.

    Each document is followed by ``end_id``; a null or empty text is that id alone.  Rows without
    ``doc_id`` come first, and repeated ids stay next to each other.  Returns ``path``, ``n_ids``
    and ``start``, the number of ids in earlier files.  An empty table gives no files.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary
    folder = run_dir(documents.sparkSession, "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = word_encoder(shared.value), None
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in parts(batch):
                writer = writer or Writer(f"{folder}/{uuid.uuid4().hex}.ids", max(encoder.bits, end_id.bit_length()))
                ids = encoder.encode(part.column(1).to_pylist())
                writer.add(part.column(0).to_pylist(), [np.append(x, end) for x in ids])
        if writer:
            writer.close()
            known = [d for d in writer.documents if d is not None]
            row = {"path": writer.path, "first": min(known, default=None) if len(known) == len(writer.documents) else None, "n_ids": writer.ids}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("path", pa.string()), ("first", pa.int64()), ("n_ids", pa.int64())]))

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(run, "path string, first bigint, n_ids bigint"), "tokens")
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.select("path", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in the files.

    ``start`` counts the ids of all documents before it, in all files.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = [(name, file["start"] + start, len(ids), zlib.crc32(ids.tobytes()))
                        for name, start, ids in Reader(file["path"]).each()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=kind)

    return spread(files.select("path", "start"), "path").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
