"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

1. Each document's word shingles are hashed and vote on the bits of a 64-bit fingerprint.
2. Distinct fingerprints are split into blocks of bits.  Two fingerprints within the radius
   agree on all but ``max_distance`` blocks, so every pair to find shares the value of some
   combination of the remaining blocks (Manku et al., 2007); fingerprints that share one meet
   in a bucket.
3. A bucket stores its fingerprints as 64 bit planes.  Exclusive-or with a query's bits gives
   64 difference planes, which carry-save adders sum into bitwise counters: one machine word
   advances 64 distances.  A block is abandoned once all of its distances exceed the radius.
4. The links of a bucket are reduced to a spanning forest before they leave the task, and
   connected components join the forests.

Buckets above ``BUCKET_ROWS`` are divided into parts, and each pair of parts is compared in a
task of its own, so the search is complete however many fingerprints share a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comorbid.llm.common import stored
from comorbid.llm.components import connected_components
from comorbid.llm.fingerprints import block_masks

BITS = 64
HASH_SEED = 42
#: Fingerprints of one part of a bucket; a comparison holds two parts.
BUCKET_ROWS = 1024
#: Shingle hashes that are turned into votes at once.
_VOTE_ROWS = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority of the shingles' hash bits; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, _VOTE_ROWS):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
             for i in range(at, min(n, at + _VOTE_ROWS))), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` for each row of ``documents``; ``fp`` is a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fp"])

    source = documents.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, fp bigint")


def close_matrix(prints: np.ndarray, max_distance: int) -> np.ndarray | None:
    """Which of the fingerprints lie within ``max_distance`` bits of each other.

    Row i, bit j of the packed result (bit order little) is set for a close pair.  None if no
    fingerprint is close to another one.
    """
    n = len(prints)
    words = -(-n // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits[:n].T, np.uint64(2**64 - 1), np.uint64(0))
    counters = [np.zeros((n, words), np.uint64) for _ in range(max_distance.bit_length())]
    over = np.zeros((n, words), np.uint64)

    valid = np.full(words, np.uint64(2**64 - 1))
    if n % 64:
        valid[-1] = np.uint64((1 << n % 64) - 1)
    itself = np.zeros((n, words), np.uint64)
    itself[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n, dtype=np.uint64) % np.uint64(64))

    def beyond() -> np.ndarray:
        """Distances that exceed the radius by now: the counters compared with its bits."""
        more, same = over.copy(), ~over
        for k in reversed(range(len(counters))):
            if max_distance >> k & 1:
                same &= counters[k]
            else:
                more |= same & counters[k]
                same &= ~counters[k]
        return more

    for p in range(0, BITS, 2):
        x, y = planes[p] ^ flips[p][:, None], planes[p + 1] ^ flips[p + 1][:, None]
        # A full adder takes two planes and the lowest counter; its carry ripples upwards.
        if counters:
            either = x ^ y
            carry = (x & y) | (either & counters[0])
            counters[0] ^= either
            for k in range(1, len(counters)):
                carry, counters[k] = counters[k] & carry, counters[k] ^ carry
            over |= carry
        else:
            over |= x | y
        if p % 16 == 14 and not (~beyond() & valid & ~itself).any():
            return None
    return ~beyond() & valid


def forest(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges ``(node, root)`` that connect just what links within the radius connect."""
    close = close_matrix(prints, max_distance)
    if close is None:
        return prints[:0], prints[:0]
    near = np.unpackbits(close.view(np.uint8), axis=1, bitorder="little")[:, :len(prints)].astype(bool)
    linked = np.flatnonzero(near.sum(axis=1) > 1)
    near, label = near[np.ix_(linked, linked)], np.arange(len(linked))
    while True:
        least = np.where(near, label[None, :], len(linked)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(linked))
    return prints[linked[moved]], prints[linked[label[moved]]]


def _compare(max_distance: int):
    """Buckets to edges; small buckets are compared together, in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges(group: list[np.ndarray]) -> pa.RecordBatch:
            a, b = forest(np.unique(np.concatenate(group)), max_distance)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for prints in batch.column(0):
                one = prints.values.to_numpy(zero_copy_only=False).view(np.uint64)
                if held and size + len(one) > BUCKET_ROWS // 2:
                    yield edges(held)
                    held, size = [], 0
                held.append(one)
                size += len(one)
        if held:
            yield edges(held)
    return run


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges that connect the distinct fingerprints ``fp`` lying within ``max_distance`` bits.

    The edges are a spanning forest of each bucket, not all pairs, and have the same components.
    """
    masks = block_masks(max_distance, prints.count())
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(masks)])
    rows = prints.select("fp", F.explode(keys).alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64(F.lit("part"), "fp"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    block = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    joined = rows.join(counts, "bucket").withColumn("parts", parts).withColumn("own", own)
    single = joined.where("parts = 1").select("fp", F.xxhash64("bucket", F.lit(0), F.lit(0)).alias("block"))
    divided = joined.where("parts > 1").select("fp", "bucket", "own", other.alias("other"))
    return (single.union(divided.select("fp", block.alias("block")))
            .groupBy("block").agg(F.collect_list("fp").alias("prints")).select("prints")
            .mapInArrow(_compare(max_distance), "a bigint, b bigint"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)``: each document with its group of near duplicates.

    Two documents are linked when their fingerprints differ in at most ``max_distance`` bits
    (0 to 30); ``component_id`` is the smallest ``doc_id`` that links reach, the document's own
    included.  A null or blank text has fingerprint zero and is linked like any other.  Repeated
    rows each get a row; a row without ``doc_id`` keeps its null and joins its group, whose
    ``component_id`` is null only if no member has an id.  An empty table gives no rows.
    """
    prints = stored(with_fingerprints(documents, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    # Stored, so that the join may split the rows of a very large group.
    groups = stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "groups")
    named = rooted.select("fp", "root").join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, its smallest ``doc_id``.

    Rows whose ``doc_id`` is null cannot be told apart by id; all of them are kept.  Of rows
    that repeat the kept ``doc_id``, one stays.
    """
    groups = near_duplicate_groups(documents.select("doc_id", "text"), shingle_words, max_distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*documents.columns).union(documents.where("doc_id is null"))
