"""Passages that repeat across documents, found and cut out.

A passage counts as repeated when a window of ``WINDOW`` words occurs at two places at least.
Comparing all windows of a corpus would move many times its size, so phrases go first:

1. Every window elects one short phrase, the one with the least hash, so equal windows elect equal
   phrases and neighbouring windows mostly the same one.  Phrases elected at two places of the
   corpus recur.
2. A phrase is known by a number that spells it: ``CODE_BITS`` bits for each word.  Tasks compile the
   corpus's recurring phrases from these numbers into Aho-Corasick automata, one for each shard of
   documents, and stream the documents through them.  Only windows whose phrase an automaton
   finds go on.  Different phrases may share a number; that costs time, never a wrong cut.
3. These windows are compared by 128-bit hash over the whole corpus, and every word of a window seen
   twice is marked.

Equal texts are examined once and count as many times as they occur.  Counting combines before it
shuffles, and what was seen twice is written to a table before the places are joined with it, so
that Spark may split a passage that a third of all documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comorbid.llm.common import packed, stored

WINDOW = 35
#: Words of a phrase.  Shorter ones recur in many passages that do not.
PHRASE = 12
#: Bits that stand for a word in the number of a phrase; ``PHRASE`` times as many fit a bigint.
CODE_BITS = 5
#: Words of the documents that share an automaton, about.
SHARD_WORDS = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SHIFTS = np.arange(PHRASE, dtype=np.uint64) * np.uint64(CODE_BITS)
_CODE = np.uint64((1 << CODE_BITS) - 1)


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(32))


def _hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    size = 1 << (len(words) + 1).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(int(_BASE), size)[:len(words)])])
    return _mixed((sums[length:] - sums[:-length]) * _powers(int(_INVERSE), size)[:len(words) - length + 1])


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """128 bits for each word, as two rows of numbers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T.copy()


def elected(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the phrase at each place, and the place of the phrase that each window elects."""
    if len(codes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(codes) - PHRASE + 1
    phrases = np.zeros(count, np.uint64)
    for i, shift in enumerate(_SHIFTS):
        phrases |= codes[i:i + count] << shift
    choices = np.lib.stride_tricks.sliding_window_view(_mixed(phrases), window - PHRASE + 1)
    return phrases, choices.argmin(axis=1) + np.arange(len(choices))


def _spelled(codes: np.ndarray) -> str:
    """One character for each word code."""
    return (codes.ravel() + np.uint64(0x100)).astype("<u4").tobytes().decode("utf-32-le")


def compile_phrases(phrases: np.ndarray) -> ahocorasick.Automaton:
    """The automaton that finds the phrases with the given numbers."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    line = _spelled((phrases[:, None] >> _SHIFTS) & _CODE)
    for i in range(0, len(line), PHRASE):
        automaton.add_word(line[i:i + PHRASE])
    automaton.make_automaton()
    return automaton


def _survey(window: int):
    """Key and elected phrases of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                phrases, at = elected(hash_words(split(text.as_py()))[0] & _CODE, window)
                found.append(phrases[np.unique(at)].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["text_key", "phrases"])
    return run


def _locate(window: int):
    """Places and hashes of the windows whose elected phrase the shard's automaton finds."""
    def shard(texts: list[np.ndarray], recurring: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        automaton = compile_phrases(np.unique(recurring).view(np.uint64))
        for words in texts:
            codes = words[0] & _CODE
            located = np.zeros(len(codes), bool)
            located[[end + 1 - PHRASE for end, _ in automaton.iter(_spelled(codes))]] = True
            starts = np.flatnonzero(located[elected(codes, window)[1]])
            yield starts, *(_hash_runs(half, window)[starts].view(np.int64) for half in words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size, out = 0, [], 0, []
            for i, text in enumerate(batch.column(2)):
                held.append(hash_words(split(text.as_py())))
                size += held[-1].shape[1]
                if size >= SHARD_WORDS or i == batch.num_rows - 1:
                    recurring = batch.column(3)[first:i + 1].flatten().to_numpy(zero_copy_only=False)
                    out += shard(held, recurring)
                    first, held, size = i + 1, [], 0
            starts, high, low = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(starts, pa.list_(pa.int32())),
                 pa.array(high, pa.list_(pa.int64())), pa.array(low, pa.list_(pa.int64()))],
                ["text_id", "copies", "start", "high", "low"])
    return run


def _cut(window: int, place: int):
    """The text without the words of the windows that start at the given places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, starts in zip(batch.column(place), batch.column(batch.num_columns - 1)):
                words, edge = split(text.as_py()), None
                if (places := starts.as_py()):
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, places, 1)
                    np.add.at(edge, np.array(places) + window, -1)
                    kept = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
                else:
                    kept = words
                texts.append(b" ".join(kept).decode())
                total.append(len(words))
                removed.append(len(words) - len(kept))
            columns = [*batch.columns[:place], pa.array(texts, pa.string()), *batch.columns[place + 1:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                             [*batch.schema.names[:-1], "n_words", "n_removed"])
    return run


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without repeated passages, plus ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``window`` words (``PHRASE`` at least) that also starts
    anywhere else, in the same or another row; this is judged on the texts as given, so no copy
    is spared.  The words left are joined by single spaces.  Null and empty texts become
    empty; texts shorter than a window keep all words; each repeated row is a copy of the others.
    Columns named like the new ones are replaced, others stay; an empty table gives no rows.
    """
    key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    keyed = documents.select(key.alias("text_key"), "text")
    survey = keyed.mapInArrow(_survey(window), "text_key binary, phrases array<bigint>")
    # Written with its numbers, so that a repeated task finds the same ones.
    texts = stored(survey.groupBy("text_key").agg(F.count("*").alias("copies"), F.first("phrases").alias("phrases"))
                   .withColumn("text_id", F.monotonically_increasing_id()), "repeats")
    each = texts.select("text_id", "copies", F.explode("phrases").alias("phrase"))
    # A phrase elected twice in one text recurs too; the text's list holds it twice.
    # Written before the join, like the windows below, so that Spark may split a very common phrase.
    recurring = stored(each.groupBy("phrase").agg(F.sum("copies").alias("n")).where("n > 1").select("phrase"), "repeats")
    wanted = each.select("text_id", "phrase").join(recurring, "phrase").groupBy("text_id").agg(F.collect_set("phrase").alias("phrases"))

    searched = texts.drop("phrases").join(wanted, "text_id")
    one = keyed.join(searched, "text_key").groupBy("text_key").agg(
        *(F.first(c).alias(c) for c in ("text_id", "copies", "text", "phrases"))).drop("text_key")
    located = stored(one.mapInArrow(_locate(window), "text_id bigint, copies bigint, start array<int>, high array<bigint>, low array<bigint>"), "repeats")
    windows = located.select("text_id", "copies", F.inline(F.arrays_zip("start", "high", "low")))
    twice = stored(windows.groupBy("high", "low").agg(F.sum("copies").alias("n")).where("n > 1").select("high", "low"), "repeats")
    # Written before the texts are shuffled again, so that the disk need not hold both them and the shuffled windows.
    places = stored(windows.join(twice, ["high", "low"]).groupBy("text_id").agg(F.collect_list("start").alias("places"))
                    .join(texts.select("text_id", "text_key"), "text_id").drop("text_id"), "repeats")

    joined = packed(documents).withColumn("text_key", key).join(places, "text_key", "left")
    source = joined.select("carried", "text", "places")
    cut = source.mapInArrow(_cut(window, 1), T.StructType([*source.schema.fields[:2], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
    new = ("n_words", "n_removed")
    return cut.select(*(F.col("text") if c == "text" else F.col("carried")[c].alias(c) for c in documents.columns if c.lower() not in new), *new)
